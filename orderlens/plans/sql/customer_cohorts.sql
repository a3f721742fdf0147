-- customer_cohorts: appended to fact_rows.sql
,
per_customer_month AS (
    SELECT customer_id, order_year_month, count(*) AS n,
           CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) AS net_cents
    FROM fact GROUP BY customer_id, order_year_month
),
cohort_of AS (
    SELECT customer_id, min(order_year_month) AS cohort_month FROM per_customer_month GROUP BY customer_id
),
cohort_size AS (
    SELECT cohort_month, count(*) AS cohort_customers FROM cohort_of GROUP BY cohort_month
),
cells AS (
    SELECT c.cohort_month, p.order_year_month, count(*) AS active_customers, sum(p.n) AS orders,
           CAST(sum(p.net_cents) AS BIGINT) AS net_cents
    FROM per_customer_month p JOIN cohort_of c USING (customer_id)
    GROUP BY c.cohort_month, p.order_year_month
)
SELECT x.cohort_month, x.order_year_month,
       CAST(date_diff('month', strptime(x.cohort_month, '%Y-%m'), strptime(x.order_year_month, '%Y-%m'))
            AS INTEGER) AS months_since,
       CAST(s.cohort_customers AS BIGINT) AS cohort_customers,
       CAST(x.active_customers AS BIGINT) AS active_customers,
       100.0 * x.active_customers / s.cohort_customers AS retention_pct,
       CAST(x.orders AS BIGINT) AS orders, x.net_cents / 100.0 AS net_revenue
FROM cells x JOIN cohort_size s USING (cohort_month)
ORDER BY x.cohort_month, x.order_year_month
