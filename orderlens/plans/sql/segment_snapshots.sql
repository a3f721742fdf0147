-- segment_snapshots: appended to fact_rows.sql
,
per_month AS (
    SELECT customer_id, date_trunc('month', order_date) AS m, count(*) AS n,
           min(order_date) AS f, max(order_date) AS l
    FROM fact GROUP BY customer_id, date_trunc('month', order_date)
),
span AS (SELECT date_trunc('month', max(order_date)) AS end_m FROM fact),
starts AS (SELECT customer_id, min(m) AS start_m FROM per_month GROUP BY customer_id),
grid AS (
    SELECT s.customer_id, CAST(g.m AS DATE) AS m
    FROM starts s CROSS JOIN span
    CROSS JOIN LATERAL (SELECT unnest(generate_series(s.start_m, span.end_m, INTERVAL 1 MONTH)) AS m) g
),
snap AS (
    SELECT g.customer_id, CAST(last_day(g.m) AS DATE) AS as_of,
           sum(coalesce(p.n, 0)) OVER w AS n_orders, min(p.f) OVER w AS first_order,
           max(p.l) OVER w AS last_order
    FROM grid g LEFT JOIN per_month p ON g.customer_id = p.customer_id AND g.m = p.m
    WINDOW w AS (PARTITION BY g.customer_id ORDER BY g.m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
measured AS (
    SELECT customer_id, as_of, CAST(n_orders AS BIGINT) AS n_orders,
           CAST(as_of - last_order AS INTEGER) AS recency_days,
           CAST(as_of - first_order AS INTEGER) AS tenure_days
    FROM snap
)
SELECT *, CASE WHEN n_orders >= 5 AND recency_days <= 30 THEN 'Champion'
               WHEN tenure_days <= 30 THEN 'New'
               WHEN n_orders >= 3 AND recency_days <= 90 THEN 'Loyal'
               WHEN recency_days > 90 THEN 'At Risk'
               ELSE 'Occasional' END AS customer_segment
FROM measured
