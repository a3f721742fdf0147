-- category_monthly_trend: appended to fact_rows.sql
,
m AS (
    SELECT category, order_year_month, count(*) AS orders, CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) AS n,
           CAST(sum(return_flag) AS BIGINT) AS returned_orders
    FROM fact WHERE category IS NOT NULL GROUP BY category, order_year_month
),
l AS (SELECT *, lag(n) OVER (PARTITION BY category ORDER BY order_year_month) AS pn FROM m)
SELECT category, order_year_month, CAST(orders AS BIGINT) AS orders, n / 100.0 AS net_revenue,
       returned_orders, CASE WHEN CAST(orders AS DOUBLE) != 0 THEN 100.0 * CAST(returned_orders AS DOUBLE) / CAST(orders AS DOUBLE) END AS return_rate_pct,
       pn / 100.0 AS prev_net_revenue, CASE WHEN CAST(pn AS DOUBLE) != 0 THEN 100.0 * CAST(n - pn AS DOUBLE) / CAST(pn AS DOUBLE) END AS mom_net_pct
FROM l ORDER BY category, order_year_month
