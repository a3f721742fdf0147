-- regional_performance: appended to fact_rows.sql
,
r AS (
    SELECT customer_region, count(*) AS orders, count(DISTINCT customer_id) AS customers,
           CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) AS n, CAST(sum(return_flag) AS BIGINT) AS returned_orders,
           CAST(sum(CASE WHEN month <= 6 THEN CAST(round_even(net_revenue * 100.0, 0) AS BIGINT) ELSE 0 END) AS BIGINT) AS h1,
           CAST(sum(CASE WHEN month > 6 THEN CAST(round_even(net_revenue * 100.0, 0) AS BIGINT) ELSE 0 END) AS BIGINT) AS h2,
           count_if(month <= 6) AS h1_rows, count_if(month > 6) AS h2_rows
    FROM fact WHERE customer_region IS NOT NULL GROUP BY customer_region
),
s AS (
    SELECT *,
           CASE WHEN sum(h1_rows) OVER () > 0 AND sum(h2_rows) OVER () > 0 AND h1_rows > 0
                THEN CASE WHEN CAST(sum(h1) OVER () AS DOUBLE) != 0 THEN 100.0 * CAST(h1 AS DOUBLE) / CAST(sum(h1) OVER () AS DOUBLE) END END AS share_h1_pct,
           CASE WHEN sum(h1_rows) OVER () > 0 AND sum(h2_rows) OVER () > 0 AND h2_rows > 0
                THEN CASE WHEN CAST(sum(h2) OVER () AS DOUBLE) != 0 THEN 100.0 * CAST(h2 AS DOUBLE) / CAST(sum(h2) OVER () AS DOUBLE) END END AS share_h2_pct,
           CASE WHEN CAST(sum(n) OVER () AS DOUBLE) != 0 THEN 100.0 * CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) END AS net_revenue_share_pct
    FROM r
)
SELECT customer_region, CAST(orders AS BIGINT) AS orders, CAST(customers AS BIGINT) AS customers,
       n / 100.0 AS net_revenue, returned_orders, net_revenue_share_pct,
       CASE WHEN CAST(orders AS DOUBLE) != 0 THEN 100.0 * CAST(returned_orders AS DOUBLE) / CAST(orders AS DOUBLE) END AS return_rate_pct,
       share_h1_pct, share_h2_pct, share_h2_pct - share_h1_pct AS share_change_pp
FROM s ORDER BY net_revenue DESC, customer_region
