-- segment_summary: appended to fact_rows.sql
,
s AS (
    SELECT customer_segment, count(DISTINCT customer_id) AS customers, count(*) AS orders,
           CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) AS n
    FROM fact GROUP BY customer_segment
)
SELECT customer_segment, CAST(customers AS BIGINT) AS customers, CAST(orders AS BIGINT) AS orders,
       n / 100.0 AS net_revenue, CASE WHEN CAST(sum(n) OVER () AS DOUBLE) != 0 THEN 100.0 * CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) END AS net_revenue_share_pct
FROM s ORDER BY net_revenue DESC, customer_segment
