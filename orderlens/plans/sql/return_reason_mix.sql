-- return_reason_mix: appended to fact_rows.sql
,
c AS (
    SELECT category, return_reason, count(*) AS returned_orders FROM fact
    WHERE return_flag = 1 AND category IS NOT NULL AND return_reason IS NOT NULL
    GROUP BY category, return_reason
)
SELECT c.category, c.return_reason, CAST(c.returned_orders AS BIGINT) AS returned_orders,
       CASE WHEN CAST(sum(c.returned_orders) OVER (PARTITION BY c.category) AS DOUBLE) != 0 THEN 100.0 * CAST(c.returned_orders AS DOUBLE) / CAST(sum(c.returned_orders) OVER (PARTITION BY c.category) AS DOUBLE) END AS share_pct,
       CAST(row_number() OVER (PARTITION BY c.category ORDER BY c.returned_orders DESC, c.return_reason) AS INTEGER)
           AS reason_rank,
       a.action, a.owner
FROM c LEFT JOIN reason_actions a ON c.return_reason = a.return_reason
ORDER BY c.category, reason_rank
