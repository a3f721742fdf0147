-- top_return_reason: appended to fact_rows.sql
,
c AS (SELECT category, CAST(sum(return_flag) AS BIGINT) AS returned_orders FROM fact
      WHERE category IS NOT NULL GROUP BY category),
reasons AS (
    SELECT category, return_reason, count(*) AS k FROM fact
    WHERE category IS NOT NULL AND return_flag = 1 AND return_reason IS NOT NULL
    GROUP BY category, return_reason
),
top_reason AS (
    SELECT category, return_reason AS top_return_reason FROM reasons
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY k DESC, return_reason) = 1
)
SELECT c.category, returned_orders, coalesce(t.top_return_reason, '') AS top_return_reason
FROM c LEFT JOIN top_reason t ON c.category = t.category
