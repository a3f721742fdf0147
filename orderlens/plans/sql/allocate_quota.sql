-- allocate_quota: appended to fact_rows.sql
,
w AS (SELECT category, CAST(sum(CAST(popularity AS DECIMAL(38, 18))) AS DOUBLE) AS weight
      FROM product_catalog GROUP BY category),
t AS (SELECT sum(CASE WHEN weight > 0 THEN weight ELSE 0 END) AS total_w FROM w),
f AS (
    SELECT category, weight,
           CASE WHEN weight > 0 THEN CAST(floor(1000000.0 * weight / total_w) AS BIGINT) ELSE 0 END AS base,
           CASE WHEN weight > 0 THEN 1000000.0 * weight / total_w - floor(1000000.0 * weight / total_w) END AS rem
    FROM w CROSS JOIN t
),
r AS (
    SELECT *, 1000000 - sum(base) OVER () AS left_over,
           row_number() OVER (ORDER BY rem DESC NULLS LAST, category) AS rk
    FROM f
)
SELECT category, weight, CAST(base + CASE WHEN weight > 0 AND rk <= left_over THEN 1 ELSE 0 END AS BIGINT) AS quota
FROM r ORDER BY category
