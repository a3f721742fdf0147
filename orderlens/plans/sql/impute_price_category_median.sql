-- impute_price_category_median: appended to fact_rows.sql
,
category_medians AS (
    SELECT category, median(unit_price) AS cm FROM ranged
    WHERE unit_price IS NOT NULL AND category IS NOT NULL GROUP BY category
),
first_fill AS (
    SELECT r.order_id, coalesce(r.unit_price, c.cm) AS unit_price, r.unit_price IS NULL AS unit_price_imputed
    FROM ranged r LEFT JOIN category_medians c ON r.category = c.category
),
filled_median AS (SELECT median(unit_price) AS m FROM first_fill)
SELECT order_id, coalesce(unit_price, m) AS unit_price, unit_price_imputed
FROM first_fill CROSS JOIN filled_median
