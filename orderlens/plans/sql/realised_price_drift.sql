-- realised_price_drift: appended to fact_rows.sql
,
per_month AS (
    SELECT product_id, order_year_month, count(*) AS orders,
           count(*) FILTER (WHERE unit_price_imputed) AS orders_imputed,
           avg(unit_price) FILTER (WHERE NOT unit_price_imputed) AS avg_unit_price
    FROM fact GROUP BY product_id, order_year_month
)
SELECT p.product_id, p.order_year_month, CAST(p.orders AS BIGINT) AS orders, p.orders_imputed, p.avg_unit_price,
       c.list_price,
       CASE WHEN c.list_price != 0 THEN 100.0 * (p.avg_unit_price - c.list_price) / c.list_price END
           AS price_drift_pct
FROM per_month p LEFT JOIN product_catalog c ON p.product_id = c.product_id
ORDER BY p.product_id, p.order_year_month
