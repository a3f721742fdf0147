-- drop_missing_price: appended to fact_rows.sql
SELECT order_id, unit_price, false AS unit_price_imputed FROM ranged WHERE unit_price IS NOT NULL
