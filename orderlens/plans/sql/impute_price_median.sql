-- impute_price_median: appended to fact_rows.sql
SELECT order_id, unit_price, unit_price_imputed FROM priced
