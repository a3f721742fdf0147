-- sku_return_rate: appended to fact_rows.sql
SELECT product_id, orders, returned_orders, sku_return_rate FROM sku_rates
