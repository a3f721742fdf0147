-- drop_missing_region: appended to fact_rows.sql
SELECT order_id, customer_region FROM priced WHERE customer_region IS NOT NULL
