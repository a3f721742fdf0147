-- fix_negative_quantity: appended to fact_rows.sql
SELECT order_id, quantity, quantity_adjusted FROM whole
