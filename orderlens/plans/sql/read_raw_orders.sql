-- read_raw_orders: appended to fact_rows.sql
SELECT * FROM typed
