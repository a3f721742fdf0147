-- clean_orders: appended to fact_rows.sql
SELECT * FROM clean
