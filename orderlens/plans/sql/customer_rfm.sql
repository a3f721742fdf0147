-- customer_rfm: appended to fact_rows.sql
SELECT * FROM rfm
