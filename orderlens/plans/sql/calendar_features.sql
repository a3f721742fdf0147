-- calendar_features: appended to fact_rows.sql
SELECT order_id, order_year_month, month FROM money
