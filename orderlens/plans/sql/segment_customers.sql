-- segment_customers: appended to fact_rows.sql
SELECT * FROM segments
