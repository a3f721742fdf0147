-- build_fact: appended to fact_rows.sql
SELECT * FROM fact
