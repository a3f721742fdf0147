-- drop_bad_dates: appended to fact_rows.sql
SELECT * FROM dated
