-- drop_unrecoverable: appended to fact_rows.sql
SELECT * FROM recoverable
