-- dedupe_keep_first: appended to fact_rows.sql
SELECT * FROM deduped
