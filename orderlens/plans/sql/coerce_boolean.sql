-- coerce_boolean: appended to fact_rows.sql
SELECT raw_text,
       coalesce(raw_text IN ('True', 'true', 'TRUE', '1'), false) AS returned,
       coalesce(raw_text IN ('True', 'true', 'TRUE', '1', 'False', 'false', 'FALSE', '0'), false) AS known,
       CAST(count(*) AS BIGINT) AS rows
FROM (SELECT returned AS raw_text FROM order_export)
GROUP BY raw_text
