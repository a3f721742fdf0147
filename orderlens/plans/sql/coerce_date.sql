-- coerce_date: appended to fact_rows.sql
SELECT raw_text,
       CASE WHEN raw_text IN (SELECT tok FROM null_tokens) THEN NULL
            WHEN regexp_full_match(raw_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(raw_text, '%Y-%m-%d') AS DATE) END AS order_date,
       CAST(count(*) AS BIGINT) AS rows
FROM (SELECT order_date AS raw_text FROM order_export)
GROUP BY raw_text
