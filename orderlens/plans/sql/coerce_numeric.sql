-- coerce_numeric: appended to fact_rows.sql
,
parsed AS (
    SELECT quantity AS quantity_text, CASE WHEN regexp_full_match(quantity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND NOT isinf(TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity_num,
           unit_price AS unit_price_text, CASE WHEN regexp_full_match(unit_price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND NOT isinf(TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS unit_price_num,
           unit_cost AS unit_cost_text, CASE WHEN regexp_full_match(unit_cost, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND NOT isinf(TRY_CAST(regexp_replace(unit_cost, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(unit_cost, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS unit_cost_num,
           discount_pct AS discount_pct_text, CASE WHEN regexp_full_match(discount_pct, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND NOT isinf(TRY_CAST(regexp_replace(discount_pct, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(discount_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS discount_pct_num
    FROM tokened
),
cols AS (
    SELECT 'quantity' AS column_name, count(*) AS rows, count_if(quantity_text IS NULL) AS null_before, count_if(quantity_num IS NULL) AS null_after FROM parsed
    UNION ALL SELECT 'unit_price' AS column_name, count(*) AS rows, count_if(unit_price_text IS NULL) AS null_before, count_if(unit_price_num IS NULL) AS null_after FROM parsed
    UNION ALL SELECT 'unit_cost' AS column_name, count(*) AS rows, count_if(unit_cost_text IS NULL) AS null_before, count_if(unit_cost_num IS NULL) AS null_after FROM parsed
    UNION ALL SELECT 'discount_pct' AS column_name, count(*) AS rows, count_if(discount_pct_text IS NULL) AS null_before, count_if(discount_pct_num IS NULL) AS null_after FROM parsed
)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(null_before AS BIGINT) AS null_before,
       CAST(null_after AS BIGINT) AS null_after, CAST(null_after - null_before AS BIGINT) AS new_nulls
FROM cols
