-- soft_warnings: appended to fact_rows.sql
,
a AS (SELECT count_if(unit_price IS NOT NULL AND unit_cost > unit_price) AS cost_above_price FROM priced),
b AS (SELECT count_if(NOT returned AND return_reason IS NOT NULL) AS reason_without_return FROM regioned)
SELECT CAST(cost_above_price AS BIGINT) AS cost_above_price,
       CAST(reason_without_return AS BIGINT) AS reason_without_return FROM a CROSS JOIN b
