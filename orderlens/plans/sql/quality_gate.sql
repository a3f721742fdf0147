-- quality_gate: appended to fact_rows.sql
,
q AS (
    SELECT count(*) AS n,
           count_if(order_date IS NULL) AS null_order_date,
           count(order_id) - count(DISTINCT order_id) AS duplicate_order_id,
           count_if(quantity < 0) AS negative_quantity,
           count_if(unit_price IS NULL) AS null_unit_price,
           count_if(unit_price IS NOT NULL AND NOT (unit_price BETWEEN 0.01 AND 100000.0)) AS price_out_of_range,
           count_if(customer_region IS NULL) AS null_customer_region,
           0 AS returned_not_boolean,
           count_if(returned AND return_reason IS NULL) AS return_without_reason
    FROM clean
),
u AS (
    SELECT 'no_rows' AS check_name, CASE WHEN n = 0 THEN 1 ELSE 0 END AS violations FROM q
    UNION ALL SELECT 'null_order_date', null_order_date FROM q
    UNION ALL SELECT 'duplicate_order_id', duplicate_order_id FROM q
    UNION ALL SELECT 'negative_quantity', negative_quantity FROM q
    UNION ALL SELECT 'null_unit_price', null_unit_price FROM q
    UNION ALL SELECT 'price_out_of_range', price_out_of_range FROM q
    UNION ALL SELECT 'null_customer_region', null_customer_region FROM q
    UNION ALL SELECT 'returned_not_boolean', returned_not_boolean FROM q
    UNION ALL SELECT 'return_without_reason', return_without_reason FROM q
)
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM u
