-- impute_region_mode: appended to fact_rows.sql
SELECT order_id, customer_region, region_fill FROM regioned
