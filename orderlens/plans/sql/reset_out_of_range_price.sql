-- reset_out_of_range_price: appended to fact_rows.sql
SELECT order_id, unit_price, price_reset FROM ranged
