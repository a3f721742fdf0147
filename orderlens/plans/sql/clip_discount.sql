-- clip_discount: appended to fact_rows.sql
SELECT order_id, discount_pct, discount_fixed FROM discounted
