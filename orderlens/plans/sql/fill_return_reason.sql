-- fill_return_reason: appended to fact_rows.sql
SELECT order_id, return_reason, reason_filled FROM reasoned
