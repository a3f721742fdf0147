-- money_features: appended to fact_rows.sql
SELECT order_id, return_flag, discounted_unit_price, gross_revenue, cogs, net_revenue, revenue_lost_to_returns, net_profit, margin_pct FROM money
