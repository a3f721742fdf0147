-- kpis: appended to fact_rows.sql
SELECT min(order_date) AS period_start, max(order_date) AS period_end,
       CAST(count(DISTINCT order_year_month) AS BIGINT) AS months, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(count(DISTINCT category) AS BIGINT) AS categories,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold,
       CAST(sum(CAST(round_even(gross_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) / 100.0 AS gross_revenue,
       CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) / 100.0 AS net_revenue,
       CAST(sum(CAST(round_even(cogs * 100.0, 0) AS BIGINT)) AS BIGINT) / 100.0 AS cogs,
       CAST(sum(CAST(round_even(net_profit * 100.0, 0) AS BIGINT)) AS BIGINT) / 100.0 AS net_profit,
       CASE WHEN CAST(CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) AS DOUBLE) != 0 THEN 100.0 * CAST(CAST(sum(CAST(round_even(net_profit * 100.0, 0) AS BIGINT)) AS BIGINT) AS DOUBLE) / CAST(CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) AS DOUBLE) END AS margin_pct,
       CASE WHEN CAST(count(*) AS DOUBLE) != 0 THEN 1.0 * CAST(CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) / 100.0 AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS aov,
       CAST(coalesce(sum(return_flag), 0) AS BIGINT) AS returned_orders,
       CASE WHEN CAST(count(*) AS DOUBLE) != 0 THEN 100.0 * CAST(sum(return_flag) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS return_rate_pct,
       CAST(sum(CAST(round_even(revenue_lost_to_returns * 100.0, 0) AS BIGINT)) AS BIGINT) / 100.0 AS refunded_revenue,
       CAST(sum(CASE WHEN return_flag = 1 THEN CAST(round_even(cogs * 100.0, 0) AS BIGINT) ELSE 0 END) AS BIGINT) / 100.0 AS writeoff_cogs,
       (CAST(sum(CAST(round_even(revenue_lost_to_returns * 100.0, 0) AS BIGINT)) AS BIGINT) + CAST(sum(CASE WHEN return_flag = 1 THEN CAST(round_even(cogs * 100.0, 0) AS BIGINT) ELSE 0 END) AS BIGINT)) / 100.0 AS returns_cost,
       CASE WHEN CAST(CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) AS DOUBLE) != 0 THEN 100.0 * CAST((CAST(sum(CAST(round_even(revenue_lost_to_returns * 100.0, 0) AS BIGINT)) AS BIGINT) + CAST(sum(CASE WHEN return_flag = 1 THEN CAST(round_even(cogs * 100.0, 0) AS BIGINT) ELSE 0 END) AS BIGINT)) AS DOUBLE) / CAST(CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) AS DOUBLE) END AS returns_cost_pct_of_net,
       avg(discount_pct) AS avg_discount_pct
FROM fact
