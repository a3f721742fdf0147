-- sales_cube: appended to fact_rows.sql
SELECT CASE grouping(order_year_month, customer_region, category)
            WHEN 0 THEN 'month_region_category' WHEN 1 THEN 'month_region'
            WHEN 3 THEN 'month' ELSE 'total' END AS grouping_level,
       order_year_month, customer_region, category, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) / 100.0 AS net_revenue, CAST(sum(CAST(round_even(net_profit * 100.0, 0) AS BIGINT)) AS BIGINT) / 100.0 AS net_profit,
       CAST(sum(return_flag) AS BIGINT) AS returned_orders,
       (CAST(sum(CAST(round_even(revenue_lost_to_returns * 100.0, 0) AS BIGINT)) AS BIGINT) + CAST(sum(CASE WHEN return_flag = 1 THEN CAST(round_even(cogs * 100.0, 0) AS BIGINT) ELSE 0 END) AS BIGINT)) / 100.0 AS returns_cost
FROM fact GROUP BY ROLLUP (order_year_month, customer_region, category)
