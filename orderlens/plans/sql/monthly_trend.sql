-- monthly_trend: appended to fact_rows.sql
,
m AS (
    SELECT order_year_month, count(*) AS orders, CAST(sum(CAST(round_even(gross_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) AS g, CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) AS n,
           CAST(sum(CAST(round_even(net_profit * 100.0, 0) AS BIGINT)) AS BIGINT) AS p, CAST(sum(return_flag) AS BIGINT) AS returned_orders,
           avg(discount_pct) AS avg_discount_pct
    FROM fact GROUP BY order_year_month
),
l AS (
    SELECT *, lag(n) OVER (ORDER BY order_year_month) AS pn,
           lag(orders) OVER (ORDER BY order_year_month) AS prev_orders
    FROM m
)
SELECT order_year_month, CAST(orders AS BIGINT) AS orders, g / 100.0 AS gross_revenue,
       n / 100.0 AS net_revenue, p / 100.0 AS net_profit, returned_orders, avg_discount_pct,
       pn / 100.0 AS prev_net_revenue, CAST(prev_orders AS BIGINT) AS prev_orders,
       CASE WHEN CAST(pn AS DOUBLE) != 0 THEN 100.0 * CAST(n - pn AS DOUBLE) / CAST(pn AS DOUBLE) END AS mom_net_pct,
       CASE WHEN CAST(orders AS DOUBLE) != 0 THEN 100.0 * CAST(returned_orders AS DOUBLE) / CAST(orders AS DOUBLE) END AS return_rate_pct,
       strftime(strptime(order_year_month, '%Y-%m'), '%b %y') AS month_label
FROM l ORDER BY order_year_month
