-- kpi_deltas: appended to fact_rows.sql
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
),
monthly AS (
SELECT order_year_month, CAST(orders AS BIGINT) AS orders, g / 100.0 AS gross_revenue,
       n / 100.0 AS net_revenue, p / 100.0 AS net_profit, returned_orders, avg_discount_pct,
       pn / 100.0 AS prev_net_revenue, CAST(prev_orders AS BIGINT) AS prev_orders,
       CASE WHEN CAST(pn AS DOUBLE) != 0 THEN 100.0 * CAST(n - pn AS DOUBLE) / CAST(pn AS DOUBLE) END AS mom_net_pct,
       CASE WHEN CAST(orders AS DOUBLE) != 0 THEN 100.0 * CAST(returned_orders AS DOUBLE) / CAST(orders AS DOUBLE) END AS return_rate_pct,
       strftime(strptime(order_year_month, '%Y-%m'), '%b %y') AS month_label
FROM l
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY order_year_month DESC) AS rk,
           CAST(round_even(net_revenue * 100.0, 0) AS BIGINT) AS nc,
           CAST(round_even(net_profit * 100.0, 0) AS BIGINT) AS pc,
           CAST(round_even(gross_revenue * 100.0, 0) AS BIGINT) AS gc
    FROM monthly
),
last AS (SELECT * FROM ranked WHERE rk = 1),
prev AS (SELECT * FROM ranked WHERE rk = 2)
SELECT l.order_year_month AS last_month, p.order_year_month AS prev_month,
       (l.nc - p.nc) / 100.0 AS d_net_revenue, (l.pc - p.pc) / 100.0 AS d_net_profit,
       CASE WHEN CAST(l.nc AS DOUBLE) != 0 THEN 100.0 * CAST(l.pc AS DOUBLE) / CAST(l.nc AS DOUBLE) END - CASE WHEN CAST(p.nc AS DOUBLE) != 0 THEN 100.0 * CAST(p.pc AS DOUBLE) / CAST(p.nc AS DOUBLE) END AS d_margin_pp,
       l.return_rate_pct - p.return_rate_pct AS d_return_rate_pp,
       ((l.gc - l.nc) - (p.gc - p.nc)) / 100.0 AS d_lost_revenue,
       CASE WHEN CAST(l.orders AS DOUBLE) != 0 THEN 1.0 * CAST(l.nc / 100.0 AS DOUBLE) / CAST(l.orders AS DOUBLE) END - CASE WHEN CAST(p.orders AS DOUBLE) != 0 THEN 1.0 * CAST(p.nc / 100.0 AS DOUBLE) / CAST(p.orders AS DOUBLE) END AS d_aov,
       CAST(l.orders - p.orders AS BIGINT) AS d_orders
FROM last l LEFT JOIN prev p ON true
