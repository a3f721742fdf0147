-- category_quadrant: appended to fact_rows.sql
,
c AS (
    SELECT category, count(*) AS orders, CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) AS n, CAST(sum(CAST(round_even(net_profit * 100.0, 0) AS BIGINT)) AS BIGINT) AS p,
           CAST(sum(CAST(round_even(revenue_lost_to_returns * 100.0, 0) AS BIGINT)) AS BIGINT) AS rf, CAST(sum(CASE WHEN return_flag = 1 THEN CAST(round_even(cogs * 100.0, 0) AS BIGINT) ELSE 0 END) AS BIGINT) AS wo,
           CAST(sum(return_flag) AS BIGINT) AS returned_orders, avg(discount_pct) AS avg_discount_pct
    FROM fact WHERE category IS NOT NULL GROUP BY category
),
reasons AS (
    SELECT category, return_reason, count(*) AS k FROM fact
    WHERE category IS NOT NULL AND return_flag = 1 AND return_reason IS NOT NULL
    GROUP BY category, return_reason
),
top_reason AS (
    SELECT category, return_reason AS top_return_reason FROM reasons
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY k DESC, return_reason) = 1
),
cats AS (
SELECT c.category, CAST(orders AS BIGINT) AS orders, n / 100.0 AS net_revenue, p / 100.0 AS net_profit,
       rf / 100.0 AS refunded, wo / 100.0 AS writeoff, returned_orders, avg_discount_pct,
       coalesce(t.top_return_reason, '') AS top_return_reason, (rf + wo) / 100.0 AS returns_cost,
       CASE WHEN CAST(sum(n) OVER () AS DOUBLE) != 0 THEN 100.0 * CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) END AS net_revenue_share_pct,
       CASE WHEN CAST(n AS DOUBLE) != 0 THEN 100.0 * CAST(p AS DOUBLE) / CAST(n AS DOUBLE) END AS margin_pct,
       CASE WHEN CAST(orders AS DOUBLE) != 0 THEN 100.0 * CAST(returned_orders AS DOUBLE) / CAST(orders AS DOUBLE) END AS return_rate_pct,
       orders < 50 AS low_volume
FROM c LEFT JOIN top_reason t ON c.category = t.category
),
headline AS (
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
)
SELECT c.category, c.return_rate_pct, c.margin_pct, h.margin_pct AS company_margin_pct,
       CASE WHEN c.return_rate_pct >= 15.0 AND c.margin_pct < h.margin_pct THEN 'margin_bleed'
            WHEN c.return_rate_pct < 15.0 AND c.margin_pct >= h.margin_pct THEN 'healthy'
            ELSE 'mixed' END AS quadrant,
       c.return_rate_pct >= 15.0 AS high_return
FROM cats c CROSS JOIN headline h ORDER BY c.category
