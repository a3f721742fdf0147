-- category_performance: appended to fact_rows.sql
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
)
SELECT c.category, CAST(orders AS BIGINT) AS orders, n / 100.0 AS net_revenue, p / 100.0 AS net_profit,
       rf / 100.0 AS refunded, wo / 100.0 AS writeoff, returned_orders, avg_discount_pct,
       coalesce(t.top_return_reason, '') AS top_return_reason, (rf + wo) / 100.0 AS returns_cost,
       CASE WHEN CAST(sum(n) OVER () AS DOUBLE) != 0 THEN 100.0 * CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) END AS net_revenue_share_pct,
       CASE WHEN CAST(n AS DOUBLE) != 0 THEN 100.0 * CAST(p AS DOUBLE) / CAST(n AS DOUBLE) END AS margin_pct,
       CASE WHEN CAST(orders AS DOUBLE) != 0 THEN 100.0 * CAST(returned_orders AS DOUBLE) / CAST(orders AS DOUBLE) END AS return_rate_pct,
       orders < 50 AS low_volume
FROM c LEFT JOIN top_reason t ON c.category = t.category
ORDER BY net_revenue DESC, c.category
