-- return_pareto: appended to fact_rows.sql
,
p AS (
    SELECT product_id, product_name, category, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) AS n, CAST(sum(CAST(round_even(revenue_lost_to_returns * 100.0, 0) AS BIGINT)) AS BIGINT) AS rf, CAST(sum(CASE WHEN return_flag = 1 THEN CAST(round_even(cogs * 100.0, 0) AS BIGINT) ELSE 0 END) AS BIGINT) AS wo,
           CAST(sum(return_flag) AS BIGINT) AS returned_orders
    FROM fact WHERE product_name IS NOT NULL AND category IS NOT NULL
    GROUP BY product_id, product_name, category
),
reasons AS (
    SELECT product_id, product_name, category, return_reason, count(*) AS k FROM fact
    WHERE product_name IS NOT NULL AND category IS NOT NULL AND return_flag = 1 AND return_reason IS NOT NULL
    GROUP BY ALL
),
top_reason AS (
    SELECT product_id, product_name, category, return_reason AS top_return_reason FROM reasons
    QUALIFY row_number() OVER (PARTITION BY product_id, product_name, category
                               ORDER BY k DESC, return_reason) = 1
),
e AS (
    SELECT p.*, coalesce(t.top_return_reason, '') AS top_return_reason,
           CASE WHEN CAST(orders AS DOUBLE) != 0 THEN 100.0 * CAST(returned_orders AS DOUBLE) / CAST(orders AS DOUBLE) END AS return_rate_pct
    FROM p LEFT JOIN top_reason t USING (product_id, product_name, category)
    WHERE orders >= 20 AND CASE WHEN CAST(orders AS DOUBLE) != 0 THEN 100.0 * CAST(returned_orders AS DOUBLE) / CAST(orders AS DOUBLE) END >= 15.0
),
drivers AS (
SELECT product_id, product_name, category, CAST(orders AS BIGINT) AS orders, units, n / 100.0 AS net_revenue,
       rf / 100.0 AS refunded, wo / 100.0 AS writeoff, returned_orders, top_return_reason,
       (rf + wo) / 100.0 AS returns_cost, return_rate_pct,
       CAST(row_number() OVER (ORDER BY rf + wo DESC, product_id, product_name, category) AS INTEGER) AS position
FROM e QUALIFY position <= 5
),
per_product AS (
    SELECT product_id, count(*) AS orders, CAST(sum(CAST(round_even(revenue_lost_to_returns * 100.0, 0) AS BIGINT)) AS BIGINT) AS rf, CAST(sum(CASE WHEN return_flag = 1 THEN CAST(round_even(cogs * 100.0, 0) AS BIGINT) ELSE 0 END) AS BIGINT) AS wo
    FROM fact GROUP BY product_id
),
costed AS (SELECT *, rf + wo AS cost, sum(rf + wo) OVER () AS total FROM per_product),
top AS (
    SELECT *, row_number() OVER (ORDER BY cost DESC, product_id) AS pareto_rank FROM costed
    QUALIFY pareto_rank <= 12
),
shared AS (
    SELECT *, CASE WHEN CAST(total AS DOUBLE) != 0 THEN 100.0 * CAST(cost AS DOUBLE) / CAST(total AS DOUBLE) END AS share_pct FROM top WHERE total > 0
),
running AS (
    SELECT *, sum(share_pct) OVER (ORDER BY pareto_rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS cum_share_pct
    FROM shared
)
SELECT CAST(pareto_rank AS INTEGER) AS pareto_rank, r.product_id, CAST(orders AS BIGINT) AS orders,
       rf / 100.0 AS refunded, wo / 100.0 AS writeoff, cost / 100.0 AS returns_cost, share_pct, cum_share_pct,
       r.product_id IN (SELECT product_id FROM drivers) AS on_watchlist,
       coalesce(pareto_rank = (SELECT min(pareto_rank) FROM running WHERE cum_share_pct >= 80.0), false)
           AS is_80_line
FROM running r ORDER BY pareto_rank
