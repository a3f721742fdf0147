-- Raw order export to fact rows, as a chain of named steps (DuckDB dialect).
-- Each query file appends its own SELECT (or further CTEs) to this chain.
WITH
-- Text values that mean "no value", matched exactly as written.
null_tokens(tok) AS (
    VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
           ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'),
           ('n/a'), ('nan'), ('null')
),
tokened AS (
    SELECT
        CASE WHEN order_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE order_id END AS order_id,
        CASE WHEN order_date IN (SELECT tok FROM null_tokens) THEN NULL ELSE order_date END AS order_date,
        CASE WHEN customer_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN customer_region IN (SELECT tok FROM null_tokens) THEN NULL ELSE customer_region END AS customer_region,
        CASE WHEN product_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE product_id END AS product_id,
        CASE WHEN product_name IN (SELECT tok FROM null_tokens) THEN NULL ELSE product_name END AS product_name,
        CASE WHEN category IN (SELECT tok FROM null_tokens) THEN NULL ELSE category END AS category,
        CASE WHEN quantity IN (SELECT tok FROM null_tokens) THEN NULL ELSE quantity END AS quantity,
        CASE WHEN unit_price IN (SELECT tok FROM null_tokens) THEN NULL ELSE unit_price END AS unit_price,
        CASE WHEN unit_cost IN (SELECT tok FROM null_tokens) THEN NULL ELSE unit_cost END AS unit_cost,
        CASE WHEN discount_pct IN (SELECT tok FROM null_tokens) THEN NULL ELSE discount_pct END AS discount_pct,
        returned AS returned_text,
        CASE WHEN return_reason IN (SELECT tok FROM null_tokens) THEN NULL ELSE return_reason END AS return_reason,
        export_file, line_no, ingested_at
    FROM order_export
),
numbers AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(quantity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity,
        CASE WHEN regexp_full_match(unit_price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS unit_price,
        CASE WHEN regexp_full_match(unit_cost, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(regexp_replace(unit_cost, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS unit_cost,
        CASE WHEN regexp_full_match(discount_pct, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(regexp_replace(discount_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS discount_pct
    )
    FROM tokened
),
typed AS (
    SELECT
        order_id,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
        customer_id, customer_region, product_id, product_name, category,
        CASE WHEN isinf(quantity) THEN NULL ELSE quantity END AS quantity,
        CASE WHEN isinf(unit_price) THEN NULL ELSE unit_price END AS unit_price,
        CASE WHEN isinf(unit_cost) THEN NULL ELSE unit_cost END AS unit_cost,
        CASE WHEN isinf(discount_pct) THEN NULL ELSE discount_pct END AS discount_pct,
        coalesce(returned_text IN ('True', 'true', 'TRUE', '1'), false) AS returned,
        return_reason,
        export_file, line_no, ingested_at
    FROM numbers
),
recoverable AS (
    SELECT * FROM typed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND quantity IS NOT NULL AND unit_cost IS NOT NULL
),
dated AS (
    SELECT * FROM recoverable WHERE order_date IS NOT NULL
),
deduped AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, export_file, line_no) = 1
),
whole AS (
    SELECT * REPLACE (TRY_CAST(trunc(abs(quantity)) AS BIGINT) AS quantity),
           quantity < 0 AS quantity_adjusted
    FROM deduped
),
ranged AS (
    SELECT * REPLACE (CASE WHEN unit_price BETWEEN 0.01 AND 100000.0 THEN unit_price END AS unit_price),
           coalesce(unit_price IS NOT NULL AND NOT (unit_price BETWEEN 0.01 AND 100000.0), false) AS price_reset
    FROM whole
),
price_median AS (
    SELECT median(unit_price) AS m FROM ranged
),
priced AS (
    SELECT ranged.* REPLACE (coalesce(ranged.unit_price, price_median.m) AS unit_price),
           ranged.unit_price IS NULL AS unit_price_imputed
    FROM ranged CROSS JOIN price_median
),
region_counts AS (
    SELECT customer_id, customer_region, count(*) AS n
    FROM priced WHERE customer_region IS NOT NULL
    GROUP BY customer_id, customer_region
),
customer_mode AS (
    SELECT customer_id, customer_region AS mode_region
    FROM region_counts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, customer_region) = 1
),
region_first AS (
    SELECT priced.* REPLACE (coalesce(priced.customer_region, customer_mode.mode_region) AS customer_region),
           CASE WHEN priced.customer_region IS NULL AND customer_mode.mode_region IS NOT NULL
                THEN 'customer' END AS region_fill
    FROM priced LEFT JOIN customer_mode ON priced.customer_id = customer_mode.customer_id
),
global_mode AS (
    SELECT customer_region AS g
    FROM (SELECT customer_region, count(*) AS n FROM region_first
          WHERE customer_region IS NOT NULL GROUP BY customer_region)
    ORDER BY n DESC, customer_region
    LIMIT 1
),
regioned AS (
    SELECT region_first.* REPLACE (
               coalesce(region_first.customer_region, global_mode.g) AS customer_region,
               CASE WHEN region_first.customer_region IS NULL AND global_mode.g IS NOT NULL
                    THEN 'global' ELSE region_first.region_fill END AS region_fill)
    FROM region_first LEFT JOIN global_mode ON true
),
reasoned AS (
    SELECT * REPLACE (CASE WHEN returned AND return_reason IS NULL THEN 'Unknown'
                           ELSE return_reason END AS return_reason),
           coalesce(returned AND return_reason IS NULL, false) AS reason_filled
    FROM regioned
),
discounted AS (
    SELECT * REPLACE (least(greatest(coalesce(discount_pct, 0.0), 0.0), 100.0) AS discount_pct),
           (discount_pct IS NULL OR discount_pct < 0 OR discount_pct > 100) AS discount_fixed
    FROM reasoned
),
clean AS (
    SELECT order_id, order_date, customer_id, customer_region, product_id, product_name, category,
           quantity, unit_price, unit_cost, discount_pct, returned, return_reason,
           quantity_adjusted, unit_price_imputed, export_file, line_no, ingested_at
    FROM discounted
),
money_raw AS (
    SELECT *,
           CASE WHEN returned THEN 1 ELSE 0 END AS return_flag,
           unit_price * (1.0 - discount_pct / 100.0) AS u_dup
    FROM clean
),
money_raw2 AS (
    SELECT *, CAST(quantity AS DOUBLE) * u_dup AS u_gross, CAST(quantity AS DOUBLE) * unit_cost AS u_cogs
    FROM money_raw
),
money_raw3 AS (
    SELECT *, u_gross * (1 - return_flag) AS u_net, u_gross * return_flag AS u_lost FROM money_raw2
),
money AS (
    SELECT * EXCLUDE (u_dup, u_gross, u_cogs, u_net, u_lost),
           round_even(u_dup * 100.0, 0) / 100.0 AS discounted_unit_price,
           round_even(u_gross * 100.0, 0) / 100.0 AS gross_revenue,
           round_even(u_cogs * 100.0, 0) / 100.0 AS cogs,
           round_even(u_net * 100.0, 0) / 100.0 AS net_revenue,
           round_even(u_lost * 100.0, 0) / 100.0 AS revenue_lost_to_returns,
           round_even((u_net - u_cogs) * 100.0, 0) / 100.0 AS net_profit,
           CASE WHEN u_net != 0 THEN round_even((u_net - u_cogs) / u_net * 10000.0, 0) / 10000.0 END
               AS margin_pct,
           strftime(order_date, '%Y-%m') AS order_year_month,
           CAST(month(order_date) AS INTEGER) AS month
    FROM money_raw3
),
sku_rates AS (
    SELECT product_id, count(*) AS orders, count_if(returned) AS returned_orders,
           round_even(count_if(returned) / count(*) * 10000.0, 0) / 10000.0 AS sku_return_rate
    FROM clean GROUP BY product_id
),
snapshot AS (
    SELECT max(order_date) AS snap FROM money
),
rfm AS (
    SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
           count(*) AS n_orders,
           CAST(sum(CAST(round_even(net_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) / 100.0 AS monetary,
           CAST(max(snap) - max(order_date) AS INTEGER) AS recency_days,
           CAST(max(snap) - min(order_date) AS INTEGER) AS tenure_days
    FROM money CROSS JOIN snapshot
    GROUP BY customer_id
),
segments AS (
    SELECT customer_id, n_orders, recency_days, tenure_days,
           CASE WHEN n_orders >= 5 AND recency_days <= 30 THEN 'Champion'
                WHEN tenure_days <= 30 THEN 'New'
                WHEN n_orders >= 3 AND recency_days <= 90 THEN 'Loyal'
                WHEN recency_days > 90 THEN 'At Risk'
                ELSE 'Occasional' END AS customer_segment
    FROM rfm
),
fact AS (
    SELECT m.order_id, m.order_date, m.order_year_month, m.month, m.customer_id, m.customer_region,
           s.customer_segment, m.product_id, m.product_name, m.category, m.quantity,
           m.quantity_adjusted, m.unit_price, m.unit_price_imputed, m.unit_cost, m.discount_pct,
           m.discounted_unit_price, m.returned, m.return_flag, m.return_reason, m.gross_revenue,
           m.net_revenue, m.cogs, m.revenue_lost_to_returns, m.net_profit, m.margin_pct,
           r.sku_return_rate, m.export_file, m.line_no, m.ingested_at
    FROM money m
    LEFT JOIN sku_rates r ON m.product_id = r.product_id
    LEFT JOIN segments s ON m.customer_id = s.customer_id
)
