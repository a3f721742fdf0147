-- audit_json: appended to fact_rows.sql
,
counts AS (
    SELECT (SELECT count(*) FROM typed) AS rows_in,
           (SELECT count(*) FROM typed) - (SELECT count(*) FROM recoverable) AS rows_dropped_unrecoverable,
           (SELECT count(*) FROM recoverable) - (SELECT count(*) FROM dated) AS rows_dropped_bad_dates,
           (SELECT count(*) FROM dated) - (SELECT count(*) FROM deduped) AS duplicates_removed,
           (SELECT count_if(quantity_adjusted) FROM whole) AS negative_quantities_fixed,
           (SELECT count_if(price_reset) FROM ranged) AS prices_out_of_range_reset,
           (SELECT count_if(unit_price_imputed) FROM priced) AS prices_imputed,
           0 AS rows_dropped_missing_price,
           (SELECT count_if(coalesce(region_fill = 'customer', false)) FROM regioned) AS regions_filled_by_customer_mode,
           (SELECT count_if(coalesce(region_fill = 'global', false)) FROM regioned) AS regions_filled_by_global_mode,
           0 AS rows_dropped_missing_region,
           (SELECT count_if(reason_filled) FROM reasoned) AS return_reasons_filled_unknown,
           (SELECT count_if(discount_fixed) FROM discounted) AS discounts_filled_or_clipped,
           (SELECT count(*) FROM clean) AS rows_out
)
SELECT COLUMNS(*)::BIGINT FROM counts
