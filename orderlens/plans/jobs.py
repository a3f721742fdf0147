"""Ready-to-run jobs over a folder of order tables.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds
``order_export.parquet`` and the reference tables (``reason_actions``,
``saved_slices``, ``product_catalog``, ``customer_master``,
``season_weights``), and returns a DataFrame.

Jobs that analyse the fact table share one build of it per session and source
folder: the first one runs :func:`~orderlens.plans.fact_build.build_fact` into
the session's shared work folder and later ones read that written table, just as
a scheduled analysis would read the table the nightly build published.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import AnalysisConfig, CleaningConfig, SegmentConfig
from orderlens.operators import actions, catalog_repair, deliveries, hotspots
from orderlens.operators import cleaning as C
from orderlens.operators import features as Fe
from orderlens.operators import insights as I
from orderlens.operators import metrics as M
from orderlens.operators import monitoring as Mo
from orderlens.operators import quality as Q
from orderlens.operators import reconciliation as Re
from orderlens.operators import rollups as Ro
from orderlens.operators import sampling as Sa
from orderlens.plans import analysis as A
from orderlens.plans import history
from orderlens.plans.fact_build import FactBuild, build_fact
from orderlens.plans.totals import day_totals
from orderlens.schema import SOURCE_ORDER
from orderlens.session import scratch_path, size_shuffles, stage
from orderlens.sources import facts as io
from orderlens.sources import raw as R

# Parameters of the default dashboard slice.
DEFAULT_SLICE = {
    "start": "2024-03-01",
    "end": "2024-10-31",
    "regions": ("Coastline", "Highland"),
    "categories": (),
}

log = logging.getLogger(__name__)

_lock = threading.RLock()
_builds: dict[tuple[str, str], FactBuild] = {}
_totals: dict[tuple[str, str], DataFrame] = {}
_deduped: dict[tuple[str, str], DataFrame] = {}
_raw: dict[tuple[str, str], tuple[DataFrame, int]] = {}


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw export, re-laid out once per session if its scan cannot be split.

    The session's shuffles are sized for it.
    """
    key = _key(spark, source_dir)
    with _lock:
        if key not in _raw:
            df = R.read_order_export(spark, f"{source_dir.rstrip('/')}/order_export.parquet")
            _raw[key] = R.splittable_copy(df, scratch_path(spark, "raw")), df.count()
        raw, rows = _raw[key]
    size_shuffles(spark, rows)
    return raw


def typed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.read_raw_orders(raw_orders(spark, source_dir))


def _key(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    return (spark.sparkContext.applicationId, source_dir.rstrip("/"))


def fact_build(spark: SparkSession, source_dir: str) -> FactBuild:
    """The fact table of ``source_dir``, built once per session."""
    key = _key(spark, source_dir)
    with _lock:
        if key not in _builds:
            out = scratch_path(spark, "fact")
            _builds[key] = build_fact(spark, raw_orders(spark, source_dir), out,
                                      deduped=deduped_orders(spark, source_dir))
            _totals[key] = stage(day_totals(_builds[key].fact), f"{out}/day_totals")
        return _builds[key]


def stored_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day totals that are published with the fact table."""
    fact_build(spark, source_dir)
    return _totals[_key(spark, source_dir)]


def fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_build(spark, source_dir).fact


def deduped_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows after the drop and keep-first steps, staged once per session."""
    key = _key(spark, source_dir)
    with _lock:
        if key not in _deduped:
            typed = typed_orders(spark, source_dir)
            d = C.dedupe(C.valid_rows(typed), CleaningConfig(), SOURCE_ORDER)
            _deduped[key] = stage(d, scratch_path(spark, "deduped"))
        return _deduped[key]


def reason_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "reason_actions")


# --------------------------------------------------------- checks on the data


def region_reassignment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mo.region_reassignment(deduped_orders(spark, source_dir), table(spark, source_dir, "customer_master"))


def return_rate_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mo.return_rate_drift(fact(spark, source_dir))


def month_completeness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mo.month_completeness(fact(spark, source_dir))


def repair_orders_from_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_repair.repaired_orders(typed_orders(spark, source_dir), table(spark, source_dir, "product_catalog"))


def reconcile_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue ledger; an error if it does not end at the fact table's revenue."""
    repaired = C.repair_steps(Re.with_delivered_values(deduped_orders(spark, source_dir)), CleaningConfig())
    ledger = stage(Re.revenue_ledger(typed_orders(spark, source_dir), repaired), scratch_path(spark, "ledger"))
    Re.check_ledger(ledger, fact(spark, source_dir))
    return ledger.orderBy("position")


def explain_revenue_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Re.explain_revenue_change(fact(spark, source_dir))


def export_freshness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily deliveries; missing and low ones are logged."""
    days = stage(deliveries.export_freshness(typed_orders(spark, source_dir)), scratch_path(spark, "deliveries"))
    for day in days.where("status != 'ok'").orderBy("day").collect():
        log.warning("%s: delivery %s, %d rows", day.day, day.status, day.rows)
    return days


def order_corrections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.order_corrections(C.valid_rows(typed_orders(spark, source_dir)))


def return_hotspots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hotspots.return_hotspots(fact(spark, source_dir))


def win_back_targets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return actions.win_back_targets(fact(spark, source_dir))


def discount_cap_effect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return actions.discount_cap_effect(fact(spark, source_dir))


def insight_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.insight_history(fact(spark, source_dir))


# ------------------------------------------------------------ build and clean


def build_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw export to the cleaned, enriched fact table (written, then read back)."""
    return build_fact(spark, raw_orders(spark, source_dir), scratch_path(spark, "build-fact")).fact


def read_raw_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order rows; what could not be read is logged."""
    R.log_load_report(R.load_report(raw_orders(spark, source_dir)))
    return typed_orders(spark, source_dir)


def validate_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.schema_findings(raw_orders(spark, source_dir))


def coerce_numeric_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.coercion_report(raw_orders(spark, source_dir))


def coerce_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.date_parse_report(raw_orders(spark, source_dir))


def coerce_boolean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.flag_parse_report(raw_orders(spark, source_dir))


def drop_unrecoverable_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.drop_unrecoverable(typed_orders(spark, source_dir))


def drop_bad_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.drop_bad_dates(C.drop_unrecoverable(typed_orders(spark, source_dir)))


def dedupe_keep_first_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.dedupe_keep_first(C.valid_rows(typed_orders(spark, source_dir)))


def _after_quantity(spark, source_dir):
    return C.fix_negative_quantity(deduped_orders(spark, source_dir))


def _after_reset(spark, source_dir):
    return C.reset_out_of_range_price(_after_quantity(spark, source_dir))


def _after_price(spark, source_dir):
    return C.impute_price_median(_after_reset(spark, source_dir))


def _after_region(spark, source_dir):
    return C.impute_region_mode(_after_price(spark, source_dir))


def _after_reason(spark, source_dir):
    return C.fill_return_reason(_after_region(spark, source_dir))


def fix_negative_quantity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _after_quantity(spark, source_dir).select("order_id", "quantity", "quantity_adjusted")


def reset_out_of_range_price_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _after_reset(spark, source_dir).select("order_id", "unit_price", "price_reset")


def impute_price_median_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _after_price(spark, source_dir).select("order_id", "unit_price", "unit_price_imputed")


def impute_price_median_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.impute_price_median_approx(_after_reset(spark, source_dir)) \
        .select("order_id", "unit_price", "unit_price_imputed")


def impute_price_category_median_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.impute_price_category_median(_after_reset(spark, source_dir)) \
        .select("order_id", "unit_price", "unit_price_imputed")


def drop_missing_price_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = C.drop_missing_price(_after_reset(spark, source_dir))
    return df.where(F.col("_drop_step").isNull()).select("order_id", "unit_price",
                                                          "unit_price_imputed")


def impute_region_mode_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _after_region(spark, source_dir).select("order_id", "customer_region", "region_fill")


def drop_missing_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = C.drop_missing_region(_after_price(spark, source_dir))
    return df.where(F.col("_drop_step").isNull()).select("order_id", "customer_region")


def fill_return_reason_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _after_reason(spark, source_dir).select("order_id", "return_reason", "reason_filled")


def clip_discount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.clip_discount(_after_reason(spark, source_dir)) \
        .select("order_id", "discount_pct", "discount_fixed")


def soft_warnings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tagged = C.repair_steps(deduped_orders(spark, source_dir), CleaningConfig())
    return C.soft_warnings(tagged)


def clean_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    typed = typed_orders(spark, source_dir)
    return C.clean_orders(typed, CleaningConfig(), sort=True,
                          deduped=deduped_orders(spark, source_dir)).orders


def cleaning_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    typed = typed_orders(spark, source_dir)
    return C.clean_orders(typed, CleaningConfig(), deduped=deduped_orders(spark, source_dir)).audit


def quality_gate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    typed = typed_orders(spark, source_dir)
    orders = C.clean_orders(typed, CleaningConfig(), deduped=deduped_orders(spark, source_dir)).orders
    return Q.quality_checks(orders, CleaningConfig())


def cleaning_strategy_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderlens.plans.strategies import cleaning_strategy_matrix
    return cleaning_strategy_matrix(deduped_orders(spark, source_dir))


# ---------------------------------------------------------------- features


def _clean(spark, source_dir) -> DataFrame:
    return C.live_orders(C.repair_steps(deduped_orders(spark, source_dir), CleaningConfig()))


def money_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Fe.money_features(_clean(spark, source_dir)).select(
        "order_id", "return_flag", "discounted_unit_price", "gross_revenue", "cogs",
        "net_revenue", "revenue_lost_to_returns", "net_profit", "margin_pct")


def sku_return_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Fe.sku_return_rates(_clean(spark, source_dir))


def calendar_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Fe.calendar_features(_clean(spark, source_dir)) \
        .select("order_id", "order_year_month", "month")


def customer_rfm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Fe.customer_rfm(Fe.money_features(_clean(spark, source_dir)))


def segment_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = _clean(spark, source_dir)
    if orders.isEmpty():
        raise ValueError("there are no orders to segment customers by")
    return Fe.segment_customers(Fe.customer_rfm(Fe.money_features(orders)), SegmentConfig())


# ---------------------------------------------------------------- storage


def write_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = scratch_path(spark, "write-fact")
    io.write_fact(fact(spark, source_dir), path, partition_by_month=True)
    return io.read_fact(spark, path)


def read_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return io.read_fact(spark, io.fact_path(fact_build(spark, source_dir).path))


def audit_json_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return io.read_audit(spark, io.audit_path(fact_build(spark, source_dir).path))


def write_raw_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = scratch_path(spark, "raw-csv")
    from orderlens.sources.csv_export import write_raw_csv
    write_raw_csv(raw_orders(spark, source_dir), path)
    return R.read_raw_orders(R.read_raw_csv(spark, path))


# Landed files that the refresh job applies at a time.
REFRESH_FILES = 200


def incremental_fact_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every landed export file, in landing order, ``REFRESH_FILES`` at a time; the
    result equals the fact table built over the whole export."""
    from orderlens.plans import incremental
    raw = raw_orders(spark, source_dir)
    return incremental.refresh(spark, raw, scratch_path(spark, "refresh"), REFRESH_FILES)


def write_report_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    result = A.analyze(fact(spark, source_dir), AnalysisConfig(),
                       reason_actions(spark, source_dir)).persist()
    try:
        return io.write_tables(result.tables(), scratch_path(spark, "report-tables"))
    finally:
        result.unpersist()


# ---------------------------------------------------------------- analysis


def analyze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = fact(spark, source_dir)
    return A.analyze(f, AnalysisConfig(), reason_actions(spark, source_dir)).insights


def analyze_slice_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = DEFAULT_SLICE
    return A.slice_insights(fact(spark, source_dir), stored_totals(spark, source_dir), s["start"], s["end"],
                            s["regions"], s["categories"], AnalysisConfig(), reason_actions(spark, source_dir))


def analyze_saved_slices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each saved view's findings; views that select no rows are logged."""
    result = A.analyze_saved_slices(fact(spark, source_dir), table(spark, source_dir, "saved_slices"), AnalysisConfig(),
                                    reason_actions(spark, source_dir), stored_totals(spark, source_dir))
    empty = sorted(row.slice_id for row in result.empty_slices.collect())
    if empty:
        log.warning("%d saved views select no rows: %s", len(empty), ", ".join(empty))
    return result.insights


def slice_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = DEFAULT_SLICE
    return A.slice_orders(fact(spark, source_dir), s["start"], s["end"], s["regions"],
                          s["categories"]).select("order_id", "order_date", "customer_region",
                                                  "category")


def kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.kpis(fact(spark, source_dir))


def monthly_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.monthly_trend(fact(spark, source_dir))


def seasonal_drops_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.seasonal_drops(M.monthly_trend(fact(spark, source_dir)), AnalysisConfig())


def top_return_reason_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.top_return_reason(fact(spark, source_dir))


def category_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.category_performance(fact(spark, source_dir), AnalysisConfig())


def regional_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.regional_performance(fact(spark, source_dir))


def regional_share_shift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.regional_share_shift(M.regional_performance(fact(spark, source_dir)))


def top_return_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.top_return_drivers(fact(spark, source_dir), AnalysisConfig())


def segment_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.segment_summary(fact(spark, source_dir))


def return_pareto_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.return_pareto(fact(spark, source_dir), AnalysisConfig())


def kpi_deltas_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.kpi_deltas(M.monthly_trend(fact(spark, source_dir)))


def revenue_trend_overlay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    monthly = M.monthly_trend(fact(spark, source_dir))
    return M.revenue_trend_overlay(monthly, M.seasonal_drops(monthly, AnalysisConfig()))


def category_quadrant_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = fact(spark, source_dir)
    return M.category_quadrant(M.category_performance(f, AnalysisConfig()), M.kpis(f))


def dataset_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.dataset_profile(fact(spark, source_dir))


def insight_returns_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.returns_category(fact(spark, source_dir), AnalysisConfig(),
                              reason_actions=reason_actions(spark, source_dir))


def insight_returns_sku_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.returns_sku(fact(spark, source_dir), AnalysisConfig(),
                         reason_actions=reason_actions(spark, source_dir))


def insight_region_decline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.region_decline(fact(spark, source_dir), AnalysisConfig())


def insight_seasonal_drop_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.seasonal_drop(fact(spark, source_dir), AnalysisConfig())


def insight_churn_at_risk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.churn_at_risk(fact(spark, source_dir), AnalysisConfig())


def insight_discount_compression_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.discount_compression(fact(spark, source_dir), AnalysisConfig())


def rank_insights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    cands = A.candidates(fact(spark, source_dir), AnalysisConfig(), (),
                         reason_actions(spark, source_dir))
    return I.rank_insights(cands, AnalysisConfig().top_n_insights) \
        .select("rank", "key", "kind", "impact_usd").orderBy("rank")


# ---------------------------------------------------------------- rollups


def sales_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Ro.sales_cube(fact(spark, source_dir))


def category_monthly_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Ro.category_monthly_trend(fact(spark, source_dir))


def return_reason_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Ro.return_reason_mix(fact(spark, source_dir), reason_actions(spark, source_dir))


def segment_snapshots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Ro.segment_snapshots(fact(spark, source_dir), SegmentConfig())


def realised_price_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Ro.realised_price_drift(fact(spark, source_dir), table(spark, source_dir, "product_catalog"))


def customer_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Ro.customer_cohorts(fact(spark, source_dir))


def approx_distinct_customers_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Ro.approx_distinct_customers_monthly(fact(spark, source_dir))


# ---------------------------------------------------------------- sampling


def weighted_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sa.weighted_sample(table(spark, source_dir, "product_catalog"), 100_000, 7,
                              "product_id", "popularity")


def allocate_quota_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sa.allocate_quota(table(spark, source_dir, "product_catalog"), "category",
                             "popularity", 1_000_000)


def inject_defects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    typed = typed_orders(spark, source_dir)
    clean = C.clean_orders(typed, CleaningConfig(), deduped=deduped_orders(spark, source_dir)).orders
    text = stage(Sa.orders_as_text(clean), scratch_path(spark, "clean-text"))
    out = stage(Sa.inject_defects(text, 0.032, 42), scratch_path(spark, "defects"))
    from orderlens.sources.csv_export import write_text_csv
    write_text_csv(out, scratch_path(spark, "defects-csv"))
    return out
