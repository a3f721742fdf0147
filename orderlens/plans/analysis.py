"""The analysis job: metrics, breakdowns, insight detectors and ranking.

``analyze`` runs on one fact table (or any slice of it).  ``analyze_saved_slices``
runs the same analysis for every saved dashboard view in one Spark job: the
views are a small fixed reference table, broadcast once and matched against
every fact row, and every figure is then grouped by ``slice_id`` too, so there
is no driver-side loop over views.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import AnalysisConfig
from orderlens.errors import DataQualityError
from orderlens.operators import insights as I
from orderlens.operators import metrics as M
from orderlens.plans.totals import day_totals, findings_of_slice
from orderlens.schema import ANALYSIS_COLUMNS, INSIGHT_COLUMNS
from orderlens.session import bounded_broadcast

# Slices are a small reference table; never broadcast more than this many.
MAX_SLICES = 10_000

RANKED_COLUMNS = ("rank", "key", "kind", "impact_usd", "title", "tldr", "evidence", "action",
                  "owner", "horizon")


@dataclass
class AnalysisResult:
    """Lazy result tables of one analysis."""

    kpis: DataFrame
    monthly_trend: DataFrame
    seasonal_drops: DataFrame
    category_performance: DataFrame
    regional_performance: DataFrame
    top_return_drivers: DataFrame
    segment_summary: DataFrame
    candidates: DataFrame
    insights: DataFrame
    company: DataFrame

    def persist(self) -> "AnalysisResult":
        """Cache the small result tables so that writing all of them, insights
        included, computes each only once."""
        for df in (self.kpis, self.monthly_trend, self.seasonal_drops, self.category_performance,
                   self.regional_performance, self.top_return_drivers, self.segment_summary,
                   self.candidates, self.company):
            df.persist()
        return self

    def unpersist(self) -> None:
        for df in (self.kpis, self.monthly_trend, self.seasonal_drops, self.category_performance,
                   self.regional_performance, self.top_return_drivers, self.segment_summary,
                   self.candidates, self.company):
            df.unpersist()

    def tables(self) -> dict[str, DataFrame]:
        return {
            "kpis": self.kpis,
            "monthly_trend": self.monthly_trend,
            "seasonal_drops": self.seasonal_drops,
            "category_performance": self.category_performance,
            "regional_performance": self.regional_performance,
            "top_return_drivers": self.top_return_drivers,
            "segment_summary": self.segment_summary,
            "insights": self.insights,
        }


def check_fact(fact: DataFrame) -> None:
    missing = [c for c in ANALYSIS_COLUMNS if c not in fact.columns]
    if missing:
        raise DataQualityError(f"fact rows lack required columns: {', '.join(missing)}")
    if fact.isEmpty():
        raise ValueError("no fact rows to analyse")


def candidates(fact: DataFrame, cfg: AnalysisConfig, by: Sequence[str] = (),
               reason_actions: DataFrame | None = None, *, kpi: DataFrame | None = None,
               categories: DataFrame | None = None, drivers: DataFrame | None = None,
               drops: DataFrame | None = None) -> DataFrame:
    """Rows of all six detectors, in the common insight columns."""
    kpi = kpi if kpi is not None else M.company_figures(fact, by, cfg.peak_months)
    parts = [
        I.returns_category(fact, cfg, by, reason_actions, categories=categories, kpi=kpi),
        I.returns_sku(fact, cfg, by, reason_actions, drivers=drivers, kpi=kpi),
        I.region_decline(fact, cfg, by, kpi=kpi),
        I.seasonal_drop(fact, cfg, by, drops=drops),
        I.churn_at_risk(fact, cfg, by, kpi=kpi),
        I.discount_compression(fact, cfg, by, kpi=kpi),
    ]
    out = parts[0].select(*by, *INSIGHT_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*by, *INSIGHT_COLUMNS))
    return out


def analyze(fact: DataFrame, cfg: AnalysisConfig | None = None,
            reason_actions: DataFrame | None = None, by: Sequence[str] = (),
            check: bool = True) -> AnalysisResult:
    """Compute every result table and the ranked insights (lazily)."""
    cfg = cfg or AnalysisConfig()
    if check:
        check_fact(fact)
    kpi = M.kpis(fact, by)
    monthly = M.monthly_trend(fact, by)
    drops = M.seasonal_drops(monthly, cfg, by)
    cats = M.category_performance(fact, cfg, by)
    regions = M.regional_performance(fact, by)
    drivers = M.top_return_drivers(fact, cfg, by)
    segments = M.segment_summary(fact, by)
    company = M.company_figures(fact, by, cfg.peak_months)
    cands = candidates(fact, cfg, by, reason_actions, kpi=company,
                       categories=cats, drivers=drivers, drops=drops)
    ranked = I.rank_insights(cands, cfg.top_n_insights, by, cfg.reserve_sku_slot)
    insights = ranked.select(*by, *RANKED_COLUMNS).orderBy(*by, "rank")
    return AnalysisResult(kpi, monthly, drops, cats, regions, drivers, segments, cands, insights,
                          company)


def slice_predicate(start: dt.date | str | None, end: dt.date | str | None,
                    regions: Sequence[str] = (), categories: Sequence[str] = ()) -> Column:
    """Inclusive date range and optional exact-match region and category lists.

    A reversed range is swapped; an empty list means all; a NULL region or
    category never matches a non-empty list.
    """
    def as_date(v):
        return dt.date.fromisoformat(v) if isinstance(v, str) else v

    start, end = as_date(start), as_date(end)
    if start is not None and end is not None and start > end:
        start, end = end, start
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("order_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("order_date") <= F.lit(end))
    if regions:
        cond = cond & F.coalesce(F.col("customer_region").isin(list(regions)), F.lit(False))
    if categories:
        cond = cond & F.coalesce(F.col("category").isin(list(categories)), F.lit(False))
    return cond


def slice_orders(fact: DataFrame, start, end, regions: Sequence[str] = (),
                 categories: Sequence[str] = (), split_by_month: bool = False) -> DataFrame:
    """Fact rows of one dashboard slice; the predicate reaches the Parquet scan.  For a table that is
    ``split_by_month`` the date range also skips the folders of other months."""
    part = fact.where(slice_predicate(start, end, regions, categories))
    if not split_by_month:
        return part
    month = lambda day: F.date_format(F.lit(day).cast("date"), "yyyy-MM")
    if start is not None:
        part = part.where(F.col("order_year_month") >= month(start))
    if end is not None:
        part = part.where(F.col("order_year_month") <= month(end))
    return part


def analyze_slice(fact: DataFrame, start, end, regions: Sequence[str] = (),
                  categories: Sequence[str] = (), cfg: AnalysisConfig | None = None,
                  reason_actions: DataFrame | None = None) -> AnalysisResult:
    """The full analysis recomputed on one slice; customer segments keep the
    labels of the full table.  An empty slice is an error."""
    part = slice_orders(fact, start, end, regions, categories)
    if part.isEmpty():
        raise ValueError("the selected slice has no rows")
    return analyze(part, cfg, reason_actions, check=False)


def slice_insights(fact: DataFrame, totals: DataFrame, start, end, regions: Sequence[str] = (),
                   categories: Sequence[str] = (), cfg: AnalysisConfig | None = None,
                   reason_actions: DataFrame | None = None) -> DataFrame:
    """The ranked insights of :func:`analyze_slice` alone, from the stored day ``totals`` of ``fact``."""
    part = slice_orders(totals, start, end, regions, categories)
    if part.isEmpty():
        raise ValueError("the selected slice has no rows")
    orders = slice_orders(fact, start, end, regions, categories)
    return findings_of_slice(orders, part, cfg or AnalysisConfig(), (), reason_actions).select(*RANKED_COLUMNS).orderBy("rank")


def normalise_slices(slices: DataFrame) -> DataFrame:
    """Saved views with their date range put in order and list sizes at hand."""
    s, e = F.col("start_date"), F.col("end_date")
    both = s.isNotNull() & e.isNotNull()
    return slices.select(
        "slice_id",
        F.when(both, F.least(s, e)).otherwise(s).alias("_lo"),
        F.when(both, F.greatest(s, e)).otherwise(e).alias("_hi"),
        F.coalesce(F.col("regions"), F.array().cast("array<string>")).alias("_regions"),
        F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("_categories"),
    )


def _in_slice() -> Column:
    d = F.col("order_date")
    return (
        (F.col("_lo").isNull() | (d >= F.col("_lo")))
        & (F.col("_hi").isNull() | (d <= F.col("_hi")))
        & ((F.size("_regions") == 0)
           | F.coalesce(F.array_contains("_regions", F.col("customer_region")), F.lit(False)))
        & ((F.size("_categories") == 0)
           | F.coalesce(F.array_contains("_categories", F.col("category")), F.lit(False)))
    )


def sliced_fact(fact: DataFrame, slices: DataFrame) -> DataFrame:
    """Every fact row once per saved view containing it, tagged with ``slice_id``.

    Only the analysis columns are carried, and the match runs inside the scan
    stage against the broadcast view list, so the copies are consumed by partial
    aggregations before any shuffle.
    """
    views = bounded_broadcast(normalise_slices(slices), MAX_SLICES)
    cols = [c for c in (*ANALYSIS_COLUMNS, "order_year_month") if c in fact.columns]
    return _tagged(fact.select(*cols), views)


def _tagged(rows: DataFrame, views: DataFrame) -> DataFrame:
    return rows.join(views, on=_in_slice(), how="inner").drop("_lo", "_hi", "_regions", "_categories")


@dataclass
class SavedSliceResult:
    insights: DataFrame      # slice_id, rank, key, kind, impact_usd
    empty_slices: DataFrame  # slice_id of views selecting no rows


def analyze_saved_slices(fact: DataFrame, slices: DataFrame,
                         cfg: AnalysisConfig | None = None,
                         reason_actions: DataFrame | None = None,
                         totals: DataFrame | None = None) -> SavedSliceResult:
    """Ranked insights of every saved view, computed together.

    Views are matched with the day ``totals`` of ``fact`` (summed here if not given); only products
    and customers are counted from the orders in each view.
    """
    cfg = cfg or AnalysisConfig()
    views = bounded_broadcast(normalise_slices(slices), MAX_SLICES)
    part = _tagged(totals if totals is not None else day_totals(fact), views)
    ranked = findings_of_slice(sliced_fact(fact, slices), part, cfg, ("slice_id",), reason_actions)
    insights = ranked.select("slice_id", "rank", "key", "kind", "impact_usd").orderBy("slice_id", "rank")
    empty = slices.select("slice_id").join(part.select("slice_id").distinct(), on="slice_id", how="left_anti")
    return SavedSliceResult(insights=insights, empty_slices=empty)
