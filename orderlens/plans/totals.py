"""Findings from totals per day, region and category instead of from every order.

There are as many totals as days, regions, categories and return reasons, however many orders.
Any slice by date, region and category adds up from them, so only products and lapsed customers are
still counted from orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import AnalysisConfig
from orderlens.functions import exprs as X
from orderlens.operators import insights as I
from orderlens.operators import metrics as M
from orderlens.schema import INSIGHT_COLUMNS
from orderlens.session import as_constants, join_by

SUMS = ("orders", "returned_orders", "_net", "_profit", "_refunded", "_writeoff")


def order_sums() -> list[Column]:
    """What is summed for each group of orders; money in cents."""
    return [F.count(F.lit(1)).alias("orders"), F.sum("return_flag").cast("long").alias("returned_orders"),
            X.sum_cents("net_revenue").alias("_net"), X.sum_cents("net_profit").alias("_profit"),
            X.sum_cents("revenue_lost_to_returns").alias("_refunded"), F.expr(f"{M.FLAGGED_COGS} AS _writeoff")]


def day_totals(fact: DataFrame) -> DataFrame:
    """Sums per day, region, category and reason for return, with the sum of discounts."""
    reason = F.when(F.col("return_flag") == 1, F.col("return_reason")).alias("_reason")
    return fact.groupBy("order_date", "order_year_month", "month", "customer_region", "category", reason).agg(
        *order_sums(), F.sum("discount_pct").alias("_discounts"))


def month_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Day totals summed per month; ``order_date`` becomes the month's latest day with orders."""
    return totals.groupBy(*by, "order_year_month", "month", "customer_region", "category", "_reason").agg(
        *[F.sum(c).alias(c) for c in (*SUMS, "_discounts")], F.max("order_date").alias("order_date"))


def company_figures(totals: DataFrame, customers: DataFrame, cfg: AnalysisConfig, by: Sequence[str] = ()) -> DataFrame:
    """The period-wide figures that the detectors compare with.  ``customers`` has their number per ``by``."""
    peak, late = F.col("month").isin(list(cfg.peak_months)), F.col("month") > 6

    def part(where: Column, c: str) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(c))), F.lit(0))

    figures = totals.groupBy(*by).agg(
        F.sum("orders").alias("orders"), F.sum("returned_orders").alias("returned_orders"), F.max("order_date").alias("_latest"),
        X.dollars(F.sum("_net")).alias("net_revenue"),
        part(~late, "orders").alias("company_orders_h1"), part(late, "orders").alias("company_orders_h2"),
        part(late, "returned_orders").alias("_company_h2_ret"),
        part(peak, "orders").alias("_peak_rows"), part(~peak, "orders").alias("_rest_rows"),
        part(peak, "_profit").alias("_pp"), part(peak, "_net").alias("_pn"),
        part(~peak, "_profit").alias("_rp"), part(~peak, "_net").alias("_rn"),
        part(peak, "_discounts").alias("_dp"), part(~peak, "_discounts").alias("_dr"))
    return join_by(figures, customers, by).withColumns({
        "return_rate_pct": X.ratio("returned_orders", "orders", 100.0),
        "avg_discount_peak_pct": X.ratio("_dp", "_peak_rows"), "avg_discount_rest_pct": X.ratio("_dr", "_rest_rows")})


def with_return_figures(sums: DataFrame) -> DataFrame:
    """The figures that the detectors of returns read, in dollars and percent."""
    return sums.withColumns({
        "returns_cost": X.dollars("_refunded + _writeoff"), "refunded": X.dollars("_refunded"),
        "writeoff": X.dollars("_writeoff"), "return_rate_pct": X.ratio("returned_orders", "orders", 100.0)})


def categories(totals: DataFrame, cfg: AnalysisConfig, by: Sequence[str] = ()) -> DataFrame:
    """Each category's returns with its most frequent reason; ties go to the smallest text."""
    reasons = totals.where("category IS NOT NULL").groupBy(*by, "category", "_reason").agg(*[F.sum(c).alias(c) for c in SUMS])
    first = F.min_by("_reason", F.when(F.col("_reason").isNotNull(), F.struct((-F.col("returned_orders")).alias("n"), F.col("_reason"))))
    sums = reasons.groupBy(*by, "category").agg(*[F.sum(c).alias(c) for c in SUMS], F.coalesce(first, F.lit("")).alias("top_return_reason"))
    return with_return_figures(sums).withColumn("low_volume", F.col("orders") < cfg.min_category_volume)


def region_halves(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each region's revenue and orders per half-year, and the second one's returned orders."""
    halves = {"_h1": ("month <= 6", "_net"), "_h2": ("month > 6", "_net"), "_h1_rows": ("month <= 6", "orders"),
              "_h2_rows": ("month > 6", "orders"), "_h2_ret": ("month > 6", "returned_orders")}
    return totals.where("customer_region IS NOT NULL").groupBy(*by, "customer_region").agg(
        *[F.expr(f"coalesce(sum(CASE WHEN {where} THEN {c} END), 0) AS {name}") for name, (where, c) in halves.items()])


def seasonal_drops(totals: DataFrame, cfg: AnalysisConfig, by: Sequence[str] = ()) -> DataFrame:
    """Months that fell by at least the threshold against the month before."""
    months = totals.groupBy(*by, "order_year_month").agg(F.sum("_net").alias("_net"), F.sum("orders").alias("orders"))
    before = Window.partitionBy(*by).orderBy("order_year_month")
    trend = months.withColumns({"_prev": F.lag("_net").over(before), "prev_orders": F.lag("orders").over(before)}).select(
        *by, "order_year_month", "orders", "prev_orders", X.dollars("_net").alias("net_revenue"),
        X.dollars("_prev").alias("prev_net_revenue"), X.ratio("_net - _prev", "_prev", 100.0).alias("mom_net_pct"),
        F.expr(f"{M.month_label_sql('order_year_month')} AS month_label"))
    return M.seasonal_drops(trend, cfg, by)


def findings(totals: DataFrame, company: DataFrame, drivers: DataFrame, lapsed: DataFrame, cfg: AnalysisConfig,
             by: Sequence[str] = (), reason_actions: DataFrame | None = None) -> DataFrame:
    """The ranked findings, given the products that drive returns and the lapsed customers."""
    per_category, regions, drops = categories(totals, cfg, by), region_halves(totals, by), seasonal_drops(totals, cfg, by)
    if not by:
        # One row, or one per category, region, month or listed product.
        company, drivers, lapsed, per_category, regions, drops = as_constants(
            company, drivers, lapsed, per_category, regions, drops)
    found = [
        I.returns_category(totals, cfg, by, reason_actions, categories=per_category, kpi=company),
        I.returns_sku(totals, cfg, by, reason_actions, drivers=drivers, kpi=company),
        I.region_decline(totals, cfg, by, kpi=company, regions=regions),
        I.seasonal_drop(totals, cfg, by, drops=drops),
        I.churn_at_risk(totals, cfg, by, kpi=company, lapsed=lapsed),
        I.discount_compression(totals, cfg, by, kpi=company),
    ]
    candidates = found[0].select(*by, *INSIGHT_COLUMNS)
    for more in found[1:]:
        candidates = candidates.union(more.select(*by, *INSIGHT_COLUMNS))
    return I.rank_insights(candidates, cfg.top_n_insights, by, cfg.reserve_sku_slot)


def findings_of_slice(fact: DataFrame, totals: DataFrame, cfg: AnalysisConfig, by: Sequence[str] = (),
                      reason_actions: DataFrame | None = None) -> DataFrame:
    """The findings of the analysis for a slice, or for many told apart by ``by``.

    ``fact`` and ``totals`` hold the slice's orders and day totals.
    """
    totals = month_totals(totals, by)
    people = fact.groupBy(*by).agg(F.count_distinct("customer_id").alias("customers"))
    company = company_figures(totals, people, cfg, by)
    latest = totals.groupBy(*by).agg(F.max("order_date").alias("_latest"))
    return findings(totals, company, M.top_return_drivers(fact, cfg, by), I.lapsed_customers(fact, by, latest), cfg, by, reason_actions)
