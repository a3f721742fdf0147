"""The ranked findings as they stood at every month end.

The analysis isn't run again for each month end.  Orders are first summed per month and region,
category, product or customer.  Totals to date then follow by adding up months, and the
detectors judge all month ends together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import AnalysisConfig, SegmentConfig
from orderlens.functions import exprs as X
from orderlens.operators import metrics as M
from orderlens.operators.features import segment_label
from orderlens.plans import totals as T
from orderlens.session import scratch_path, stage

BY = ("as_of",)


def _month_ends(first: str, last: str) -> Column:
    """The last days of the months from ``first`` to ``last``, both given as SQL for a date."""
    return F.expr(f"transform(sequence({first}, {last}, interval 1 month), m -> last_day(m))")


def totals_to_date(months: DataFrame, keys: Sequence[str], sums: Sequence[str], extremes: Mapping[str, Column] | None = None) -> DataFrame:
    """Running totals of monthly rows at every month end, from a key's first month on.

    ``months`` has ``keys``, the first day of the month as ``_month``, the ``sums``, and the last
    month of the table as ``_end``.  ``extremes`` are further aggregates to date, by name.  Totals hold until the
    key's next month with orders, so no join with a calendar is needed, and no window
    holds more than one key's months.
    """
    key = Window.partitionBy(*keys).orderBy("_month")
    to_date = key.rowsBetween(Window.unboundedPreceding, 0)
    running = months.select(
        *keys, "_month", "_end", *[F.sum(c).over(to_date).alias(c) for c in sums], *[e.over(to_date).alias(name) for name, e in (extremes or {}).items()],
        F.add_months(F.lead("_month").over(key), -1).alias("_until"))
    return running.withColumn("as_of", F.explode(_month_ends("_month", "coalesce(_until, _end)"))).drop("_month", "_until", "_end")


def findings_at_month_ends(fact: DataFrame, cfg: AnalysisConfig | None = None, seg_cfg: SegmentConfig | None = None) -> DataFrame:
    """``as_of``, ``rank``, ``key``, ``kind`` and ``impact_usd`` of the findings that the analysis would
    choose from the orders up to each month end, customers being labelled as of that day."""
    cfg = cfg or AnalysisConfig()
    work = scratch_path(fact.sparkSession, "history")
    end = fact.agg(F.trunc(F.max("order_date"), "month").alias("_end"))
    month = F.trunc("order_date", "month").alias("_month")

    def monthly(rows: DataFrame, keys: Sequence[str], measures: Sequence[Column], name: str) -> DataFrame:
        return stage(rows.groupBy(*keys, month).agg(*measures).crossJoin(F.broadcast(end)), f"{work}/{name}")

    totals = stage(T.day_totals(fact).crossJoin(F.broadcast(end)), f"{work}/totals")
    to_date = totals.withColumn("as_of", F.explode(_month_ends("trunc(order_date, 'month')", "_end")))

    people = totals_to_date(
        monthly(fact, ["customer_id"], [F.count(F.lit(1)).alias("n_orders"), X.sum_cents("net_revenue").alias("_net"),
                                        F.min("order_date").alias("_first"), F.max("order_date").alias("_last")], "customers"),
        ["customer_id"], ["n_orders", "_net"], {"_first": F.min("_first"), "_last": F.max("_last")})
    people = people.withColumns({"recency_days": F.datediff("as_of", "_last"), "tenure_days": F.datediff("as_of", "_first")})
    lapsed = people.where(segment_label(seg_cfg) == "At Risk").groupBy("as_of").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_net").alias("_net"), F.avg("recency_days").alias("avg_days_silent"),
        F.lit(None).cast("string").alias("top_category"))
    buyers = people.groupBy("as_of").agg(F.count(F.lit(1)).alias("customers"))
    company = stage(T.company_figures(to_date, buyers, cfg, BY), f"{work}/company")

    names = ["product_id", "product_name", "category"]
    products = T.with_return_figures(totals_to_date(
        monthly(fact.where("product_name IS NOT NULL AND category IS NOT NULL"), names, T.order_sums(), "products"), names, T.SUMS))
    eligible = products.where((F.col("orders") >= cfg.min_sku_volume) & (F.col("return_rate_pct") >= cfg.threshold_pct))
    # A product's reasons only shape its prose, which a history leaves out.
    drivers = M.top_n(eligible.withColumns({"_cost_cents": F.expr("_refunded + _writeoff"), "top_return_reason": F.lit("")}), BY,
                      "_cost_cents DESC, product_id ASC, product_name ASC, category ASC", cfg.top_n_return_drivers, "position")

    ranked = T.findings(to_date, company, drivers, lapsed, cfg, BY)
    return stage(ranked.select("as_of", "rank", "key", "kind", "impact_usd").crossJoin(
        F.broadcast(end.select(F.last_day("_end").alias("_last_as_of")))), f"{work}/findings")


def insight_history(fact: DataFrame, cfg: AnalysisConfig | None = None, seg_cfg: SegmentConfig | None = None) -> DataFrame:
    """Every month end's findings with what became of them.

    ``previous_impact_usd`` is the finding's value one month end earlier, ``months_open`` for how many
    month ends in a row it has stood, and ``dropped_next`` whether the next one lacks it
    (null at the last).
    """
    number = F.year("as_of") * 12 + F.month("as_of")
    key = Window.partitionBy("key").orderBy("as_of")
    rows = findings_at_month_ends(fact, cfg, seg_cfg).withColumn("_n", number)
    rows = rows.withColumns({
        "_run": F.col("_n") - F.row_number().over(key), "_before": F.lag("_n").over(key), "_after": F.lead("_n").over(key),
        "_impact": F.lag("impact_usd").over(key)})
    return rows.select(
        "as_of", "rank", "key", "kind", "impact_usd",
        F.when(F.col("_before") == F.col("_n") - 1, F.col("_impact")).alias("previous_impact_usd"),
        F.row_number().over(Window.partitionBy("key", "_run").orderBy("as_of")).alias("months_open"),
        F.when(F.col("as_of") < F.col("_last_as_of"), F.coalesce(F.col("_after") != F.col("_n") + 1, F.lit(True))).alias("dropped_next"),
    ).orderBy("as_of", "rank")
