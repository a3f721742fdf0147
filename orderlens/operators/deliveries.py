"""Checks on how the order export is delivered: daily arrivals, and orders exported again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import exprs as X
from orderlens.schema import SOURCE_ORDER

# A delivery is low when it has less than this share of the mean of so many days before.
LOW_SHARE = 0.5
USUAL_DAYS = 28

# What an order can be exported again with, in the order of the export's columns.
CORRECTABLE = ("order_date", "customer_id", "customer_region", "product_id", "product_name", "category", "quantity",
               "unit_price", "unit_cost", "discount_pct", "returned", "return_reason")


def export_freshness(typed: DataFrame) -> DataFrame:
    """One row per calendar day (UTC) from the first landing to the last.

    ``latest_order_date`` is the latest order known by then that isn't dated ahead.  An order
    counts from the day it has landed and its date has come, so one running maximum over
    days gives it.  Windows run over days only.  No rows give no days.
    """
    landed = X.utc_date("ingested_at")
    cells = typed.where("ingested_at IS NOT NULL").groupBy(
        landed.alias("_landed"), "export_file", F.greatest(landed, "order_date").alias("_current")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("order_date").alias("_latest"))
    arrived = cells.groupBy(F.col("_landed").alias("day")).agg(
        F.count_distinct("export_file").alias("files"), F.sum("_rows").alias("rows"))
    current = cells.groupBy(F.col("_current").alias("day")).agg(F.max("_latest").alias("_latest"))
    days = cells.agg(F.min("_landed").alias("a"), F.max("_landed").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    by_day = Window.orderBy("day")
    before = by_day.rowsBetween(-USUAL_DAYS, -1)
    rows = days.join(arrived, "day", "left").join(current, "day", "left").fillna(0, ["files", "rows"])
    return rows.withColumns({
        "latest_order_date": F.max("_latest").over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
        "expected_rows": F.when(F.row_number().over(by_day) > USUAL_DAYS, F.avg("rows").over(before)),
    }).select(
        "day", "files", "rows", "latest_order_date", F.datediff("day", "latest_order_date").alias("days_behind"), "expected_rows",
        F.when(F.col("rows") == 0, "missing").when(F.col("rows") < LOW_SHARE * F.col("expected_rows"), "low")
        .otherwise("ok").alias("status"))


def _amount(row: str) -> Column:
    """What the order brings in, in dollars; NULL without a price."""
    value = X.round_half_even(
        F.col(f"{row}.quantity") * (F.col(f"{row}.unit_price") * (1 - F.coalesce(f"{row}.discount_pct", F.lit(0.0)) / 100)), 2)
    return F.when(F.col(f"{row}.unit_price").isNotNull(), F.when(F.col(f"{row}.returned"), F.lit(0.0)).otherwise(value))


def order_corrections(valid: DataFrame, order_by: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """Orders whose last exported row differs from the first, which is the one that cleaning keeps.

    ``valid`` are typed rows with all keys and a date.  Rows in between play no part.  The
    first and the last row come from one aggregation by order id.
    """
    position = F.struct(*[part for c in order_by for part in (F.col(c).isNull(), F.col(c))])
    row = F.struct("export_file", *CORRECTABLE)
    ends = valid.groupBy("order_id").agg(F.min_by(row, position).alias("kept"), F.max_by(row, position).alias("latest"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"kept.{c}").eqNullSafe(F.col(f"latest.{c}")), F.lit(c)) for c in CORRECTABLE]))
    return ends.withColumn("changed_columns", changed).where(F.size("changed_columns") > 0).select(
        "order_id", "changed_columns", F.col("kept.export_file").alias("kept_export_file"),
        F.col("latest.export_file").alias("latest_export_file"), _amount("kept").alias("kept_amount"),
        _amount("latest").alias("latest_amount"),
    ).withColumn("amount_change", X.dollars(X.cents(F.col("latest_amount")) - X.cents(F.col("kept_amount"))))
