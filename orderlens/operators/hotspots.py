"""Slices of the order data that return far more than their surroundings."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import exprs as X
from orderlens.session import scratch_path, stage

DIMENSIONS = ("category", "product_id", "customer_region", "customer_segment", "order_year_month")
# A hotspot has so many orders, returns so many percent of them, and lies so many standard
# errors above each slice around it.
MIN_ORDERS = 50
MIN_RETURN_PCT = 15
MIN_ERRORS = 3


def slice_kinds() -> list[tuple[str, ...]]:
    """The sets of columns that can define a slice, the empty one included; products are
    looked at within their category only."""
    kinds = [kind for n in range(len(DIMENSIONS) + 1) for kind in combinations(DIMENSIONS, n)]
    return [kind for kind in kinds if "product_id" not in kind or "category" in kind]


def slice_totals(fact: DataFrame) -> DataFrame:
    """Orders, returns and their cost of every slice; a column that is free is null.

    Orders are first added up per combination of all five columns, and only these cells
    are counted into their many slices.
    """
    cost = f"{X.cents_sql('gross_revenue')} + {X.cents_sql('cogs')}"
    cells = fact.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("return_flag").cast("long").alias("returned_orders"),
        F.expr(f"sum({cost})").alias("_cost"), F.expr(f"sum(CASE WHEN return_flag = 1 THEN {cost} ELSE 0 END)").alias("_returns_cost"))
    sums = ("orders", "returned_orders", "_cost", "_returns_cost")
    slices = cells.groupingSets([list(kind) for kind in slice_kinds()], *DIMENSIONS).agg(
        *[F.sum(c).alias(c) for c in sums], *[F.grouping(c).alias(f"_free_{c}") for c in DIMENSIONS])
    given = F.lit(True)
    for c in DIMENSIONS:
        given = given & ((F.col(f"_free_{c}") == 1) | F.col(c).isNotNull())
    return slices.where(given).select(*DIMENSIONS, *sums)


def stands_out(hits: Column, n: Column, all_hits: Column, all_n: Column, errors: int = MIN_ERRORS) -> Column:
    """Whether ``hits`` of ``n`` lie ``errors`` standard errors or more above the share of
    ``all_hits`` in ``all_n``; never when that share is 0 or 1.

    Both sides are whole numbers once multiplied out.  Doubles decide unless they are
    nearly equal; then exact decimals do.
    """
    def sides(kind: str) -> tuple[Column, Column]:
        r, m, a, b = (c.cast(kind) for c in (hits, n, all_hits, all_n))
        above = r * b - m * a
        return above * above, F.lit(errors ** 2).cast(kind) * m * a * (b - a)

    left, right = sides("double")
    exact_left, exact_right = sides("decimal(19,0)")
    decided = F.when(F.abs(left - right) > 1e-9 * right, left > right).otherwise(exact_left >= exact_right)
    higher = hits.cast("double") / n > all_hits.cast("double") / all_n
    return (all_hits > 0) & (all_hits < all_n) & higher & decided


def return_hotspots(fact: DataFrame) -> DataFrame:
    """Slices with many returns that stand out from every slice one column broader.

    ``excess_cost`` is what their returns cost beyond the company's share of returns.
    Only slices large and bad enough are compared with their surroundings.
    """
    # Both sides of the comparison need these slices, so they are counted once.
    slices = stage(slice_totals(fact).where(F.col("orders") >= MIN_ORDERS), scratch_path(fact.sparkSession, "slices"))
    hot = slices.where(100 * F.col("returned_orders") >= MIN_RETURN_PCT * F.col("orders"))

    def without(column: str) -> Column:
        free = F.col(column).isNotNull()
        if column == "category":
            free = free & F.col("product_id").isNull()
        return F.when(free, F.struct(*[F.lit(None).cast("string").alias(c) if c == column else F.col(c) for c in DIMENSIONS]))

    around = hot.withColumn("_broader", F.explode(F.array_compact(F.array(*[without(c) for c in DIMENSIONS]))))
    broader = slices.select(
        *[F.col(c).alias(f"_{c}") for c in DIMENSIONS], F.col("orders").alias("_n"), F.col("returned_orders").alias("_r"))
    same = F.lit(True)
    for c in DIMENSIONS:
        same = same & F.col(f"_broader.{c}").eqNullSafe(F.col(f"_{c}"))
    compared = around.join(broader, same).groupBy(*hot.columns).agg(
        F.bool_and(stands_out(F.col("returned_orders"), F.col("orders"), F.col("_r"), F.col("_n"))).alias("_out"))
    company = fact.agg(F.avg("return_flag").alias("_share"))
    return compared.where("_out").crossJoin(F.broadcast(company)).select(
        *DIMENSIONS, "orders", "returned_orders", X.ratio("returned_orders", "orders", 100.0).alias("return_rate_pct"),
        X.dollars("_returns_cost").alias("returns_cost"),
        ((F.col("_returns_cost") - F.col("_share") * F.col("_cost")) / 100.0).alias("excess_cost"))
