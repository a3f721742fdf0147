"""Where revenue comes from: the value of all orders after each cleaning rule, and what moved it
from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.errors import DataQualityError
from orderlens.functions import exprs as X
from orderlens.operators import cleaning as C

STEPS = ("exported", "unrecoverable", "bad_dates", "duplicates", "quantities", "price_range", "prices_imputed",
         "discounts", "returns")


def order_value(quantity: Column, price: Column, discount: Column) -> Column:
    """An order's value in cents; 0 without a quantity or price, undiscounted without a discount."""
    return F.coalesce(X.cents(quantity * (price * (1 - F.coalesce(discount, F.lit(0.0)) / 100))), F.lit(0))


def with_delivered_values(deduped: DataFrame) -> DataFrame:
    """Deduplicated rows that also carry quantity, price and discount as delivered, for the ledger to
    value them once the repairs have changed them."""
    return deduped.withColumns({f"_raw_{c}": F.col(c) for c in ("quantity", "unit_price", "discount_pct")})


def revenue_ledger(typed: DataFrame, repaired: DataFrame) -> DataFrame:
    """Rows and value of all orders after each cleaning rule, and the change that the rule made.

    ``typed`` are all exported rows, ``repaired`` the result of the default repairs on
    :func:`with_delivered_values`.  Each of the two is read by one aggregation, which
    values its rows at every point that it covers.
    """
    q, p, d = (F.col(c) for c in ("quantity", "unit_price", "discount_pct"))
    raw_q, raw_p, raw_d = (F.col(f"_raw_{c}") for c in ("quantity", "unit_price", "discount_pct"))
    keyed = ~C.unrecoverable()
    dated = keyed & F.col("order_date").isNotNull()
    exported = order_value(q, p, d)
    before = [("exported", F.lit(True), exported), ("unrecoverable", keyed, exported), ("bad_dates", dated, exported)]
    final = order_value(q, p, d)
    after = [
        ("duplicates", order_value(raw_q, raw_p, raw_d)),
        ("quantities", order_value(q, raw_p, raw_d)),
        ("price_range", order_value(q, F.when(~F.col("price_reset"), raw_p), raw_d)),
        ("prices_imputed", order_value(q, p, raw_d)),
        ("discounts", final),
        ("returns", F.when(F.col("returned"), F.lit(0)).otherwise(final)),
    ]

    def totals(rows: DataFrame, points: list[tuple[str, Column, Column]]) -> DataFrame:
        sums = [F.struct(F.lit(STEPS.index(step) + 1).alias("position"), F.lit(step).alias("step"),
                         X.count_if(there).alias("rows"),
                         F.coalesce(F.sum(F.when(there, value)), F.lit(0)).alias("_cents")) for step, there, value in points]
        return rows.agg(F.array(*sums).alias("_steps")).select(F.inline("_steps"))

    steps = totals(typed, before).union(totals(repaired, [(step, F.lit(True), value) for step, value in after]))
    change = F.col("_cents") - F.lag("_cents").over(Window.orderBy("position"))
    return steps.select("position", "step", "rows", X.dollars(F.col("_cents")).alias("amount"),
                        X.dollars(change).alias("change")).orderBy("position")


def check_ledger(ledger: DataFrame, fact: DataFrame) -> None:
    """Raise :class:`DataQualityError` unless the ledger ends at the fact table's gross and net revenue."""
    reached = {row.step: row.amount for row in ledger.where("step IN ('discounts', 'returns')").collect()}
    sums = fact.agg(X.dollars(X.sum_cents("gross_revenue")).alias("discounts"), X.dollars(X.sum_cents("net_revenue")).alias("returns"))
    wrong = [f"{step}: {reached[step]} in the ledger, {total or 0.0} in the fact table"
             for step, total in sums.first().asDict().items() if reached[step] != (total or 0.0)]
    if wrong:
        raise DataQualityError(f"revenue does not reconcile: {'; '.join(wrong)}")


def explain_revenue_change(fact: DataFrame) -> DataFrame:
    """Each category's change in net revenue from month to month, split by cause.

    Units sold, price and mix, discounts and returns are changed one after the other, so the four
    effects add up to the change.  Where a month has no units, list value or revenue to
    divide by, all of the change counts as volume.  Months are compared with the one before
    that has orders of any category; a category without orders in one of them had zeros there.
    """
    sums = fact.where("category IS NOT NULL").groupBy("category", "order_year_month").agg(
        F.sum("quantity").alias("u"), F.sum(X.cents(F.col("quantity") * F.col("unit_price"))).alias("l"),
        X.sum_cents("gross_revenue").alias("g"), X.sum_cents("net_revenue").alias("n"))
    months = fact.select("order_year_month").distinct().withColumn(
        "_before", F.lag("order_year_month").over(Window.orderBy("order_year_month")))
    # A row stands for its own month and for the month that is compared with it.
    own = sums.join(F.broadcast(months), "order_year_month").where("_before IS NOT NULL").select(
        "category", "order_year_month", *[F.col(c).alias(f"{c}1") for c in "ulgn"], *[F.lit(0).alias(f"{c}0") for c in "ulgn"])
    later = sums.withColumnRenamed("order_year_month", "_before").join(F.broadcast(months), "_before").select(
        "category", "order_year_month", *[F.lit(0).alias(f"{c}1") for c in "ulgn"], *[F.col(c).alias(f"{c}0") for c in "ulgn"])
    pairs = own.unionByName(later).groupBy("category", "order_year_month").agg(
        *[F.sum(f"{c}{i}").alias(f"{c}{i}") for i in (0, 1) for c in "ulgn"])
    whole = " OR ".join(f"{c}{i} = 0" for c in "ulg" for i in (0, 1))
    effects = {
        "volume_effect": (f"CASE WHEN {whole} THEN n1 - n0 ELSE (u1 - u0) * (l0 / u0) * (g0 / l0) * (n0 / g0) END"),
        "price_mix_effect": f"CASE WHEN {whole} THEN 0 ELSE u1 * (l1 / u1 - l0 / u0) * (g0 / l0) * (n0 / g0) END",
        "discount_effect": f"CASE WHEN {whole} THEN 0 ELSE l1 * (g1 / l1 - g0 / l0) * (n0 / g0) END",
        "returns_effect": f"CASE WHEN {whole} THEN 0 ELSE g1 * (n1 / g1 - n0 / g0) END",
    }
    return pairs.select(
        "category", "order_year_month", X.dollars("n0").alias("prev_net_revenue"), X.dollars("n1").alias("net_revenue"),
        X.dollars("n1 - n0").alias("change"), *[F.expr(f"rint({sql}) / 100.0").alias(name) for name, sql in effects.items()],
    ).orderBy("category", "order_year_month")
