"""Lists and estimates for acting on the findings: whom to win back, what a discount cap earns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import exprs as X
from orderlens.operators.features import money_features, snapshot_date
from orderlens.schema import SOURCE_ORDER

# Lapsed customers worth more than this, in dollars, are called on in person.
PERSONAL_ABOVE = 500
HOLIDAY_MONTHS = (11, 12)
DISCOUNT_CAPS = (20, 25)


def win_back_targets(fact: DataFrame, order_by: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """Each At Risk customer with worth, favourite category, last region and the channel to use.

    Orders are added up per customer and category first, so a customer with many orders
    is a few rows afterwards.
    """
    place = F.struct("order_date", *[part for c in order_by for part in (F.col(c).isNull(), F.col(c))])
    by_category = fact.where("customer_segment = 'At Risk'").groupBy("customer_id", "category").agg(
        X.sum_cents("net_revenue").alias("_net"), F.max(F.struct(place.alias("at"), "customer_region")).alias("_last"))
    customers = by_category.groupBy("customer_id").agg(
        F.sum("_net").alias("_net"), F.max("_last").alias("_last"),
        F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("_net")).alias("n"), "category"))).alias("_best"))
    return customers.crossJoin(F.broadcast(snapshot_date(fact))).select(
        "customer_id", "_last.customer_region", F.col("_last.at.order_date").alias("last_order_date"),
        F.datediff("_snapshot", "_last.at.order_date").alias("days_silent"), X.dollars("_net").alias("lifetime_value"),
        F.col("_best.category").alias("favourite_category"),
        F.when(F.col("_net") > 100 * PERSONAL_ABOVE, "personal").otherwise("email").alias("outreach"))


def discount_cap_effect(fact: DataFrame, caps: Sequence[int] = DISCOUNT_CAPS) -> DataFrame:
    """What holiday orders would have earned per category had no discount been above a cap.

    ``break_even_loss_pct`` is the share of the affected orders that may be lost before the
    gain is gone; null when none is affected or they earn nothing even so.
    """
    holiday = fact.where(F.col("month").isin(*HOLIDAY_MONTHS) & F.col("category").isNotNull()).select(
        "*", F.col("net_profit").alias("_profit"), F.explode(F.lit(list(caps))).alias("discount_cap_pct"))
    capped = money_features(holiday.withColumns({
        "_affected": F.col("discount_pct") > F.col("discount_cap_pct"),
        "discount_pct": F.least("discount_pct", F.col("discount_cap_pct").cast("double"))}))
    sums = capped.groupBy("discount_cap_pct", "category").agg(
        F.count(F.lit(1)).alias("orders"), X.count_if("_affected").alias("affected_orders"), X.sum_cents("_profit").alias("_was"),
        X.sum_cents("net_profit").alias("_is"),
        F.expr(f"sum(CASE WHEN _affected THEN {X.cents_sql('net_profit')} END)").alias("_of_affected"))
    return sums.select(
        "discount_cap_pct", "category", "orders", "affected_orders", X.dollars("_was").alias("net_profit"),
        X.dollars("_is").alias("capped_net_profit"), X.dollars("_is - _was").alias("profit_gain"),
        F.when(F.col("_of_affected") > 0, X.ratio("_is - _was", "_of_affected", 100.0)).alias("break_even_loss_pct"))
