"""Order features: money under the write-off model, calendar keys, product return
rates and recency/frequency customer segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import SegmentConfig
from orderlens.functions import exprs as X
from orderlens.schema import FACT_COLUMNS, SEGMENTS
from orderlens.session import bounded_broadcast, scratch_path, stage

# Orders of one customer that one task can take in while it joins them.
MANY_ORDERS = 20_000

# Customers whose segments are broadcast as text, a character per place and PLACES for each
# customer: about 130 MB, and as much again for those that share a place.
CUSTOMERS_AS_TEXT = 16_000_000
PLACES = 8
PLACES_PER_TEXT = 256


def money_features(df: DataFrame) -> DataFrame:
    """Return flag and money columns, computed from unrounded values and rounded
    last (money to cents, margin to 4 decimals, halves to even).

    A returned order refunds its revenue and writes off its cost, so its profit
    is minus its cost of goods.
    """
    flag = F.when(F.col("returned"), F.lit(1)).otherwise(F.lit(0))
    dup = F.col("unit_price") * (F.lit(1.0) - F.col("discount_pct") / F.lit(100.0))
    q = F.col("quantity").cast("double")
    gross = q * dup
    cogs = q * F.col("unit_cost")
    net = gross * (F.lit(1) - flag)
    lost = gross * flag
    profit = net - cogs
    margin = F.when(net != 0, profit / net)
    return df.withColumns({
        "return_flag": flag.cast("int"),
        "discounted_unit_price": X.round_half_even(dup, 2),
        "gross_revenue": X.round_half_even(gross, 2),
        "cogs": X.round_half_even(cogs, 2),
        "net_revenue": X.round_half_even(net, 2),
        "revenue_lost_to_returns": X.round_half_even(lost, 2),
        "net_profit": X.round_half_even(profit, 2),
        "margin_pct": X.round_half_even(margin, 4),
    })


def calendar_features(df: DataFrame) -> DataFrame:
    """``order_year_month`` as 'yyyy-MM' and ``month`` 1-12."""
    return df.withColumns({
        "order_year_month": F.date_format("order_date", "yyyy-MM"),
        "month": F.month("order_date").cast("int"),
    })


def sku_return_rates(df: DataFrame) -> DataFrame:
    """Per product: orders, returned orders and their share, 4 decimals."""
    return (
        df.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            X.count_if(F.col("returned")).alias("returned_orders"),
        )
        .withColumn(
            "sku_return_rate",
            X.round_half_even(F.col("returned_orders") / F.col("orders"), 4),
        )
    )


def with_sku_return_rate(df: DataFrame, broadcast_limit: int | None = None, orders: DataFrame | None = None) -> DataFrame:
    """Carry each product's return rate on every row of that product.

    The rate table is a partial aggregation (one row per product) of ``orders``, by default
    ``df`` itself.  With ``broadcast_limit`` it is broadcast when it has at most that many rows, so
    the order rows are not shuffled; otherwise the join shuffles both sides.
    """
    rates = sku_return_rates(df if orders is None else orders).select("product_id", "sku_return_rate")
    if broadcast_limit:
        rates = bounded_broadcast(rates, broadcast_limit)
    return df.join(rates, on="product_id", how="left")


def snapshot_date(df: DataFrame) -> DataFrame:
    """One row: the latest order date of the input."""
    return df.agg(F.max("order_date").alias("_snapshot"))


def customer_recency(df: DataFrame, *more: Column) -> DataFrame:
    """Per customer: first and last order, order count (returns included), ``more`` aggregates,
    and recency and tenure in days up to the latest order date of the input."""
    per_customer = df.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("n_orders"),
        *more,
    )
    return (
        per_customer.crossJoin(F.broadcast(snapshot_date(df)))
        .withColumns({
            "recency_days": F.datediff("_snapshot", "last_order").cast("int"),
            "tenure_days": F.datediff("_snapshot", "first_order").cast("int"),
        })
        .drop("_snapshot")
    )


def customer_rfm(df: DataFrame) -> DataFrame:
    """The figures of :func:`customer_recency` with each customer's spend."""
    return customer_recency(df, X.dollars(X.sum_cents("net_revenue")).alias("monetary"))


def segment_label(cfg: SegmentConfig | None = None) -> Column:
    """The first matching segment rule for n_orders, recency_days, tenure_days."""
    cfg = cfg or SegmentConfig()
    n, rec, ten = F.col("n_orders"), F.col("recency_days"), F.col("tenure_days")
    return (
        F.when((n >= cfg.champion_min_orders) & (rec <= cfg.champion_recency_days), "Champion")
        .when(ten <= cfg.new_customer_window_days, "New")
        .when((n >= cfg.loyal_min_orders) & (rec <= cfg.at_risk_recency_days), "Loyal")
        .when(rec > cfg.at_risk_recency_days, "At Risk")
        .otherwise("Occasional")
    )


def segment_customers(rfm: DataFrame, cfg: SegmentConfig | None = None) -> DataFrame:
    """One row per customer with its recency/frequency figures and segment."""
    return rfm.select(
        "customer_id", "n_orders", "recency_days", "tenure_days",
        segment_label(cfg).alias("customer_segment"),
    )


def with_segments(df: DataFrame, cfg: SegmentConfig | None = None,
                  broadcast_limit: int | None = None) -> DataFrame:
    """Put each customer's segment on every one of its orders.

    With ``broadcast_limit`` a small enough segment table is broadcast, and the segments of up to
    ``CUSTOMERS_AS_TEXT`` customers are broadcast as text, so orders stay where they are.  Otherwise orders
    are exchanged by customer id, except those of customers with more than
    ``MANY_ORDERS``: they would all meet in one task.  Such customers are few, so their
    segments are broadcast and their orders stay where they are.
    """
    segs = segment_customers(customer_recency(df), cfg).select("customer_id", "n_orders", "customer_segment")
    labels = segs.drop("n_orders")
    if broadcast_limit:
        segs = stage(segs, scratch_path(df.sparkSession, "segments"))
        labels, customers = segs.drop("n_orders"), segs.count()
        if customers <= broadcast_limit:
            return df.join(F.broadcast(labels), on="customer_id", how="left")
        if customers <= CUSTOMERS_AS_TEXT:
            return _with_segments_from_text(df, labels, customers)
    large = F.broadcast(segs.where(F.col("n_orders") > MANY_ORDERS).select("customer_id", "customer_segment"))
    stay = df.join(large, on="customer_id")
    move = df.join(large, on="customer_id", how="left_anti").join(labels, on="customer_id", how="left")
    return stay.unionByName(move)


def _with_segments_from_text(df: DataFrame, labels: DataFrame, customers: int) -> DataFrame:
    """Segments of many customers without an exchange of their orders.

    A customer's id is hashed to a place in a text, and the digit there is its segment.  Customers
    who find another one's segment at their place are broadcast by id.
    """
    place = F.pmod(F.xxhash64("customer_id"), F.lit(PLACES * customers))
    text, at = F.floor(place / PLACES_PER_TEXT), (place % PLACES_PER_TEXT).cast("int")
    names = F.array(*[F.lit(name) for name in SEGMENTS])
    digits = labels.where("customer_id IS NOT NULL").groupBy(text.alias("_text"), at.alias("at")).agg(
        F.min(F.array_position(names, F.col("customer_segment"))).cast("string").alias("digit"))
    texts = digits.groupBy("_text").agg(F.array_sort(F.collect_list(F.struct("at", "digit"))).alias("_digits")).select(
        "_text", F.aggregate("_digits", F.lit(""), lambda done, d: F.concat(F.rpad(done, d["at"], " "), d["digit"])).alias("_digits"))
    texts = stage(texts, scratch_path(df.sparkSession, "segment-texts"))

    def found(rows: DataFrame) -> DataFrame:
        digit = F.substring("_digits", at + 1, F.lit(1)).try_cast("int")
        return rows.withColumn("_text", text).join(F.broadcast(texts), on="_text", how="left") \
            .withColumn("_found", F.try_element_at(names, digit)).drop("_text", "_digits")

    others = stage(found(labels).where(~F.col("_found").eqNullSafe(F.col("customer_segment"))).drop("_found"),
                   scratch_path(df.sparkSession, "segments-by-id"))
    return found(df).join(F.broadcast(others), on="customer_id", how="left").withColumn(
        "customer_segment", F.when(F.col("customer_id").isNotNull(), F.coalesce("customer_segment", "_found"))).drop("_found")


def fact_rows(clean: DataFrame, seg_cfg: SegmentConfig | None = None,
              broadcast_limit: int | None = None) -> DataFrame:
    """Cleaned orders to fact rows: the 27 fact columns, then any extra columns."""
    # Segments first: if orders are exchanged for them, the derived columns needn't travel.
    df = with_segments(clean, seg_cfg, broadcast_limit)
    df = with_sku_return_rate(df, broadcast_limit, clean)
    df = money_features(calendar_features(df))
    extra = [c for c in clean.columns if c not in set(FACT_COLUMNS)]
    return df.select(*FACT_COLUMNS, *extra)
