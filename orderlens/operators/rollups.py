"""Further breakdowns of the fact table: a month x region x category cube,
per-category monthly trends, the return-reason mix, month-end segment
snapshots, cheap distinct-customer estimates, realised price drift against the
catalogue and acquisition cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import SegmentConfig
from orderlens.functions import exprs as X
from orderlens.operators.features import segment_label


def sales_cube(fact: DataFrame) -> DataFrame:
    """Net revenue, profit, orders, returns and return cost rolled up by
    (month, region, category), (month, region), month and the grand total.

    One ROLLUP aggregation: rows are expanded per level inside the map-side
    partial aggregation, so the shuffle carries only partial group sums.
    """
    flagged_cogs = F.when(F.col("return_flag") == 1, X.cents("cogs")).otherwise(F.lit(0).cast("long"))
    agg = fact.rollup("order_year_month", "customer_region", "category").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("orders"),
        X.sum_cents("net_revenue").alias("_net"),
        X.sum_cents("net_profit").alias("_profit"),
        F.sum("return_flag").cast("long").alias("returned_orders"),
        (X.sum_cents("revenue_lost_to_returns") + F.sum(flagged_cogs)).alias("_cost"),
    )
    level = (
        F.when(F.col("_gid") == 0, "month_region_category")
        .when(F.col("_gid") == 1, "month_region")
        .when(F.col("_gid") == 3, "month")
        .otherwise("total")
    )
    return agg.select(
        level.alias("grouping_level"), "order_year_month", "customer_region", "category",
        F.col("orders").cast("long"),
        X.dollars("_net").alias("net_revenue"),
        X.dollars("_profit").alias("net_profit"),
        "returned_orders",
        X.dollars("_cost").alias("returns_cost"),
    )


def category_monthly_trend(fact: DataFrame) -> DataFrame:
    """Per (category, month): orders, net revenue, return rate and the change
    against that category's previous observed month."""
    m = (
        fact.where(F.col("category").isNotNull())
        .groupBy("category", "order_year_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            X.sum_cents("net_revenue").alias("_net"),
            F.sum("return_flag").cast("long").alias("returned_orders"),
        )
    )
    w = Window.partitionBy("category").orderBy("order_year_month")
    m = m.withColumn("_prev", F.lag("_net").over(w))
    return m.select(
        "category", "order_year_month", F.col("orders").cast("long"),
        X.dollars("_net").alias("net_revenue"),
        "returned_orders",
        X.ratio("returned_orders", "orders", 100.0).alias("return_rate_pct"),
        X.dollars("_prev").alias("prev_net_revenue"),
        X.ratio(F.col("_net") - F.col("_prev"), "_prev", 100.0).alias("mom_net_pct"),
    ).orderBy("category", "order_year_month")


def return_reason_mix(fact: DataFrame, reason_actions: DataFrame | None = None) -> DataFrame:
    """Each category's returns by exact reason text, with share, rank and the
    recommended action and owner where the reason has one."""
    counts = (
        fact.where((F.col("return_flag") == 1) & F.col("category").isNotNull()
                   & F.col("return_reason").isNotNull())
        .groupBy("category", "return_reason")
        .agg(F.count(F.lit(1)).alias("returned_orders"))
    )
    w = Window.partitionBy("category")
    ranked = counts.withColumns({
        "share_pct": X.ratio("returned_orders", F.sum("returned_orders").over(w), 100.0),
        "reason_rank": F.row_number().over(
            w.orderBy(F.col("returned_orders").desc(), F.col("return_reason").asc())
        ),
    })
    if reason_actions is not None:
        acts = reason_actions.select("return_reason", "action", "owner")
        # A small fixed reference list: one row per reason.
        ranked = ranked.join(F.broadcast(acts), on="return_reason", how="left")
    else:
        ranked = ranked.withColumns({"action": F.lit(None).cast("string"),
                                     "owner": F.lit(None).cast("string")})
    return ranked.select(
        "category", "return_reason", F.col("returned_orders").cast("long"), "share_pct",
        F.col("reason_rank").cast("int"), "action", "owner",
    ).orderBy("category", "reason_rank")


def segment_snapshots(fact: DataFrame, cfg: SegmentConfig | None = None) -> DataFrame:
    """Each customer's segment as of every month end of the period.

    Orders are first reduced to one row per (customer, month); each customer then
    gets one row per month end from its first month on (a bounded ``sequence``),
    and running totals over those few rows give the state as of each month end.
    No step holds more than one customer's months in a window.
    """
    per_month = fact.groupBy("customer_id", F.trunc("order_date", "month").alias("_m")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    span = fact.agg(F.trunc(F.max("order_date"), "month").alias("_end_m"))
    first_month = per_month.groupBy("customer_id").agg(F.min("_m").alias("_start_m"))
    grid = (
        first_month.crossJoin(F.broadcast(span))
        .select(
            "customer_id",
            F.explode(
                F.sequence(F.col("_start_m"), F.col("_end_m"), F.expr("interval 1 month"))
            ).alias("_m"),
        )
    )
    rows = grid.join(per_month, on=["customer_id", "_m"], how="left")
    w = Window.partitionBy("customer_id").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    snap = rows.select(
        "customer_id",
        F.last_day("_m").alias("as_of"),
        F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(w).alias("n_orders"),
        F.min("_first").over(w).alias("_first_order"),
        F.max("_last").over(w).alias("_last_order"),
    )
    snap = snap.withColumns({
        "recency_days": F.datediff("as_of", "_last_order").cast("int"),
        "tenure_days": F.datediff("as_of", "_first_order").cast("int"),
    })
    return snap.select(
        "customer_id", "as_of", F.col("n_orders").cast("long"), "recency_days", "tenure_days",
        segment_label(cfg).alias("customer_segment"),
    )


def approx_distinct_customers_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact orders and a HyperLogLog++ estimate of distinct customers
    (relative standard deviation ``rsd``; register merges are order-free)."""
    return fact.groupBy("order_year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"),
    ).select("order_year_month", F.col("orders").cast("long"),
             F.col("customers_estimate").cast("long")).orderBy("order_year_month")


def realised_price_drift(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product and month: orders, the mean realised unit price (before
    discount) and its drift from the catalogue list price, in percent.

    Orders are reduced to one row per (product, month) before they meet the
    catalogue, so the join carries products x months rows, never order rows.
    Prices that cleaning filled in say nothing of the price asked: they are left
    out of the mean and counted in ``orders_imputed``.
    Products missing from the catalogue keep a NULL list price and drift.
    """
    per_month = fact.groupBy("product_id", "order_year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("unit_price_imputed").cast("long")).alias("orders_imputed"),
        F.avg(F.when(~F.col("unit_price_imputed"), F.col("unit_price"))).alias("avg_unit_price"),
    )
    cat = catalog.select("product_id", "list_price")
    j = per_month.join(cat, on="product_id", how="left")
    return j.select(
        "product_id", "order_year_month", F.col("orders").cast("long"), "orders_imputed", "avg_unit_price",
        "list_price",
        X.ratio(F.col("avg_unit_price") - F.col("list_price"), "list_price", 100.0)
        .alias("price_drift_pct"),
    ).orderBy("product_id", "order_year_month")


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Acquisition cohorts: customers grouped by the month of their first order,
    followed through every later month with orders, customers still buying,
    their share of the cohort and net revenue.

    Orders are first reduced to one row per (customer, month); the cohort of a
    customer is the earliest of its months, so no step holds more than one
    customer's months.
    """
    per = fact.groupBy("customer_id", "order_year_month").agg(
        F.count(F.lit(1)).alias("_orders"),
        X.sum_cents("net_revenue").alias("_net"),
    )
    first = per.groupBy("customer_id").agg(F.min("order_year_month").alias("cohort_month"))
    tagged = per.join(first, on="customer_id")
    size = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    agg = tagged.groupBy("cohort_month", "order_year_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("_orders").alias("orders"),
        F.sum("_net").alias("_net"),
    ).join(size, on="cohort_month")
    months = F.months_between(F.to_date("order_year_month", "yyyy-MM"),
                              F.to_date("cohort_month", "yyyy-MM")).cast("int")
    return agg.select(
        "cohort_month", "order_year_month", months.alias("months_since"),
        F.col("cohort_customers").cast("long"), F.col("active_customers").cast("long"),
        X.ratio("active_customers", "cohort_customers", 100.0).alias("retention_pct"),
        F.col("orders").cast("long"), X.dollars("_net").alias("net_revenue"),
    ).orderBy("cohort_month", "order_year_month")
