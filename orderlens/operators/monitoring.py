"""Checks on the order data itself: drifting return rates, late files, regions that changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import exprs as X
from orderlens.session import bounded_broadcast

# A month's return rate drifts when it is this many standard errors from the months before,
# with at least so many orders on either side.
DRIFT_Z = 3.0
DRIFT_MIN_ORDERS = 20


def two_sample_z(hits: Column, n: Column, prior_hits: Column, prior_n: Column) -> Column:
    """Standard errors between two shares, by their pooled share; NULL when that is 0 or 1."""
    pooled = (hits + prior_hits) / (n + prior_n)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / prior_n))
    return F.when((pooled > 0) & (pooled < 1), (hits / n - prior_hits / prior_n) / error)


def return_rate_drift(fact: DataFrame, least_z: float = DRIFT_Z, min_orders: int = DRIFT_MIN_ORDERS) -> DataFrame:
    """Each product's return rate per month against all its earlier months together.

    ``z`` is the distance in standard errors; ``drift`` says ``up`` or ``down`` when it reaches
    ``least_z`` and both sides have ``min_orders``.  Orders are first reduced to one row per
    product and month, so a popular product has no larger window than any other.  A
    product's first month has nothing to compare with and gives no row.
    """
    months = fact.groupBy("product_id", "order_year_month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("return_flag").cast("long").alias("returned_orders"))
    before = Window.partitionBy("product_id").orderBy("order_year_month").rowsBetween(Window.unboundedPreceding, -1)
    rows = months.withColumns({
        "prior_orders": F.sum("orders").over(before),
        "prior_returned_orders": F.sum("returned_orders").over(before),
    }).where("prior_orders IS NOT NULL")
    rows = rows.withColumn("z", X.round_half_even(two_sample_z(
        F.col("returned_orders"), F.col("orders"), F.col("prior_returned_orders"), F.col("prior_orders")), 4))
    enough = (F.col("orders") >= min_orders) & (F.col("prior_orders") >= min_orders)
    return rows.select(
        "product_id", "order_year_month", "orders", "returned_orders",
        X.ratio("returned_orders", "orders", 100.0).alias("return_rate_pct"),
        "prior_orders", "prior_returned_orders",
        X.ratio("prior_returned_orders", "prior_orders", 100.0).alias("prior_return_rate_pct"), "z",
        F.when(enough & (F.col("z") >= least_z), "up").when(enough & (F.col("z") <= -least_z), "down").alias("drift"),
    )


def month_completeness(fact: DataFrame) -> DataFrame:
    """How each order month filled up, by the month in which its rows landed.

    Needs the landing time ``ingested_at``, whose month is taken in UTC.  Windows run over months only.
    """
    landed = F.date_format(X.utc_date("ingested_at"), "yyyy-MM")
    cells = fact.groupBy("order_year_month", landed.alias("landed_year_month")).agg(
        F.count(F.lit(1)).alias("orders"), X.sum_cents("net_revenue").alias("_net"))
    month = Window.partitionBy("order_year_month")
    to_date = month.orderBy("landed_year_month").rowsBetween(Window.unboundedPreceding, 0)
    return cells.withColumns({
        "orders_to_date": F.sum("orders").over(to_date), "_net_to_date": F.sum("_net").over(to_date),
        "_all": F.sum("orders").over(month),
    }).select(
        "order_year_month", "landed_year_month", "orders", X.dollars("_net").alias("net_revenue"), "orders_to_date",
        X.dollars("_net_to_date").alias("net_revenue_to_date"), X.ratio("orders_to_date", "_all", 100.0).alias("complete_pct"),
    ).orderBy("order_year_month", "landed_year_month")


def region_reassignment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers with orders outside their home region, one row per region they ordered from.

    ``orders`` carry regions as delivered.  ``kind`` is ``home`` for the home region; ``move``
    for another customer's home region from which this customer never went back home; else
    ``error``.  Rows without a region and customers without a home region say nothing and are left out.

    Orders are counted per customer and region before they meet the customer table, so a
    customer with a large share of all orders is a handful of rows there.
    """
    regions = orders.where("customer_region IS NOT NULL").groupBy("customer_id", "customer_region").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    homes = customers.where("home_region IS NOT NULL")
    at_home = F.col("customer_region") == F.col("home_region")
    customer = Window.partitionBy("customer_id")
    placed = regions.join(homes.select("customer_id", "home_region"), "customer_id").withColumns({
        "_last_home": F.max(F.when(at_home, F.col("last_order_date"))).over(customer),
        "_left": F.max(~at_home).over(customer),
    }).where("_left")
    known = homes.select(F.col("home_region").alias("customer_region")).distinct().withColumn("_known", F.lit(True))
    stayed = F.col("_last_home").isNull() | (F.col("_last_home") <= F.col("first_order_date"))
    return placed.join(bounded_broadcast(known), "customer_region", "left").select(
        "customer_id", "customer_region", "home_region", "orders", "first_order_date", "last_order_date",
        F.when(at_home, "home").when(F.col("_known") & stayed, "move").otherwise("error").alias("kind"))
