"""Orders completed from the product catalogue before cleaning drops them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import unrecoverable
from orderlens.schema import SOURCE_ORDER
from orderlens.session import bounded_broadcast

# Columns that the catalogue can supply, and the flag that says it did.
FILLED = {"unit_cost": "cost_filled", "product_name": "name_filled", "category": "category_filled"}


def fill_from_catalog(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed orders with missing costs, names and categories taken from the catalogue by exact
    product id, and a flag for each value taken.  Values that are present stay."""
    supplied = catalog.select("product_id", *[F.col(c).alias(f"_{c}") for c in FILLED])
    joined = typed.join(bounded_broadcast(supplied), "product_id", "left")
    return joined.select(
        *[F.coalesce(c, f"_{c}").alias(c) if c in FILLED else F.col(c) for c in typed.columns],
        *[(F.col(c).isNull() & F.col(f"_{c}").isNotNull()).alias(flag) for c, flag in FILLED.items()])


def repaired_orders(typed: DataFrame, catalog: DataFrame, order_by: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """Kept orders that the catalogue completed.

    The first usable row of each order counts, as in cleaning, but after filling.  ``recovered``
    marks orders of which cleaning keeps no row without the catalogue.  Both outcomes
    come from one aggregation by order id.  Rows are dealt out before it, so that only
    shuffled tasks, which stay the same size, sort them.
    """
    filled = fill_from_catalog(typed, catalog).where(~unrecoverable() & F.col("order_date").isNotNull())
    row = F.struct("product_id", *FILLED, *FILLED.values())
    # Struct comparison puts nulls first; a leading flag puts them last, as in cleaning.
    position = F.struct(*[part for c in order_by for part in (F.col(c).isNull(), F.col(c))])
    orders = filled.repartition("order_id").groupBy("order_id").agg(
        F.min_by(row, position).alias("_row"), F.bool_and("cost_filled").alias("recovered"))
    return orders.select("order_id", "_row.*", "recovered").where(" OR ".join(FILLED.values())).select(
        "order_id", "product_id", "product_name", "category", "unit_cost", *FILLED.values(), "recovered")
