"""Distributed sampling and test-data operators.

Every random choice is a hash of (seed, draw name, row key), so results depend
only on the inputs and the seed, never on partitioning or task order.  Global
ranks and prefix sums are built in two levels (within hash buckets, then over
bucket totals) so that no window ever holds more than one bucket.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.schema import REQUIRED_RAW_COLUMNS

_MASK53 = (1 << 53) - 1
_MASK63 = (1 << 63) - 1


def uniform(seed: int, name: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) fixed by (seed, name, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), F.lit(name), *cols)
    return (h.bitwiseAND(F.lit(_MASK53))).cast("double") / F.lit(float(1 << 53))


def hash63(seed: int, name: str, *keys: Column | str) -> Column:
    """A non-negative 63-bit hash of (seed, name, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(seed), F.lit(name), *cols).bitwiseAND(F.lit(_MASK63))


# --------------------------------------------------------------- weighted sample


def cumulative_intervals(items: DataFrame, key: str, weight: str, buckets: int = 256,
                         group: str | None = None) -> DataFrame:
    """Each positive-weight item's half-open interval [lo, hi) of [0, 1), of width
    weight / total (per ``group`` when given).

    Prefix sums are two-level: within hash buckets of the key (ordered by key),
    then over the bucket totals, so no window holds more than one bucket.  The
    last interval ends at exactly 1.0 and neighbours share their boundary, so
    every u in [0, 1) lies in exactly one interval.  A zero total leaves no rows.
    """
    gk = [group] if group else []
    pos = items.where(F.col(weight) > 0).select(
        *gk, F.col(key).alias("_key"), F.col(weight).cast("double").alias("_w"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).alias("_b"),
    )
    by_key = Window.partitionBy(*gk, "_b").orderBy("_key")
    pos = pos.withColumn("_cum", F.sum("_w").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    pos = pos.withColumn("_prev", F.coalesce(F.lag("_cum").over(by_key), F.lit(0.0)))
    totals = pos.groupBy(*gk, "_b").agg(F.max("_cum").alias("_bt"))
    over_buckets = Window.partitionBy(*gk).orderBy("_b")
    totals = totals.withColumn(
        "_off", F.coalesce(F.sum("_bt").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0.0)))
    grand = totals.groupBy(*gk).agg(F.max_by(F.col("_off") + F.col("_bt"), F.col("_b")).alias("_total"))
    pos = pos.join(totals.select(*gk, "_b", "_off"), on=[*gk, "_b"])
    pos = pos.join(grand, on=gk) if gk else pos.crossJoin(F.broadcast(grand))
    end = F.col("_off") + F.col("_cum")
    return pos.select(
        *gk,
        F.col("_key").alias(key),
        ((F.col("_off") + F.col("_prev")) / F.col("_total")).alias("_lo"),
        F.when(end == F.col("_total"), F.lit(1.0)).otherwise(end / F.col("_total")).alias("_hi"),
    ).where(F.col("_hi") > F.col("_lo"))


def _listed(iv: DataFrame, cells: int) -> DataFrame:
    """Intervals listed under every cell of a ``cells``-way cut of [0, 1) they overlap."""
    return iv.withColumn("_cell", F.explode(F.sequence(
        F.floor(F.col("_lo") * cells).cast("long"),
        F.least(F.ceil(F.col("_hi") * cells).cast("long") - 1, F.lit(cells - 1).cast("long")),
    )))


def weighted_sample(items: DataFrame, n: int, seed: int, key: str, weight: str,
                    cells: int | None = None) -> DataFrame:
    """``n`` draws with replacement, each picking an item with probability
    weight / total.  Zero-weight items are never drawn; a zero total is an error.

    Draw ``i`` takes u_i = hash(seed, i) and finds the interval holding it by a
    bucketed range join: [0, 1) is cut into equal cells, each interval is listed
    under the cells it overlaps, and draws join on their cell.
    """
    spark = items.sparkSession
    iv = cumulative_intervals(items, key, weight)
    n_items = iv.count()
    if n_items == 0:
        raise ValueError("total weight is zero: nothing can be drawn")
    g = cells or int(min(max(n_items, 1024), 1 << 24))
    listed = _listed(iv, g)
    draws = spark.range(1, n + 1).select(
        F.col("id").alias("draw_no"), uniform(seed, "draw", F.col("id")).alias("_u")
    ).withColumn("_cell", F.floor(F.col("_u") * g).cast("long"))
    hit = draws.join(listed, on="_cell").where((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi")))
    return hit.select(F.col("draw_no").cast("long"), F.col(key))


# ---------------------------------------------------------------- quota split


def allocate_quota(df: DataFrame, group: str, weight: str, total: int) -> DataFrame:
    """Split ``total`` across groups in proportion to their summed weight by
    largest remainder; parts sum exactly to ``total``.  Groups with a weight of
    0 or less get 0.  Weights are summed as decimals, so the split does not
    depend on partitioning."""
    g = df.groupBy(group).agg(
        F.sum(F.col(weight).cast("decimal(38,18)")).cast("double").alias("weight")
    )
    w_all = Window.partitionBy()
    pos = F.col("weight") > 0
    g = g.withColumn("_W", F.sum(F.when(pos, F.col("weight")).otherwise(0.0)).over(w_all))
    exact = F.lit(float(total)) * F.col("weight") / F.col("_W")
    g = g.withColumns({
        "_floor": F.when(pos, F.floor(exact)).otherwise(F.lit(0)).cast("long"),
        "_rem": F.when(pos, exact - F.floor(exact)),
    })
    g = g.withColumn("_left", F.lit(total) - F.sum("_floor").over(w_all))
    order = Window.orderBy(F.col("_rem").desc_nulls_last(), F.col(group).asc())
    g = g.withColumn("_rk", F.row_number().over(order))
    extra = F.when(pos & (F.col("_rk") <= F.col("_left")), F.lit(1)).otherwise(F.lit(0))
    return g.select(group, "weight", (F.col("_floor") + extra).cast("long").alias("quota")) \
        .orderBy(group)


# ----------------------------------------------------------------- exact ranks


def hash_rank(df: DataFrame, seed: int, name: str, key: str, limit: int | None = None,
              rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Rows ranked 0.. by hash(seed, name, key), ties by key, in ``_rank``.

    Rows are bucketed by the top bits of the hash; bucket counts give each
    bucket's offset and only buckets starting below ``limit`` are ranked, each
    in its own window.
    """
    n = df.count()
    bits = max(0, min(20, math.ceil(math.log2(max(1, n / rows_per_bucket))) + 4))
    h = hash63(seed, name, key)
    d = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 63 - bits) if bits else F.lit(0))
    counts = d.groupBy("_b").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_bn").over(w), F.lit(0)))
    if limit is not None:
        counts = counts.where(F.col("_off") < limit)
    d = d.join(F.broadcast(counts.select("_b", "_off")), on="_b", how="inner")
    rn = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    d = d.withColumn("_rank", F.col("_off") + rn - 1)
    if limit is not None:
        d = d.where(F.col("_rank") < limit)
    return d.drop("_h", "_b", "_off")


# ------------------------------------------------------------------ defects

# Malformed order dates used by the defect injector.
MALFORMED_DATES = ("2024-13-45", "not-a-date", "2024/31/12", "N/A", "")

DEFECT_SHARES = (
    ("null_region", 0.25), ("negative_quantity", 0.15), ("out_of_range_price", 0.10),
    ("malformed_date", 0.10), ("duplicate_row", 0.10),
)


def orders_as_text(clean: DataFrame) -> DataFrame:
    """Cleaned orders as the 13 raw text columns: dates 'yyyy-MM-dd', flags
    'True'/'False', numbers as shortest round-trip decimals, NULLs kept."""
    cols = []
    for c in REQUIRED_RAW_COLUMNS:
        if c == "order_date":
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(c))
        elif c == "returned":
            cols.append(F.when(F.col(c), "True").when(~F.col(c), "False").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return clean.select(cols)


def defect_counts(n: int, fraction: float) -> dict[str, int]:
    k = round(n * fraction)
    counts = {name: math.floor(share * k) for name, share in DEFECT_SHARES}
    counts = {"null_price": k - sum(counts.values()), **counts}
    return counts


def inject_defects(text_orders: DataFrame, fraction: float = 0.032, seed: int = 42,
                   key: str = "order_id") -> DataFrame:
    """Corrupt round(n x fraction) distinct rows with one known defect each.

    Rows are chosen by their hash rank; defect kinds take consecutive rank ranges
    (null price first).  A duplicated row stays unchanged and gains one exact copy
    marked ``duplicate_row``.  ``defect`` is NULL on untouched rows.
    """
    n = text_orders.count()
    counts = defect_counts(n, fraction)
    k = sum(counts.values())
    bounds = []
    start = 0
    for name in ("null_price", *[d for d, _ in DEFECT_SHARES]):
        bounds.append((name, start, start + counts[name]))
        start += counts[name]
    ranked = hash_rank(text_orders, seed, "defect", key, limit=k)
    kind = F.lit(None).cast("string")
    for name, lo, hi in reversed(bounds):
        kind = F.when((F.col("_rank") >= lo) & (F.col("_rank") < hi), F.lit(name)).otherwise(kind)
    hit = ranked.withColumn("defect", kind)
    oor_lo = dict((b[0], b[1]) for b in bounds)["out_of_range_price"]
    half = counts["out_of_range_price"] // 2
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit("date"), F.col(key)), F.lit(len(MALFORMED_DATES)))
    bad_date = F.element_at(F.array(*[F.lit(v) for v in MALFORMED_DATES]), (pick + 1).cast("int"))
    d = F.col("defect")
    changed = hit.withColumns({
        "unit_price": F.when(d == "null_price", F.lit(None).cast("string"))
        .when((d == "out_of_range_price") & (F.col("_rank") < oor_lo + half), F.lit("0.0"))
        .when(d == "out_of_range_price", F.lit("999999.99"))
        .otherwise(F.col("unit_price")),
        "customer_region": F.when(d == "null_region", F.lit(None).cast("string"))
        .otherwise(F.col("customer_region")),
        "quantity": F.when(d == "negative_quantity",
                           (-F.col("quantity").cast("double")).cast("long").cast("string"))
        .otherwise(F.col("quantity")),
        "order_date": F.when(d == "malformed_date", bad_date).otherwise(F.col("order_date")),
    })
    originals = changed.withColumn(
        "defect", F.when(d == "duplicate_row", F.lit(None).cast("string")).otherwise(d)
    )
    copies = changed.where(d == "duplicate_row")
    # The chosen rows come first by hash and key, so the last of them tells all others apart without a join by key.
    place = F.struct(hash63(seed, "defect", key).alias("h"), F.col(key).alias("k"))
    last = hit.agg(F.max(place).alias("_last"))
    untouched = text_orders.crossJoin(F.broadcast(last)).where(F.col("_last").isNull() | (place > F.col("_last"))) \
        .withColumn("defect", F.lit(None).cast("string"))
    cols = [*REQUIRED_RAW_COLUMNS, "defect"]
    return untouched.select(cols).unionByName(originals.select(cols)).unionByName(copies.select(cols))
