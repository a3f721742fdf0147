"""Cleaning rules for typed raw orders, with an audit of what each rule did.

The rules run in a fixed order and each one sees only the rows that survived the
earlier ones:

1. drop rows lacking an order, customer or product id, a quantity or a cost;
2. drop rows whose order date could not be read;
3. keep the first row per order id in source order;
4. flag negative quantities, take their absolute value, make quantities whole;
5. blank out prices outside the valid range;
6. repair missing prices (global median, category median, or drop the row);
7. repair missing regions (customer's modal region then global mode, or drop);
8. give returned orders without a reason the reason ``Unknown``;
9. fill missing discounts with 0 and clip them to [0, 100].

Steps 6 and 7 can drop rows.  Instead of filtering at once, a dropped row is
tagged with the step that dropped it (``_drop_step``) and ignored by every later
statistic; all repair flags stay on the rows, so the whole audit is a single
aggregation over the tagged rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import CleaningConfig
from orderlens.functions import exprs as X
from orderlens.schema import AUDIT_COLUMNS, CLEAN_COLUMNS, SOURCE_ORDER
from orderlens.session import scratch_path, stage

# Step numbers used in ``_drop_step``.
PRICE_STEP = 6
REGION_STEP = 7

UNRECOVERABLE_KEYS = ("order_id", "customer_id", "product_id", "quantity", "unit_cost")

# Repeated order ids whose hashes are broadcast, about 50 bytes each.
REPEATED_ORDERS = 4_000_000

_DROP = "_drop_step"


def _live() -> Column:
    return F.col(_DROP).isNull()


def unrecoverable(df_cols: Sequence[str] = UNRECOVERABLE_KEYS) -> Column:
    """True for rows missing any of the key fields."""
    cond = F.lit(False)
    for c in df_cols:
        cond = cond | F.col(c).isNull()
    return cond


def drop_unrecoverable(df: DataFrame) -> DataFrame:
    """Rows with every key field present; repeats kept, columns unchanged."""
    return df.where(~unrecoverable())


def drop_bad_dates(df: DataFrame) -> DataFrame:
    """Rows with a readable order date."""
    return df.where(F.col("order_date").isNotNull())


def dedupe_keep_first(df: DataFrame, order_by: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """The first row of each order id in source order.

    Rows are dealt out by order id before they are ranked.  Otherwise Spark would sort
    every row once more ahead of the exchange, in tasks as large as the files' splits, to drop
    the few repeats early.
    """
    w = Window.partitionBy("order_id").orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.repartition("order_id").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedupe_few_repeats(df: DataFrame, order_by: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """The rows of :func:`dedupe_keep_first`, exchanging only orders that occur more than once.

    Order ids are counted first.  The hashes of repeated ones tell which rows must be compared; a
    hash shared by chance only sends an order there that needn't go.  With more than
    ``REPEATED_ORDERS`` of them every row is exchanged.
    """
    spark = df.sparkSession
    counts = df.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    repeated = stage(counts.where("_n > 1").select(F.xxhash64("order_id").alias("_hash")), scratch_path(spark, "repeated"))
    if repeated.count() > REPEATED_ORDERS:
        return dedupe_keep_first(df, order_by)
    same = F.xxhash64("order_id") == F.col("_hash")
    once = df.join(F.broadcast(repeated), same, "left_anti")
    return once.unionByName(dedupe_keep_first(df.join(F.broadcast(repeated), same, "left_semi"), order_by))


def fix_negative_quantity(df: DataFrame, enabled: bool = True) -> DataFrame:
    """``quantity_adjusted`` marks negatives; quantity becomes a whole number,
    its absolute value when enabled, cut toward zero."""
    q = F.col("quantity")
    whole = (F.abs(q) if enabled else q).try_cast("long")
    return df.withColumns({
        "quantity_adjusted": F.coalesce(q < 0, F.lit(False)),
        "quantity": whole,
    })


def reset_out_of_range_price(df: DataFrame, lo: float = 0.01, hi: float = 100000.0) -> DataFrame:
    """Prices outside [lo, hi] become NULL; ``price_reset`` marks them."""
    p = F.col("unit_price")
    inside = p.between(F.lit(lo), F.lit(hi))
    return df.withColumns({
        "price_reset": F.coalesce(p.isNotNull() & ~inside, F.lit(False)),
        "unit_price": F.when(inside, p),
    })


def _ensure_tags(df: DataFrame) -> DataFrame:
    if _DROP not in df.columns:
        df = df.withColumn(_DROP, F.lit(None).cast("int"))
    return df


def exact_median(rows: DataFrame, value: str, by: Sequence[str] = (), name: str = "_median") -> DataFrame:
    """The exact, interpolated median of ``value`` per ``by``; one row, maybe NULL, without ``by``.

    Rows are counted per distinct value, and those counts per whole number.  The counts per whole
    number tell where the middle ranks lie, and only the values there are put in order.  So no task
    holds all distinct values, and a value that many rows share is one row after the first count.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*by)
    ranges = counts.groupBy(*by, F.floor("_value").alias("_range")).agg(F.sum("_n").alias("_in_range"))
    ranges = ranges.withColumns({
        "_before": F.sum("_in_range").over(group.orderBy("_range")) - F.col("_in_range"), "_all": F.sum("_in_range").over(group)})
    low, high = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    # Two ranges per group at most hold rows, and the middle ranks.
    middle = ranges.where((F.col("_before") <= high) & (F.col("_before") + F.col("_in_range") > low))
    near = counts.withColumn("_range", F.floor("_value")).join(F.broadcast(middle), [*by, "_range"])
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*by, "_range").orderBy("_value"))
    placed = near.withColumn("_last", last)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_last") - F.col("_n") <= rank) & (F.col("_last") > rank), F.col("_value")))

    return placed.groupBy(*by).agg((0.5 * at(low) + 0.5 * at(high)).alias(name))


def price_median(df: DataFrame) -> DataFrame:
    """One row: the exact, interpolated median of the live non-null prices."""
    return exact_median(df.where(_live()), "unit_price", name="_median_price")


def impute_price_median(df: DataFrame) -> DataFrame:
    """Fill missing prices with the exact median of the remaining ones and flag
    them in ``unit_price_imputed``.  If every price is missing, they stay NULL."""
    df = _ensure_tags(df)
    med = price_median(df)
    missing = F.col("unit_price").isNull() & _live()
    return (
        df.crossJoin(F.broadcast(med))
        .withColumns({
            "unit_price_imputed": F.coalesce(missing, F.lit(False)),
            "unit_price": F.when(missing, F.col("_median_price")).otherwise(F.col("unit_price")),
        })
        .drop("_median_price")
    )


def impute_price_median_approx(df: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """As :func:`impute_price_median` with an approximate median, for tables with
    very many distinct prices.  The rank error is at most 1/accuracy of the rows."""
    df = _ensure_tags(df)
    med = df.where(_live()).agg(
        F.percentile_approx("unit_price", 0.5, accuracy).alias("_median_price")
    )
    missing = F.col("unit_price").isNull() & _live()
    return (
        df.crossJoin(F.broadcast(med))
        .withColumns({
            "unit_price_imputed": F.coalesce(missing, F.lit(False)),
            "unit_price": F.when(missing, F.col("_median_price")).otherwise(F.col("unit_price")),
        })
        .drop("_median_price")
    )


def impute_price_category_median(df: DataFrame) -> DataFrame:
    """Fill missing prices with their category's exact median, then any rest with
    the median of the column after that first fill.

    Only rows that lack a price meet the per-category medians, so the bulk of the
    table is never shuffled for this step.
    """
    df = _ensure_tags(df)
    missing = F.col("unit_price").isNull() & _live()
    cat_median = exact_median(df.where(_live() & F.col("category").isNotNull()), "unit_price", ["category"], "_cat_median")
    have = df.where(~missing).withColumn("unit_price_imputed", F.lit(False))
    need = (
        df.where(missing)
        .join(cat_median, on="category", how="left")
        .withColumn("unit_price", F.col("_cat_median"))
        .withColumn("unit_price_imputed", F.lit(True))
        .drop("_cat_median")
    )
    first = have.unionByName(need)
    med = price_median(first)
    return (
        first.crossJoin(F.broadcast(med))
        .withColumn(
            "unit_price",
            F.when(F.col("unit_price").isNull() & _live(), F.col("_median_price"))
            .otherwise(F.col("unit_price")),
        )
        .drop("_median_price")
    )


def drop_missing_price(df: DataFrame) -> DataFrame:
    """Tag live rows without a price as dropped by the price step; nothing is
    flagged as imputed."""
    df = _ensure_tags(df)
    return df.withColumns({
        _DROP: F.when(_live() & F.col("unit_price").isNull(), F.lit(PRICE_STEP))
        .otherwise(F.col(_DROP)),
        "unit_price_imputed": F.lit(False),
    })


def _mode_row(counts: DataFrame, keys: Sequence[str], value: str, count: str) -> DataFrame:
    """Per ``keys``, the value with the highest count; ties go to the smallest value."""
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct((-F.col(count)).alias("n"), F.col(value).alias("v")))
        .alias(value)
    ) if keys else counts.agg(
        F.min_by(F.col(value), F.struct((-F.col(count)).alias("n"), F.col(value).alias("v")))
        .alias(value)
    )


def impute_region_mode(df: DataFrame) -> DataFrame:
    """Fill missing regions with the customer's most frequent region, then with
    the most frequent region of the column after that fill.

    ``region_fill`` says which fill applied ('customer' or 'global').  Counting
    per (customer, region) is a partial aggregation, so a customer with a huge
    share of all orders costs no more than any other; only rows that lack a region
    are joined to the customer modes.
    """
    df = _ensure_tags(df)
    region = F.col("customer_region")
    missing = region.isNull() & _live()
    pair_counts = (
        df.where(_live() & region.isNotNull())
        .groupBy("customer_id", "customer_region")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cust_mode = _mode_row(pair_counts, ["customer_id"], "customer_region", "_n") \
        .withColumnRenamed("customer_region", "_cust_region")

    have = df.where(~missing).withColumn("region_fill", F.lit(None).cast("string"))
    need = (
        df.where(missing)
        .join(cust_mode, on="customer_id", how="left")
        .withColumns({
            "region_fill": F.when(F.col("_cust_region").isNotNull(), F.lit("customer")),
            "customer_region": F.col("_cust_region"),
        })
        .drop("_cust_region")
    )
    first = have.unionByName(need)
    global_counts = (
        first.where(_live() & region.isNotNull())
        .groupBy("customer_region")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    global_mode = _mode_row(global_counts, [], "customer_region", "_n") \
        .withColumnRenamed("customer_region", "_global_region")
    still = region.isNull() & _live()
    return (
        first.crossJoin(F.broadcast(global_mode))
        .withColumns({
            "region_fill": F.when(still & F.col("_global_region").isNotNull(), F.lit("global"))
            .otherwise(F.col("region_fill")),
            "customer_region": F.when(still, F.col("_global_region")).otherwise(region),
        })
        .drop("_global_region")
    )


def drop_missing_region(df: DataFrame) -> DataFrame:
    """Tag live rows without a region as dropped by the region step."""
    df = _ensure_tags(df)
    return df.withColumns({
        _DROP: F.when(_live() & F.col("customer_region").isNull(), F.lit(REGION_STEP))
        .otherwise(F.col(_DROP)),
        "region_fill": F.lit(None).cast("string"),
    })


def fill_return_reason(df: DataFrame) -> DataFrame:
    """Returned orders without a reason get 'Unknown' (``reason_filled``); kept
    orders keep their NULL or stray reason unchanged."""
    df = _ensure_tags(df)
    fill = F.col("returned") & F.col("return_reason").isNull() & _live()
    return df.withColumns({
        "reason_filled": F.coalesce(fill, F.lit(False)),
        "return_reason": F.when(fill, F.lit("Unknown")).otherwise(F.col("return_reason")),
    })


def clip_discount(df: DataFrame) -> DataFrame:
    """Missing discounts become 0; all are clipped to [0, 100] (``discount_fixed``)."""
    d = F.col("discount_pct")
    fixed = d.isNull() | (d < 0) | (d > 100)
    return df.withColumns({
        "discount_fixed": fixed,
        "discount_pct": F.least(F.greatest(F.coalesce(d, F.lit(0.0)), F.lit(0.0)), F.lit(100.0)),
    })


def repair_steps(deduped: DataFrame, cfg: CleaningConfig) -> DataFrame:
    """Steps 4-9 on deduplicated rows, with drops tagged rather than filtered."""
    df = fix_negative_quantity(deduped, cfg.fix_negative_quantities)
    df = reset_out_of_range_price(df, cfg.min_valid_price, cfg.max_valid_price)
    df = _ensure_tags(df)
    if cfg.missing_price_strategy == "median":
        df = impute_price_median(df)
    elif cfg.missing_price_strategy == "category_median":
        df = impute_price_category_median(df)
    else:
        df = drop_missing_price(df)
    if cfg.missing_region_strategy == "mode":
        df = impute_region_mode(df)
    else:
        df = drop_missing_region(df)
    df = fill_return_reason(df)
    df = clip_discount(df)
    return df


def valid_rows(typed: DataFrame) -> DataFrame:
    """Steps 1-2: rows with all keys and a readable date."""
    return drop_bad_dates(drop_unrecoverable(typed))


def dedupe(valid: DataFrame, cfg: CleaningConfig, order_by: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    return dedupe_few_repeats(valid, order_by) if cfg.drop_duplicate_keys else valid


def live_orders(tagged: DataFrame, extra: Sequence[str] | None = None) -> DataFrame:
    """Surviving rows with the clean columns first, then extra columns."""
    internal = {_DROP, "price_reset", "region_fill", "reason_filled", "discount_fixed"}
    if extra is None:
        extra = [c for c in tagged.columns if c not in set(CLEAN_COLUMNS) | internal]
    return tagged.where(_live()).select(*CLEAN_COLUMNS, *extra)


def sort_orders(orders: DataFrame, order_by: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """Order date order, ties in source order."""
    keys = ["order_date"] + [c for c in order_by if c in orders.columns] + ["order_id"]
    return orders.orderBy(*keys)


def raw_counts(typed: DataFrame) -> DataFrame:
    """One row: rows read, rows without keys, rows (with keys) without a date."""
    unrec = unrecoverable()
    return typed.agg(
        F.count(F.lit(1)).alias("rows_in"),
        X.count_if(unrec).alias("rows_dropped_unrecoverable"),
        X.count_if(~unrec & F.col("order_date").isNull()).alias("rows_dropped_bad_dates"),
    )


def tag_counts(tagged: DataFrame) -> DataFrame:
    """One row of repair and drop counters over the tagged, deduplicated rows."""
    return tagged.agg(
        F.count(F.lit(1)).alias("_deduped"),
        X.count_if(F.col("quantity_adjusted")).alias("negative_quantities_fixed"),
        X.count_if(F.col("price_reset")).alias("prices_out_of_range_reset"),
        X.count_if(F.col("unit_price_imputed")).alias("prices_imputed"),
        X.count_if(F.col(_DROP) == PRICE_STEP).alias("rows_dropped_missing_price"),
        X.count_if(F.col("region_fill") == "customer").alias("regions_filled_by_customer_mode"),
        X.count_if(F.col("region_fill") == "global").alias("regions_filled_by_global_mode"),
        X.count_if(F.col(_DROP) == REGION_STEP).alias("rows_dropped_missing_region"),
        X.count_if(F.col("reason_filled") & _live()).alias("return_reasons_filled_unknown"),
        X.count_if(F.col("discount_fixed") & _live()).alias("discounts_filled_or_clipped"),
        X.count_if(_live()).alias("rows_out"),
    )


def audit_from_counts(raw: DataFrame, tags: DataFrame) -> DataFrame:
    """Combine the two one-row count frames into the audit row."""
    both = raw.crossJoin(tags)
    dup = (
        F.col("rows_in") - F.col("rows_dropped_unrecoverable")
        - F.col("rows_dropped_bad_dates") - F.col("_deduped")
    )
    return both.withColumn("duplicates_removed", dup).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in AUDIT_COLUMNS]
    )


def audit_values(counts: dict) -> tuple[int, ...]:
    """The audit row from collected :func:`raw_counts` and :func:`tag_counts` values."""
    c = {k: int(v or 0) for k, v in counts.items() if k in set(AUDIT_COLUMNS) | {"_deduped"}}
    c["duplicates_removed"] = (c["rows_in"] - c["rows_dropped_unrecoverable"]
                               - c["rows_dropped_bad_dates"] - c["_deduped"])
    return tuple(c[k] for k in AUDIT_COLUMNS)


@dataclass
class CleanResult:
    """Lazy outputs of one cleaning run."""

    tagged: DataFrame   # all deduplicated rows with repair flags and drop tags
    orders: DataFrame   # surviving rows, clean columns then extras
    audit: DataFrame    # one row of counters


def clean_orders(typed: DataFrame, cfg: CleaningConfig | None = None, *,
                 order_by: Sequence[str] = SOURCE_ORDER, sort: bool = False,
                 deduped: DataFrame | None = None) -> CleanResult:
    """Run every cleaning rule on typed orders.  The input is not changed.

    ``deduped`` may pass an already staged result of steps 1-3 so that it is not
    recomputed; ``sort`` orders the rows by date, ties in source order.
    """
    cfg = cfg or CleaningConfig()
    if deduped is None:
        deduped = dedupe(valid_rows(typed), cfg, order_by)
    tagged = repair_steps(deduped, cfg)
    orders = live_orders(tagged)
    if sort:
        orders = sort_orders(orders, order_by)
    audit = audit_from_counts(raw_counts(typed), tag_counts(tagged))
    return CleanResult(tagged=tagged, orders=orders, audit=audit)


def soft_warnings(tagged: DataFrame) -> DataFrame:
    """One row: costs above the (filled) price, and reasons on orders not returned.
    Neither changes any row."""
    # Each count sees the rows alive right after the step it follows.
    after_price = F.col(_DROP).isNull() | (F.col(_DROP) > PRICE_STEP)
    after_region = _live()
    return tagged.agg(
        X.count_if(after_price & F.col("unit_price").isNotNull()
                   & (F.col("unit_cost") > F.col("unit_price"))).alias("cost_above_price"),
        X.count_if(after_region & ~F.col("returned") & F.col("return_reason").isNotNull())
        .alias("reason_without_return"),
    )
