"""The data-quality gate over cleaned orders.

Nine checks run in one aggregation and come back as one row per check, so every
violation is reported at once; :func:`verify_cleaning` raises on any failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.config import CleaningConfig
from orderlens.errors import DataQualityError
from orderlens.functions import exprs as X

CHECKS = (
    "no_rows", "null_order_date", "duplicate_order_id", "negative_quantity",
    "null_unit_price", "price_out_of_range", "null_customer_region",
    "returned_not_boolean", "return_without_reason",
)


def quality_counts(orders: DataFrame, cfg: CleaningConfig | None = None) -> DataFrame:
    """One row: the row count ``n`` and the raw count of every check."""
    cfg = cfg or CleaningConfig()
    returned_is_bool = isinstance(orders.schema["returned"].dataType, T.BooleanType)
    lo, hi = repr(float(cfg.min_valid_price)), repr(float(cfg.max_valid_price))
    dup = ("CAST(count(order_id) - count(DISTINCT order_id) AS BIGINT)"
           if cfg.drop_duplicate_keys else "CAST(0 AS BIGINT)")
    neg = (X.count_if_sql("quantity < 0") if cfg.fix_negative_quantities else "CAST(0 AS BIGINT)")
    return orders.agg(*[F.expr(x) for x in (
        "count(1) AS n",
        f"{X.count_if_sql('order_date IS NULL')} AS null_order_date",
        f"{dup} AS duplicate_order_id",
        f"{neg} AS negative_quantity",
        f"{X.count_if_sql('unit_price IS NULL')} AS null_unit_price",
        f"{X.count_if_sql(f'unit_price IS NOT NULL AND NOT (unit_price BETWEEN {lo} AND {hi})')} "
        "AS price_out_of_range",
        f"{X.count_if_sql('customer_region IS NULL')} AS null_customer_region",
        f"CAST({0 if returned_is_bool else 1} AS BIGINT) AS returned_not_boolean",
        f"{X.count_if_sql('CAST(returned AS BOOLEAN) AND return_reason IS NULL')} "
        "AS return_without_reason",
    )])


def check_rows(counts: dict) -> list[tuple[str, int, bool]]:
    """(check_name, violations, passed) from the values of :func:`quality_counts`."""
    empty = counts["n"] == 0
    out = []
    for name in CHECKS:
        if name == "no_rows":
            v = 1 if empty else 0
        else:
            v = 0 if empty else int(counts[name] or 0)
        out.append((name, v, v == 0))
    return out


def quality_checks(orders: DataFrame, cfg: CleaningConfig | None = None) -> DataFrame:
    """One row per check: ``check_name``, ``violations``, ``passed``."""
    one = quality_counts(orders, cfg)
    items = []
    for name in CHECKS:
        if name == "no_rows":
            v = "CASE WHEN n = 0 THEN 1 ELSE 0 END"
        else:
            v = f"CASE WHEN n = 0 THEN 0 ELSE coalesce({name}, 0) END"
        items.append(f"named_struct('check_name', '{name}', 'violations', CAST({v} AS BIGINT))")
    return (
        one.select(F.expr(f"explode(array({', '.join(items)})) AS c"))
        .select("c.check_name", "c.violations")
        .withColumn("passed", F.expr("violations = 0"))
    )


def failures_message(rows: list[tuple[str, int, bool]]) -> str | None:
    failed = [(name, n) for name, n, ok in rows if not ok]
    if not failed:
        return None
    detail = "; ".join(f"{name}: {n}" for name, n in failed)
    return f"cleaned orders fail {len(failed)} quality check(s): {detail}"


def raise_on_failures(checks: DataFrame) -> None:
    """Raise one :class:`DataQualityError` naming every failed check."""
    rows = [(r["check_name"], r["violations"], r["passed"]) for r in checks.collect()]
    message = failures_message(rows)
    if message:
        raise DataQualityError(message)


def verify_cleaning(orders: DataFrame, cfg: CleaningConfig | None = None) -> DataFrame:
    """Run the gate, raise on any violation, and return the check table."""
    checks = quality_checks(orders, cfg)
    raise_on_failures(checks)
    return checks
