"""Raw order exports: reading, schema validation and typing.

A raw export holds every business field as text.  Columns are bound by name,
never by position, and typing turns unreadable numbers, dates and flags into
NULL (or false for the flag) instead of failing.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.errors import SchemaError
from orderlens.functions import exprs as X
from orderlens.schema import (
    INGEST_COLUMNS,
    NUMERIC_RAW_COLUMNS,
    REQUIRED_RAW_COLUMNS,
)

log = logging.getLogger(__name__)

# Files whose headers are read at the same time.
HEADERS_AT_A_TIME = 16

FINDINGS_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("finding", T.StringType()),
    T.StructField("severity", T.StringType()),
])


def splittable_copy(df: DataFrame, path: str) -> DataFrame:
    """``df`` itself when its scan already yields at least one partition per core;
    otherwise a copy written as that many Parquet files at ``path`` and read back.

    A table stored as one file with one row group (as small exports often are)
    is read by a single task, and Catalyst pushes the parsing filters into that
    scan; the copy lets parsing and cleaning run on every core.  Scans of many
    files are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    # Hash of every column: deterministic on retry without the sort a
    # round-robin repartition needs.
    df.repartition(cores, *[F.col(c) for c in df.columns]).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_order_export(spark: SparkSession, path: str) -> DataFrame:
    """The raw export stored as Parquet, as delivered (all business fields text)."""
    return spark.read.parquet(path)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    """Reads headed CSV as text.  Fields may be quoted and hold commas, quotes and line breaks."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_raw_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headed CSV export files that share one order of columns, every column read as text.

    A missing path is an error.  Files without ingestion columns get them: the file's path, a number
    that rises along the file, and no landing time.  :func:`read_csv_exports` takes
    files whose columns stand in different orders.
    """
    df = _csv_reader(spark).option("enforceSchema", False).csv(path if isinstance(path, str) else list(path))
    # Everything stays text; the ingestion columns are restored to their types.
    casts = []
    for name in df.columns:
        if name == "line_no":
            casts.append(F.col(name).cast("long").alias(name))
        elif name == "ingested_at":
            casts.append(F.to_timestamp(F.col(name)).alias(name))
        else:
            casts.append(F.col(name).cast("string").alias(name))
    origin = _origin()
    return df.select(casts + [value.alias(name) for name, value in origin.items() if name not in df.columns])


def _origin() -> dict[str, Column]:
    """Ingestion columns for rows of plain files.  A file is read by one task from start to end,
    so the numbers rise along it."""
    return {"export_file": F.col("_metadata.file_path"), "line_no": F.monotonically_increasing_id(),
            "ingested_at": F.lit(None).cast("timestamp")}


def csv_headers(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files below ``folder``, grouped by the columns that their headers name.

    Only the start of each file is read.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv") \
        .load(folder).select("path")
    paths = sorted(row.path for row in listed.toLocalIterator())
    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADERS_AT_A_TIME) as pool:
        for path, header in zip(paths, pool.map(lambda p: tuple(_csv_reader(spark).csv(p).columns), paths), strict=True):
            groups.setdefault(header, []).append(path)
    return groups


def read_csv_exports(spark: SparkSession, folder: str, required: Sequence[str] = REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Plain CSV exports below ``folder``, each file's columns bound by its own header.

    Files with equal headers are read together.  A file without a required column is an error
    that names it, and so is a folder without files; columns beyond the required ones are
    logged and left out.  Rows get the ingestion columns of :func:`read_raw_csv`.
    """
    groups = csv_headers(spark, folder)
    if not groups:
        raise SchemaError(f"no CSV files below {folder}")
    lacking = {path: missing for header, paths in groups.items()
               if (missing := [c for c in required if c not in header]) for path in paths}
    if lacking:
        first = [f"{path} ({', '.join(missing)})" for path, missing in sorted(lacking.items())[:10]]
        raise SchemaError(f"{len(lacking)} files lack required columns: {'; '.join(first)}")
    extra = sorted({c for header in groups for c in header} - set(required))
    if extra:
        log.warning("ignoring extra columns: %s", ", ".join(extra))
    parts = []
    for header, paths in groups.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        part = _csv_reader(spark).schema(schema).csv(paths)
        parts.append(part.select(*required, *[value.alias(name) for name, value in _origin().items()]))
    return reduce(DataFrame.unionByName, parts)


def schema_findings(df: DataFrame, required: Iterable[str] = REQUIRED_RAW_COLUMNS,
                    check_rows: bool = True) -> DataFrame:
    """One row per finding: missing required columns (error), extra columns
    (warning) and, when the table is empty, a ``no_rows`` error."""
    spark = df.sparkSession
    required = list(required)
    present = set(df.columns)
    rows = [(c, "missing", "error") for c in required if c not in present]
    rows += [(c, "extra", "warning") for c in df.columns if c not in set(required)]
    if check_rows and df.isEmpty():
        rows.append((None, "no_rows", "error"))
    return spark.createDataFrame(rows, FINDINGS_SCHEMA)


def validate_schema(df: DataFrame, required: Iterable[str] = REQUIRED_RAW_COLUMNS) -> None:
    """Raise one :class:`SchemaError` naming every missing column, or no rows;
    log extra columns, which are carried along unchanged."""
    required = list(required)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise SchemaError(f"raw orders lack required columns: {', '.join(missing)}")
    extra = [c for c in df.columns if c not in set(required)]
    if extra:
        log.warning("ignoring extra columns: %s", ", ".join(extra))
    if df.isEmpty():
        raise SchemaError("raw orders have no rows")


def type_orders(raw: DataFrame) -> DataFrame:
    """Typed order rows from raw text rows, bound by column name.

    Null tokens become NULL in text fields; numbers, the date and the flag are
    parsed strictly.  Ingestion columns and any other extras pass through.
    """
    typed = {
        "order_id": X.null_token("order_id"),
        "order_date": X.parse_date("order_date"),
        "customer_id": X.null_token("customer_id"),
        "customer_region": X.null_token("customer_region"),
        "product_id": X.null_token("product_id"),
        "product_name": X.null_token("product_name"),
        "category": X.null_token("category"),
        "quantity": X.parse_number("quantity"),
        "unit_price": X.parse_number("unit_price"),
        "unit_cost": X.parse_number("unit_cost"),
        "discount_pct": X.parse_number("discount_pct"),
        "returned": X.parse_flag("returned"),
        "return_reason": X.null_token("return_reason"),
    }
    cols = [typed[c].alias(c) for c in REQUIRED_RAW_COLUMNS]
    cols += [F.col(c) for c in raw.columns if c not in typed]
    return raw.select(cols)


def read_raw_orders(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Validate a raw export and type it.  Repeated rows are kept."""
    if validate:
        validate_schema(raw)
    return type_orders(raw)


def coercion_report(raw: DataFrame, columns: Sequence[str] = NUMERIC_RAW_COLUMNS) -> DataFrame:
    """Per numeric column: rows, NULLs after null tokens, NULLs after parsing and
    the difference, i.e. values present as text but unreadable as numbers."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(X.count_if(X.null_token(c).isNull()).alias(f"{c}__before"))
        aggs.append(X.count_if(X.parse_number(c).isNull()).alias(f"{c}__after"))
    one = raw.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__before`, `{c}__after`" for c in columns
    )
    return (
        one.selectExpr("rows", f"stack({len(columns)}, {stack}) as (column_name, null_before, null_after)")
        .select(
            "column_name",
            F.col("rows").cast("long").alias("rows"),
            F.col("null_before").cast("long").alias("null_before"),
            F.col("null_after").cast("long").alias("null_after"),
            (F.col("null_after") - F.col("null_before")).cast("long").alias("new_nulls"),
        )
    )


def date_parse_report(raw: DataFrame) -> DataFrame:
    """Each distinct raw order_date text (NULL is one group), its parsed date and rows."""
    return (
        raw.groupBy(F.col("order_date").alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_text", X.parse_date("raw_text").alias("order_date"), "rows")
    )


def flag_parse_report(raw: DataFrame) -> DataFrame:
    """Each distinct raw returned text (NULL is one group), how it reads and whether
    it is a known token."""
    return (
        raw.groupBy(F.col("returned").alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "raw_text",
            X.parse_flag("raw_text").alias("returned"),
            X.known_flag("raw_text").alias("known"),
            "rows",
        )
    )


def unknown_flag_count(raw: DataFrame) -> DataFrame:
    """One row: rows whose returned text is not a known true or false token."""
    return raw.agg(X.count_if(~X.known_flag("returned")).alias("unknown_returned_tokens"))


def load_report(raw: DataFrame) -> DataFrame:
    """What typing lost, one row per column that is typed strictly: ``column_name``, ``rows`` and
    ``unreadable``, the values present as text that became NULL or, for ``returned``, false."""
    numbers = [X.count_if(X.null_token(c).isNotNull() & X.parse_number(c).isNull()) for c in NUMERIC_RAW_COLUMNS]
    date = X.count_if(X.null_token("order_date").isNotNull() & X.parse_date("order_date").isNull())
    flag = X.count_if(X.null_token("returned").isNotNull() & ~X.known_flag("returned"))
    names = (*NUMERIC_RAW_COLUMNS, "order_date", "returned")
    counts = raw.agg(F.count(F.lit(1)).alias("rows"), *[c.alias(f"_{n}") for n, c in zip(names, [*numbers, date, flag], strict=True)])
    stacked = ", ".join(f"'{n}', `_{n}`" for n in names)
    return counts.selectExpr("rows", f"stack({len(names)}, {stacked}) AS (column_name, unreadable)").select(
        "column_name", "rows", "unreadable")


def log_load_report(report: DataFrame) -> None:
    """Log each column of a :func:`load_report` that has unreadable values."""
    for row in report.where("unreadable > 0").collect():
        log.warning("%s: %d of %d values could not be read", row.column_name, row.unreadable, row.rows)


__all__ = [
    "INGEST_COLUMNS",
    "coercion_report",
    "csv_headers",
    "date_parse_report",
    "flag_parse_report",
    "load_report",
    "log_load_report",
    "read_csv_exports",
    "read_order_export",
    "read_raw_csv",
    "read_raw_orders",
    "schema_findings",
    "type_orders",
    "unknown_flag_count",
    "validate_schema",
]
