"""Fact table, cleaning audit and report tables on storage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlens.errors import DataQualityError
from orderlens.schema import ANALYSIS_COLUMNS, AUDIT_COLUMNS, AUDIT_SCHEMA, FACT_COLUMNS


def fact_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/fact"


def audit_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/cleaning_audit.json"


def load_report_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/load_report.json"


def canonical_order(df: DataFrame) -> DataFrame:
    """The fact columns present, in canonical order, then extra columns as given."""
    fact = [c for c in FACT_COLUMNS if c in df.columns]
    extra = [c for c in df.columns if c not in set(FACT_COLUMNS)]
    return df.select(*fact, *extra)


def write_fact(df: DataFrame, path: str, partition_by_month: bool = False) -> None:
    """Write Parquet compressed with zstd, replacing earlier output at ``path``.

    With ``partition_by_month`` each ``order_year_month`` gets its own folder, so
    date-bounded reads prune whole months.
    """
    out = canonical_order(df)
    writer = out.write.mode("overwrite").option("compression", "zstd")
    if partition_by_month:
        writer = writer.partitionBy("order_year_month")
    writer.parquet(path)


def read_fact(spark: SparkSession, path: str,
              required: tuple[str, ...] = ANALYSIS_COLUMNS) -> DataFrame:
    """Load a stored fact table for analysis.

    Raises :class:`DataQualityError` naming missing required columns,
    :class:`FileNotFoundError` for a missing path and :class:`ValueError` for an
    empty table.  ``order_date`` comes back a date and ``returned`` a boolean;
    a month-partitioned table gets its canonical column order back.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no fact table at {path}") from exc
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise DataQualityError(f"fact table lacks required columns: {', '.join(missing)}")
    if df.isEmpty():
        raise ValueError(f"fact table at {path} has no rows")
    df = df.withColumns({
        "order_date": F.col("order_date").cast("date"),
        "returned": F.col("returned").cast("boolean"),
    })
    return canonical_order(df)


def write_audit(audit: DataFrame, path: str) -> None:
    """Store the one-row audit as a single JSON document (replacing any earlier)."""
    audit.select(*[F.col(c).cast("long") for c in AUDIT_COLUMNS]) \
        .coalesce(1).write.mode("overwrite").json(path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """The stored audit; an absent or unreadable document yields no rows."""
    empty = spark.createDataFrame([], AUDIT_SCHEMA)
    schema = T.StructType(list(AUDIT_SCHEMA.fields) + [T.StructField("_corrupt", T.StringType())])
    try:
        df = (
            spark.read.schema(schema)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt")
            .json(path)
        )
        good = df.where(F.col("_corrupt").isNull() & F.col("rows_in").isNotNull()).drop("_corrupt")
        if good.isEmpty():
            return empty
        return good
    except Exception:  # an unreadable document counts as none
        return empty


def write_tables(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as Parquet under ``out_dir/<name>`` (replacing earlier
    runs) and return one row per table with its written row count."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")
