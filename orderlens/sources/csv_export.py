"""Headed CSV text files of raw order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Timestamps are written with their offset so they read back as the same instant.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# Quoted fields may hold line breaks, so one task reads a whole file: about 50 MB of orders.
ROWS_PER_FILE = 250_000


def write_text_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed, comma-separated text with no index column.

    Fields holding commas, quotes or line breaks are quoted (quotes doubled);
    white space is kept as written; earlier output at ``path`` is replaced.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_raw_csv(raw: DataFrame, path: str) -> None:
    """Write a raw order export as headed CSV files of at most ``ROWS_PER_FILE`` rows."""
    out = raw
    if "ingested_at" in raw.columns:
        out = raw.withColumn("ingested_at", F.date_format("ingested_at", TIMESTAMP_FORMAT))
    write_text_csv(out, path)
