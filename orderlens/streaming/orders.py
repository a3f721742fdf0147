"""Streaming ingestion of landed export files.

One Structured Streaming query reads export files as they land (oldest first)
and, per micro-batch:

* types every row as the batch reader does and tags rows that cannot be used
  (missing keys, unreadable date);
* counts, per ``order_id``, its rows and its usable rows, as a streaming
  aggregation whose state Spark checkpoints (so it survives restarts and executor
  loss).  The counts tell whether earlier batches held the order; within a batch
  the landing position (landing time, file, line) decides.  So the first usable row of
  an order wins and later ones are repeats; everything runs in the JVM;
* writes accepted rows to the order table, rejected rows with their reason to a
  quarantine table and one row of quality counts per landed file, each into a
  folder named after the batch id, so a batch re-run after a failure replaces
  its own output instead of adding to it.

The batch's daily totals go there too, and are summed when they are read, so a
batch that runs again replaces its own share and nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import exprs as X
from orderlens.operators.cleaning import unrecoverable
from orderlens.schema import RAW_TEXT_SCHEMA, TYPED_SCHEMA
from orderlens.session import bounded_broadcast, read_if_present
from orderlens.sources.raw import type_orders

POSITION = ["ingested_at", "export_file", "line_no"]

ORDER_COLUMNS = [f.name for f in TYPED_SCHEMA.fields] + ["export_file", "line_no", "ingested_at"]


@dataclass(frozen=True)
class StreamPaths:
    """Where one ingestion stream keeps its tables and checkpoints."""

    root: str

    @property
    def orders(self) -> str:
        return f"{self.root}/orders"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def file_quality(self) -> str:
        return f"{self.root}/file_quality"

    @property
    def daily_sales(self) -> str:
        return f"{self.root}/daily_sales"

    @property
    def ingest_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/ingest"


def landed_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Export files in ``landing_dir`` as a stream of raw text rows, oldest first."""
    return (
        spark.readStream.schema(RAW_TEXT_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def tag_rows(raw: DataFrame) -> DataFrame:
    """Typed rows with the reason a row cannot be used (NULL when usable)."""
    typed = type_orders(raw)
    reason = (
        F.when(unrecoverable(), F.lit("unrecoverable"))
        .when(F.col("order_date").isNull(), F.lit("bad_date"))
    )
    return typed.withColumn("reason", reason)


def mark_orders(tagged: DataFrame) -> DataFrame:
    """This batch's typed rows (``part`` = 'row') together with, for every order id they
    touch that has occurred more than once, its rows and usable rows over the whole
    stream so far (``part`` = 'key').

    The counts are a streaming aggregation per order id: Spark keeps them in the state
    store, checkpointed, for the whole stream.  Two numbers per order are added up by
    hash, where positions would have to be sorted and take several times the room.
    """
    keys = (
        tagged.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_rows"), X.count_if(F.col("reason").isNull()).alias("_usable"))
        .where("_rows > 1")
        .withColumn("part", F.lit("key"))
    )
    rows = tagged.select(*ORDER_COLUMNS, "reason").withColumn("part", F.lit("row"))
    return rows.unionByName(keys, allowMissingColumns=True)


def resolve_batch(batch: DataFrame) -> DataFrame:
    """The batch's rows with ``reason`` set to 'repeated_order' for usable rows
    other than the accepted one of their order, and ``repeated`` marking rows
    that are not the first row ever seen of their order id (identical copies of
    one line count once).

    Only rows of repeated orders are exchanged and compared; the others are known to be first."""
    rows = batch.where(F.col("part") == "row").drop("part", "_rows", "_usable")
    known = bounded_broadcast(batch.where(F.col("part") == "key").select("order_id", "_rows", "_usable"))
    once = rows.join(known, on="order_id", how="left_anti").select(*ORDER_COLUMNS, "reason", F.lit(False).alias("repeated"))
    again = rows.join(known, on="order_id")
    usable = F.col("reason").isNull()
    pos = F.struct("ingested_at", "export_file", "line_no")
    # An order has a first row here only if all its rows so far are in this batch.
    firsts = again.groupBy("order_id").agg(
        F.when(F.max("_usable") == X.count_if(usable), F.min(F.when(usable, pos))).alias("_accept_pos"),
        F.when(F.max("_rows") == F.count(F.lit(1)), F.min(pos)).alias("_first_pos"))
    line = Window.partitionBy("order_id", "export_file", "line_no").orderBy("ingested_at")
    r = again.join(firsts, on="order_id").withColumn("_copy", F.row_number().over(line))
    first_copy = F.col("_copy") == 1
    accepted = usable & (pos == F.col("_accept_pos")) & first_copy
    first_seen = (pos == F.col("_first_pos")) & first_copy
    return once.unionByName(r.select(
        *ORDER_COLUMNS,
        F.when(usable & ~F.coalesce(accepted, F.lit(False)), F.lit("repeated_order"))
        .otherwise(F.col("reason")).alias("reason"),
        (~F.coalesce(first_seen, F.lit(False))).alias("repeated"),
    ))


def file_quality(marked: DataFrame) -> DataFrame:
    """Per landed file: rows and the count of each data-quality problem.

    Counts are independent, so one row can count under several problems.
    """
    price = F.col("unit_price")
    late = F.col("order_date") < F.date_sub(X.utc_date("ingested_at"), 1)
    return marked.groupBy("export_file").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("rows"),
        X.count_if(unrecoverable()).alias("unrecoverable_rows"),
        X.count_if(F.col("order_date").isNull()).alias("bad_date_rows"),
        X.count_if(price.isNull() | ~price.between(0.01, 100000.0)).alias("bad_price_rows"),
        X.count_if(F.col("quantity") < 0).alias("negative_quantity_rows"),
        X.count_if(F.col("order_id").isNotNull() & F.col("repeated")).alias("repeated_order_rows"),
        X.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )


def _write_batch(paths: StreamPaths):
    def write(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.persist()
        marked = resolve_batch(incoming)
        accepted = marked.where(F.col("reason").isNull()).select(*ORDER_COLUMNS)
        tables = {
            paths.orders: accepted,
            paths.quarantine: marked.where(F.col("reason").isNotNull()).select(*ORDER_COLUMNS, "reason"),
            paths.file_quality: file_quality(marked),
            paths.daily_sales: daily_shares(accepted),
        }
        # Side by side, since the small tables alone would leave most cores idle.
        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(lambda path: tables[path].write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"), tables))
        incoming.unpersist()
    return write


# The state has an entry per order id of the whole stream, more than executors can hold as objects.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """``values`` as session settings for as long as a query is being started, which copies them."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_ingest(spark: SparkSession, landing_dir: str, paths: StreamPaths,
                 max_files_per_trigger: int = 64, available_now: bool = True):
    """Start (or resume from its checkpoint) the ingestion stream."""
    marked = mark_orders(tag_rows(landed_files(spark, landing_dir, max_files_per_trigger)))
    writer = (
        marked.writeStream.foreachBatch(_write_batch(paths))
        .option("checkpointLocation", paths.ingest_checkpoint)
        .outputMode("update")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with _settings(spark, STATE_STORE):
        return writer.start()


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A batch-id partitioned stream output, without the batch id."""
    return read_if_present(spark, path, schema).select(*schema.fieldNames())


ORDER_TABLE_SCHEMA = T.StructType(list(TYPED_SCHEMA.fields) + [
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])
QUARANTINE_SCHEMA = T.StructType(list(ORDER_TABLE_SCHEMA.fields) + [T.StructField("reason", T.StringType())])
FILE_QUALITY_SCHEMA = T.StructType([
    T.StructField("export_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    *[T.StructField(c, T.LongType()) for c in (
        "rows", "unrecoverable_rows", "bad_date_rows", "bad_price_rows",
        "negative_quantity_rows", "repeated_order_rows", "late_rows")],
])


def accepted_orders(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_table(spark, paths.orders, ORDER_TABLE_SCHEMA)


def quarantined_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_table(spark, paths.quarantine, QUARANTINE_SCHEMA)


def file_quality_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_table(spark, paths.file_quality, FILE_QUALITY_SCHEMA)


# ----------------------------------------------------------------- daily sales

DAILY_SHARE_SCHEMA = T.StructType([T.StructField("order_date", T.DateType())] + [
    T.StructField(c, T.LongType()) for c in ("orders", "units", "gross_cents", "returned_orders", "net_cents")])


def daily_shares(orders: DataFrame) -> DataFrame:
    """Per order day: orders, units and revenue in cents of accepted orders with a
    valid price; a late row counts in its own order day."""
    q = F.abs(F.col("quantity")).try_cast("long")
    d = F.least(F.greatest(F.coalesce(F.col("discount_pct"), F.lit(0.0)), F.lit(0.0)), F.lit(100.0))
    gross_cents = F.rint(q.cast("double") * F.col("unit_price") * (F.lit(1.0) - d / 100.0) * 100.0) \
        .cast("long")
    priced = orders.where(F.col("unit_price").between(0.01, 100000.0))
    return priced.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(q).alias("units"),
        F.sum(gross_cents).alias("gross_cents"),
        X.count_if(F.col("returned")).alias("returned_orders"),
        F.sum(F.when(~F.col("returned"), gross_cents).otherwise(0)).alias("net_cents"),
    )


def daily_sales_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Daily totals over every batch written so far."""
    total = {c: F.sum(c).alias(c) for c in DAILY_SHARE_SCHEMA.fieldNames()[1:]}
    return read_table(spark, paths.daily_sales, DAILY_SHARE_SCHEMA).groupBy("order_date").agg(*total.values()).select(
        "order_date", "orders", "units", X.dollars("gross_cents").alias("gross_revenue"), "returned_orders",
        X.dollars("net_cents").alias("net_revenue"))
