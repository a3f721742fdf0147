"""Session-level helpers: the shared work folder, staged tables, checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Rows of an order table that one shuffled task handles, about 200 MB while they are sorted.
ROWS_PER_TASK = 500_000

# Broadcast a computed side only when it has at most this many rows.
DEFAULT_BROADCAST_ROWS = 1_000_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Staged tables go there, so they survive the loss of any executor.  Only when
    the session names no folder (a local run) is a fresh local folder made.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="orderlens-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work folder for one run's tables."""
    app = spark.sparkContext.applicationId
    return f"{work_dir(spark)}/orderlens/{app}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting its lineage.

    Order rows take a quarter less room with zstd than with Spark's default.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def size_shuffles(spark: SparkSession, rows: int) -> None:
    """Let shuffles of this session have enough partitions for a table of ``rows`` rows.

    A fixed number would make each task grow with the table until its sorts spill.  The
    setting is only ever raised; adaptive execution merges partitions that turn out small.
    """
    setting = "spark.sql.shuffle.partitions"
    needed = -(-rows // ROWS_PER_TASK)
    if needed > int(spark.conf.get(setting)):
        spark.conf.set(setting, str(needed))


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was ever written there.

    Any other failure to read is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], schema)


def as_constants(*frames: DataFrame) -> list[DataFrame]:
    """The rows of small result tables, computed side by side and held in the plan.

    What is built on them needs no further stages.  Only for tables of a few rows by
    construction, like totals per category.
    """
    spark = frames[0].sparkSession
    with ThreadPoolExecutor(len(frames)) as pool:
        tables = list(pool.map(DataFrame.toArrow, frames))
    return [spark.createDataFrame(table, frame.schema) for table, frame in zip(tables, frames, strict=True)]


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Larger inputs are returned unhinted, so the join falls back to a shuffle join
    (with adaptive skew handling).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_by(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the grouping keys ``by``; with no keys ``right`` is one row per group
    (a single row), so it is broadcast to every row of ``left``."""
    if by:
        return left.join(right, on=list(by), how=how)
    if how == "inner":
        return left.crossJoin(F.broadcast(right))
    return left.join(F.broadcast(right), on=F.lit(True), how=how)
