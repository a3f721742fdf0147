"""Rows made in Python, handed to Spark in record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MOST_ROWS = 1000


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema for columns written as in SQL."""
    return to_arrow_schema(StructType.fromDDL(columns))


def read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all ``batches``, one at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def record_batches(rows: Iterable[tuple], schema: pa.Schema, most_rows: int = MOST_ROWS) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of at most ``most_rows``, so that a task holds few of them at a time."""
    for part in batched(rows, most_rows):
        columns = zip(*part, strict=True)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)
