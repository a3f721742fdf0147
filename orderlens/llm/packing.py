"""Best-fit packing of tokenized documents into training sequences of one length.

Only the number of pieces of each length, at most one row per possible length, goes
to the planner.  Pieces then find their place by their rank among those of equal
length, so neither ids nor texts are shuffled while the ranks' table stays small.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.packing_plan import empty_sequences, first_fillings, slots
from orderlens.llm.tokens import cut, encoder
from orderlens.session import bounded_broadcast, scratch_path, stage

PIECES = "doc_id long, piece int, start long, length long, ids binary, task int, rank long"


def _pieces(vocabulary: str, size: int, end_id: int):
    def pieces(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(vocabulary).encode, end_id.to_bytes(4, "little")
        seen: Counter[int] = Counter()
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for number, (start, ids) in enumerate(cut(encode(text) + end, size)):
                    length = len(ids) // 4
                    rows.append((doc_id, number, start, length, ids, task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "task", "rank"])
    return pieces


def pack_documents(docs: DataFrame, vocabulary_file: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before
    it), ``length``, ``ids`` (little-endian 32-bit), ``sequence_id`` and ``offset`` there.

    Every document ends with ``end_id``; null and empty texts are that id alone.  Only
    documents longer than ``size`` are cut.  Needs ``doc_id`` and ``text``; repeated rows
    are packed each on their own; an empty table gives an empty result.
    """
    spark, work = docs.sparkSession, scratch_path(docs.sparkSession, "packing")
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    pieces = stage(docs.select("doc_id", "text").mapInPandas(_pieces(vocabulary, size, end_id), PIECES),
                   f"{work}/pieces")
    per_task = stage(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), f"{work}/counts")
    counts = {row.length: row.n for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = empty_sequences(first_fillings(counts, size), size)
    places = spark.createDataFrame(
        slots(plan), "length long, from_rank long, to_rank long, first_sequence long, offset long")

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    at = F.col("_before") + F.col("rank")
    return pieces.join(bounded_broadcast(ranked), ["length", "task"]).join(F.broadcast(places), "length") \
        .where((at >= F.col("from_rank")) & (at < F.col("to_rank"))) \
        .select("doc_id", "piece", "start", "length", "ids",
                (F.col("first_sequence") + at - F.col("from_rank")).alias("sequence_id"), "offset")
