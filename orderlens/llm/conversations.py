"""Finds faults in conversations and repairs their structure.

A repaired conversation has an optional system turn and then pairs of a user and an assistant
turn, none of them blank or repeated.  Repairs are the cheapest ones by
:mod:`orderlens.llm.edit_paths`.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.arrow_rows import arrow_schema, read_rows, record_batches
from orderlens.llm.edit_paths import DELETE, INSERT, Edit, Turn, cheapest_edits

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
# Initials of roles that may stand next to each other.
NEIGHBOURS = ("su", "ua", "au")

REPAIRS = "conv_id long, place long, action string, turn long, role string, text string, fault string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def turn_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and the first ``fault`` that applies: ``blank``,
    ``duplicate`` (an earlier turn has this role and text), ``truncated`` (it doesn't end with
    a full stop, a question or an exclamation mark), or null.

    Each conversation's rows stand together, by turn (null first), role and text.  Null roles
    and texts count as empty.
    """
    text, turn = F.col("text"), F.col("turn").asc_nulls_first()
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(turn))
    fault = F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("_copy") > 1, DUPLICATE) \
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    return rows.withColumn("_copy", copies).withColumn("fault", fault).drop("_copy") \
        .sortWithinPartitions("conv_id", turn, "role", "text")


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Edit]]]:
    """Each conversation's id and edits.  The source of a turn is its number, text and fault."""
    for conv_id, rows in groupby(read_rows(batches), itemgetter(0)):
        yield conv_id, cheapest_edits(Turn(role, fault in (BLANK, DUPLICATE), fault == TRUNCATED, (turn, text, fault))
                                      for _, turn, role, text, fault in rows)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row per edit: ``conv_id``, ``place`` (from 0), ``action`` (``K`` keep, ``R`` change the role,
    ``D`` delete, ``I`` insert an empty turn), ``turn``, ``role`` afterwards, ``text`` and ``fault``.

    The rows other than ``D`` are the repaired conversation.  Needs ``conv_id``, ``turn``, ``role``
    and ``text`` and reads no other column.  Null ids form one conversation; repeated rows are
    duplicates of each other; an empty table gives an empty result.  A conversation streams through its
    task, which holds only the turns whose edits are still open.
    """
    schema = arrow_schema(REPAIRS)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(((conv_id, place, edit.action, *_row(edit)) for conv_id, edits in _repaired(batches)
                               for place, edit in enumerate(edits)), schema)

    def _row(edit: Edit) -> tuple:
        turn, text, fault = edit.turn.source if edit.turn else (None, "", None)
        return turn, edit.role, text, fault

    return turn_faults(turns).mapInArrow(rows, REPAIRS)


def _report(edits: Iterable[Edit]) -> tuple:
    """The columns of :data:`REPORT` after the id, for one conversation."""
    faults: Counter[str] = Counter()
    numbers, first, last = 0, None, None
    cost = illegal = 0
    before, audit, digest, started = None, [], hashlib.sha256(), False
    for edit in edits:
        cost += edit.cost
        audit.append(edit.action)
        text = ""
        if edit.action != INSERT:
            number, text, fault = edit.turn.source
            faults[fault] += 1
            if number is not None and number != last:
                first, last, numbers = number if first is None else first, number, numbers + 1
            initial = edit.turn.role[:1]
            illegal += before is not None and before + initial not in NEIGHBOURS
            before = initial
        if edit.action != DELETE:
            digest.update(f"{'\n' if started else ''}{edit.role}:{text}".encode())
            started = True
    gaps = last - first + 1 - numbers if numbers else 0
    return (gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, "".join(audit), digest.hexdigest())


def conversation_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps`` in its turn numbers, its ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` pairs of neighbouring roles, the ``cost`` of the repair, its
    actions in order as ``audit``, and the SHA-256 of the repaired ``role:text`` lines.

    Takes the same rows as :func:`repaired_turns` and treats odd ones alike.
    """
    schema = arrow_schema(REPORT)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(((conv_id, *_report(edits)) for conv_id, edits in _repaired(batches)), schema)

    return turn_faults(turns).mapInArrow(rows, REPORT)
