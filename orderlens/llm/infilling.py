"""Fill-in-the-middle training texts: documents cut in three and put in another order.

A language model that reads the prefix and the suffix before the middle learns to fill
gaps.  Cuts fall between words, at places drawn from the document's id, so every run
gives the same texts wherever a document is processed.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow_rows import arrow_schema, read_rows, record_batches
from orderlens.llm.boundary_sets import SPAN, PositionSet

PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"

INFILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class InfillingSettings:
    """``cut_percent`` of the documents are cut; ``suffix_first_percent`` of those start with
    their suffix.  The marks stand before prefix, suffix and middle."""

    seed: int = 42
    cut_percent: int = 50
    suffix_first_percent: int = 80
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        marks = self.marks
        if not all(marks) or any(a in b for a in marks for b in marks if a is not b):
            raise ValueError("marks must not be empty or stand in each other")
        if any(a.endswith(b[:k]) for a in marks for b in marks for k in range(1, len(b)) if len(a) > k):
            raise ValueError("no mark may end as a mark begins")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def word_ends(text: str) -> PositionSet:
    """The last character of each token of ``text``: a word with the white space before it, or
    white space at the end."""
    def spans() -> Iterator[np.ndarray]:
        for start in range(0, len(text), SPAN):
            codes = np.frombuffer(text[start:start + SPAN + 1].encode("utf-32-le", "surrogatepass"), "<u4")
            blank = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
            if len(codes) <= SPAN:  # what follows the text ends its last token
                blank = np.append(blank, True)
                ends = ~blank[:-1] & blank[1:]
                ends[-1] = True
            else:
                ends = ~blank[:-1] & blank[1:]
            yield ends
    return PositionSet(spans())


def infill(text: str, draws: tuple[int, int, int, int], settings: InfillingSettings
           ) -> tuple[int, str, int | None, int | None, str]:
    """Number of tokens, form, lengths of prefix and middle, and the new text."""
    ends = word_ends(text)
    n = len(ends)
    marks = settings.marks
    if not text or draws[2] % 100 >= settings.cut_percent or any(mark in text for mark in marks):
        return n, PLAIN, None, None, text
    a, b = (ends.select(k - 1) + 1 if k else 0 for k in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, suffix, middle = (mark + part for mark, part in zip(marks, (text[:a], text[b:], text[a:b]), strict=True))
    if draws[3] % 100 < settings.suffix_first_percent:
        return n, SUFFIX_FIRST, a, b - a, suffix + prefix + middle
    return n, PREFIX_FIRST, a, b - a, prefix + suffix + middle


def _draws(seed: int, doc_id: int | None) -> tuple[int, int, int, int]:
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(name.encode()).digest()[:16])


def infilled_texts(docs: DataFrame, settings: InfillingSettings = InfillingSettings()) -> DataFrame:
    """``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` or ``spm`` by what comes first, prefix or suffix, or ``plain`` for
    uncut texts, whose lengths are null.  Texts that are null, empty or hold a mark stay
    plain (null as an empty text).  Needs ``doc_id`` and ``text`` and reads no other column;
    repeated rows each give a row, an empty table none.  Long texts are searched in spans,
    so a task needs room for little more than the texts of one batch.
    """
    schema = arrow_schema(INFILLED)

    def outputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(((doc_id, *infill(text or "", _draws(settings.seed, doc_id), settings))
                               for doc_id, text in read_rows(batches)), schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(outputs, INFILLED)


def restored(output: Column, form: Column, settings: InfillingSettings = InfillingSettings()) -> Column:
    """The text that was cut to give ``output``."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in settings.marks), -1)
    order = F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2])) \
        .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == PLAIN, output).otherwise(order)
