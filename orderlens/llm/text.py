"""Column expressions on whole texts, and keys for staged tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = "\n"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it.

    The optimizer inlines an earlier column into a lambda that then evaluates it
    for every array element; a bound lambda variable can't be inlined.
    """
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column) -> Column:
    """The white-space separated words of ``text``; null and blank texts have none."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.array_remove(parts, "")


def shifted(values: Column, by: int) -> Column:
    """``values`` without its first ``by`` elements."""
    return F.slice(values, F.lit(by + 1), F.greatest(F.size(values) - by, F.lit(0)))


def windowed(values: Column, width: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over every run of ``width`` neighbours of an array.

    Runs of 1, 2, 4, ... elements are combined, so the cost grows with the logarithm
    of ``width``.  Arrays shorter than ``width`` give an empty array.
    """
    def pairs(a: Column, b: Column) -> Column:
        return F.slice(F.zip_with(a, b, combine), F.lit(1), F.least(F.size(a), F.size(b)))

    def build(span: Column, have: int) -> Column:
        if have == width:
            return span
        step = min(have, width - have)
        return bind(pairs(span, shifted(span, step)), lambda wider: build(wider, have + step))

    return bind(values, lambda v: build(v, 1))


def window_hashes(hashes: Column, width: int) -> Column:
    """One hash for every run of ``width`` neighbours in an array of hashes."""
    return windowed(hashes, width, lambda x, y: F.xxhash64(x, y))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
