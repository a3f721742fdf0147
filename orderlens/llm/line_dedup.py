"""Boilerplate lines, told by how many different sites they stand on.

Each distinct line has a HyperLogLog sketch of its sites; sketches merge on the way, so
a line on every page costs no more than any other.  Where the estimate is too near the
threshold to decide, the sites are counted exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import LINE_BREAK
from orderlens.session import bounded_broadcast, scratch_path, stage


@dataclass(frozen=True)
class LineRules:
    """A line on ``min_sites`` sites or more is boilerplate.  ``precision`` is the binary
    logarithm of a sketch's size; ``margin`` is how far from the threshold, as a share of
    it, an estimate must be to count."""

    min_sites: int = 10
    precision: int = 10
    margin: float = 0.25


def _line_key(line: Column) -> list[Column]:
    return [F.xxhash64(line).alias("line"), F.xxhash64(F.lit("check"), line).alias("check")]


def _has_text(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _entries(docs: DataFrame) -> DataFrame:
    """A row for each line with text: document, site and a 128-bit key."""
    lines = docs.select("doc_id", "source", F.explode(F.split("text", LINE_BREAK)).alias("text"))
    return lines.where(_has_text(F.col("text"))).select("doc_id", "source", *_line_key(F.col("text")))


def boilerplate_lines(entries: DataFrame, rules: LineRules) -> DataFrame:
    """``line``, ``check`` and ``first`` (the smallest document that has it) of each line on
    enough sites.  Rows without a site count for none."""
    spread = entries.groupBy("line", "check").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"),
        F.hll_sketch_agg("source", F.lit(rules.precision)).alias("sites")
    ).where(F.col("n") >= rules.min_sites).select(
        "line", "check", "first", F.hll_sketch_estimate("sites").alias("sites"))
    low, high = rules.min_sites * (1 - rules.margin), rules.min_sites * (1 + rules.margin)
    likely = spread.where(F.col("sites") >= low)
    near = likely.where(F.col("sites") <= high)
    exact = entries.join(near.select("line", "check"), ["line", "check"], "left_semi").select(
        "line", "check", "source").distinct().groupBy("line", "check").agg(F.count("source").alias("exact"))
    return likely.join(exact, ["line", "check"], "left").where(
        F.coalesce("exact", "sites") >= rules.min_sites).select("line", "check", "first")


def remove_boilerplate(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents, all columns kept, without boilerplate lines in ``text``, and with
    ``removed_lines``.  One document, the smallest by id, keeps each such line.

    A text without a line of its own is a copy, not a page with boilerplate: all its lines
    stand in other documents.  It stays as it is, for the removal of whole copies to judge.

    Needs ``doc_id``, ``text`` and ``source``.  Null texts stay null; blank lines and
    sources that are null never make boilerplate.  Repeated rows are treated alike.
    """
    work = scratch_path(docs.sparkSession, "lines")
    entries = stage(_entries(docs), f"{work}/entries")
    common = bounded_broadcast(stage(boilerplate_lines(entries, rules), f"{work}/boilerplate"))
    found = entries.join(common, ["line", "check"])
    shared = stage(found.groupBy("doc_id").agg(
        F.collect_set("line").alias("_shared"),
        F.collect_set(F.when(F.col("doc_id") != F.col("first"), F.col("line"))).alias("_lines")
    ).where(F.size("_lines") > 0), f"{work}/shared")
    marked = docs.join(bounded_broadcast(shared), "doc_id", "left")
    lines = F.split("text", LINE_BREAK)
    has_own = F.exists(lines, lambda line: _has_text(line) & ~F.array_contains(F.col("_shared"), F.xxhash64(line)))
    left = F.filter(lines, lambda line: ~F.array_contains(F.col("_lines"), F.xxhash64(line)))
    return marked.withColumn("_left", F.when(has_own, left)).select(
        *[F.coalesce(F.array_join("_left", LINE_BREAK), F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`")
          for c in docs.columns if c != "removed_lines"],
        F.coalesce(F.size(lines) - F.size("_left"), F.lit(0)).alias("removed_lines"))
