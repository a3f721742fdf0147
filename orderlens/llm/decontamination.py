"""Benchmark passages in training documents, found by winnowing.

A passage of ``window`` words holds ``window - gram + 1`` runs of ``gram`` words.  The
smallest hash of those runs is the passage's fingerprint; it is the same wherever the
passage stands, so no shared passage is missed, while neighbouring passages mostly
share theirs.  Distinct fingerprints of documents and benchmark are joined; around
each match the passages themselves are compared.  Benchmark items shorter than a
window are one passage of their own length, found by that passage's hash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import ascii_lower, bind, window_hashes, windowed
from orderlens.session import bounded_broadcast, scratch_path, stage

# Letters, digits and everything beyond ASCII make words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


# Up to so many matched fingerprints of a document are looked up in a list, more by a join.
SHORT_LIST = 50


@dataclass(frozen=True)
class WinnowSettings:
    """``window`` words make a passage, ``gram`` words a hash.  A document is
    contaminated if at least one word in ``share`` is in a shared passage."""

    window: int = 13
    gram: int = 6
    share: int = 20


def _word_hashes(text: Column) -> Column:
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN)
    return F.transform(F.array_remove(parts, ""), lambda word: F.xxhash64(word))


def _passages(hashes: Column, width: int) -> Column:
    """A hash, made with its length, of every passage of ``width`` words."""
    return F.transform(window_hashes(hashes, width), lambda h: F.xxhash64(h, F.lit(width)))


def _fingerprints(hashes: Column, width: int, settings: WinnowSettings) -> Column:
    """The fingerprint of every passage of ``width`` words, in order."""
    if width < settings.window:
        return _passages(hashes, width)
    grams = window_hashes(hashes, settings.gram)
    return windowed(grams, width - settings.gram + 1, lambda x, y: F.least(x, y))


def _benchmark_passages(benchmark: DataFrame, settings: WinnowSettings, work: str) -> tuple[DataFrame, list[int]]:
    """``fingerprint``, ``passage`` and ``item_id`` of every passage of the benchmark, and
    the lengths that occur (at most ``window`` different ones)."""
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("_h")).where(F.size("_h") > 0) \
        .withColumn("_width", F.least(F.size("_h"), F.lit(settings.window)))
    items = stage(items, f"{work}/items")
    widths = sorted(row[0] for row in items.select("_width").distinct().collect())
    parts = [items.where(F.col("_width") == width).select("item_id", F.explode(F.arrays_zip(
        _fingerprints(F.col("_h"), width, settings).alias("fingerprint"),
        _passages(F.col("_h"), width).alias("passage"))).alias("_p"))
        .select("item_id", "_p.fingerprint", "_p.passage")
        for width in widths]
    if not parts:
        return items, []
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return stage(out.distinct(), f"{work}/passages"), widths


def shared_passages(docs: DataFrame, benchmark: DataFrame, settings: WinnowSettings = WinnowSettings()) -> DataFrame:
    """Every place of a benchmark passage in a document: ``doc_id``, ``start`` (its first
    word, from 0), ``n`` (its words) and ``item_id``, once for each item that has it."""
    work = scratch_path(docs.sparkSession, "decontamination")
    passages, widths = _benchmark_passages(benchmark, settings, work)
    docs = docs.select("doc_id", "text")
    if not widths:
        return docs.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("n"),
                           F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id")).where(F.lit(False))

    marks = bind(_word_hashes(F.col("text")), lambda h: F.array_distinct(F.concat(
        *[_fingerprints(h, width, settings) for width in widths])))
    known = bounded_broadcast(passages.select("fingerprint").distinct())
    found = docs.select("doc_id", F.explode(marks).alias("fingerprint")).join(known, "fingerprint")
    matched = stage(found.groupBy("doc_id").agg(F.collect_set("fingerprint").alias("_known")), f"{work}/matched")

    def places(h: Column) -> Column:
        """Every passage with its fingerprint, hash, start and length."""
        return F.concat(*[F.zip_with(_fingerprints(h, width, settings), _passages(h, width), lambda mark, passage: F.struct(
            mark.alias("fingerprint"), passage.alias("passage"))) for width in widths])

    def starts(h: Column) -> Column:
        return F.concat(*[F.transform(_passages(h, width), lambda _, i: F.struct(i.alias("start"), F.lit(width).alias("n")))
                          for width in widths])

    def listed(h: Column, known: Column) -> Column:
        return F.filter(F.zip_with(places(h), starts(h), lambda p, at: F.when(F.array_contains(known, p["fingerprint"]), F.struct(
            p["passage"].alias("passage"), at["start"].alias("start"), at["n"].alias("n")))), lambda p: p.isNotNull())

    def every(h: Column) -> Column:
        return F.zip_with(places(h), starts(h), lambda p, at: F.struct(
            p["fingerprint"].alias("fingerprint"), p["passage"].alias("passage"), at["start"].alias("start"), at["n"].alias("n")))

    few = docs.join(bounded_broadcast(matched.where(F.size("_known") <= SHORT_LIST)), "doc_id").select("doc_id", F.explode(
        bind(_word_hashes(F.col("text")), lambda h: listed(h, F.col("_known")))).alias("_p")).select("doc_id", "_p.*")
    # In a document with many matches, a list would be searched through for every word.
    many = docs.join(bounded_broadcast(matched.where(F.size("_known") > SHORT_LIST).select("doc_id")), "doc_id").select(
        "doc_id", F.explode(bind(_word_hashes(F.col("text")), every)).alias("_p")).select("doc_id", "_p.*") \
        .join(known, "fingerprint").select(*few.columns)
    items = bounded_broadcast(passages.select("passage", "item_id").distinct())
    return few.union(many).join(items, "passage").select("doc_id", "start", "n", "item_id")


def _covered(places: Column) -> Column:
    """How many words the passages cover, given their sorted distinct starts and lengths."""
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(places, zero, lambda done, p: F.struct(
        (done["words"] + F.greatest(p["start"] + p["n"] - F.greatest(done["reach"], p["start"]), F.lit(0))).alias("words"),
        F.greatest(done["reach"], p["start"] + p["n"]).alias("reach")), lambda done: done["words"])


def contamination(docs: DataFrame, benchmark: DataFrame, settings: WinnowSettings = WinnowSettings()) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (its words inside benchmark passages),
    ``items`` (the sorted item ids, as text, whose passages occur) and ``contaminated``.

    Needs ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of the benchmark.
    Texts that are null or without words hit nothing; an empty benchmark leaves all
    documents clean.  Rows that repeat a ``doc_id`` with the same text give equal rows.
    """
    hits = shared_passages(docs, benchmark, settings).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "n"))).alias("_places"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    hits = hits.select("doc_id", "items", _covered(F.col("_places")).cast("long").alias("_hit"))
    counted = docs.select("doc_id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words"))
    n_hit = F.coalesce("_hit", F.lit(0).cast("long"))
    return counted.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (settings.share * n_hit >= F.col("n_words"))).alias("contaminated"))
