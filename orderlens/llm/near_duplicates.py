"""Near-duplicate documents by SetSketch registers, confirmed on their full shingle sets.

1. Each text becomes a set of word shingles and a sketch of its set.  Equal sets are
   one class, whose smallest id stands for it from then on.
2. Bands of registers are hashed to buckets; similar sets share some bucket almost
   surely (at a similarity of 0.8, all but one pair in 100,000).
3. A bucket never lists all its pairs.  Its members meet only its most central
   members, those that share most buckets with others: first the foremost one, then,
   for members that are still in another component, the next ones.  What is still
   apart after that is joined on its rarest shingles, which finds every similar pair.
4. For each pair the similarity is estimated from the sketches by likelihood.  Pairs
   well below the threshold go; the others are confirmed on the full sets.
5. Links form components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.sketches import estimate_jaccard, registers_of, shingle_set
from orderlens.session import bounded_broadcast, scratch_path, stage

# Numbers of 64 cells each that hold the parities of a shingle set.
PARITY_WORDS = 16


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``percent`` is the least similarity of a link, in hundredths of the union.

    ``bands`` times ``rows`` registers are kept a document.  ``centres`` is how many
    central members of a bucket the others are compared with before the stragglers;
    buckets of up to ``centres`` + 1 members are thereby compared in full.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    base: float = 1.1
    rate: float = 20.0
    centres: int = 8

    @property
    def registers(self) -> int:
        return self.bands * self.rows

    @property
    def least_estimate(self) -> float:
        """Five standard errors of the estimate below the threshold."""
        share = self.percent / 100
        return share - 5 * (share * (1 - share) / self.registers) ** 0.5


def _sketch_documents(settings: NearDuplicateSettings):
    def sketch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, settings.shingle_words) for text in batch["text"]]
            rows = iter(registers_of([s for s in sets if len(s)], settings.registers, settings.base, settings.rate))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "sketch": [next(rows).tobytes() if len(s) else None for s in sets]})
    return sketch


def _full_sets(width: int):
    def sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "shingles": [shingle_set(text, width).tobytes() for text in batch["text"]]})
    return sets


def _single_shingles(width: int):
    def shingles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                yield pd.DataFrame({"shingle": shingle_set(text, width).view(np.int64)}).assign(doc_id=doc_id)
    return shingles


def _likely(settings: NearDuplicateSettings):
    def likely(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(len(batch), -1)
                        for c in ("sketch_a", "sketch_b"))
                near = estimate_jaccard(a, b, batch["size_a"].to_numpy(), batch["size_b"].to_numpy(), settings.base)
                yield batch.loc[near >= settings.least_estimate, ["a", "b"]]
    return likely


def _confirmed(percent: int):
    def confirmed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[keep, ["a", "b"]]
    return confirmed


def _links(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, settings: NearDuplicateSettings,
           work: str) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    side = lambda x: _named_in(sketches, pairs).select(
        F.col("doc_id").alias(x), F.col("n_shingles").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    likely = stage(side("a").join(bounded_broadcast(pairs), "a").join(side("b"), "b").mapInPandas(
        _likely(settings), "a long, b long"), f"{work}/likely")
    sets = stage(_named_in(docs, likely).mapInPandas(
        _full_sets(settings.shingle_words), "doc_id long, shingles binary"), f"{work}/sets")
    full = lambda x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}"))
    return stage(full("a").join(bounded_broadcast(likely), "a").join(full("b"), "b").mapInPandas(
        _confirmed(settings.percent), "a long, b long"), f"{work}/confirmed")


def _named_in(table: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``table`` whose document is in a pair, found before anything large moves."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    return table.join(bounded_broadcast(ids), "doc_id", "left_semi")


def _bucket_members(sketches: DataFrame, settings: NearDuplicateSettings, work: str) -> DataFrame:
    """The documents of every bucket that holds at least two, with the bucket's ``size``."""
    keys = F.transform(F.sequence(F.lit(0), F.lit(settings.bands - 1)), lambda band: F.xxhash64(
        band, F.substring(F.col("sketch"), band * settings.rows + 1, F.lit(settings.rows))))
    entries = sketches.select("doc_id", F.explode(keys).alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return stage(entries.join(shared, "bucket"), f"{work}/members")


def _star_pairs(members: DataFrame, settings: NearDuplicateSettings, work: str) -> DataFrame:
    """Pairs of a bucket's members with its central ones, with the best rank of the centre."""
    degree = members.groupBy("doc_id").agg(F.sum("size").alias("degree"))
    order = Window.partitionBy("bucket").orderBy(F.desc("degree"), "doc_id")
    centres = members.join(degree, "doc_id").withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= settings.centres).select("bucket", F.col("doc_id").alias("centre"), "rank")
    met = members.join(stage(centres, f"{work}/centres"), "bucket").where("doc_id != centre")
    return stage(met.groupBy(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
                 .agg(F.min("rank").alias("rank")), f"{work}/pairs")


def _split_groups(members: DataFrame, key: str) -> DataFrame:
    """The ``members`` of every group ``key`` with more than one component, and its ``largest``."""
    largest = members.groupBy(key, "component").count().groupBy(key).agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("components"))
    return members.join(largest.where("components > 1").drop("components"), key)


def _parities(shingle: str) -> Column:
    """Whether an odd number of a set's shingles falls in each cell, 64 cells a number."""
    cell = f"shiftleft(1L, cast(pmod(shiftright({shingle}, 32), 64) as int))"
    return F.array(*[F.expr(f"bit_xor(if(pmod({shingle}, {PARITY_WORDS}) = {i}, {cell}, 0L))")
                     for i in range(PARITY_WORDS)])


def _straggler_pairs(members: DataFrame, docs: DataFrame, found: DataFrame, met: DataFrame,
                     settings: NearDuplicateSettings, work: str) -> DataFrame:
    """Every pair that may be similar among documents whose bucket is still split, but for those ``met``.

    With shingles in one order for all, two sets of the wanted similarity share one among
    the first of each, as many as a set may lack and one more.  With the rarest first,
    texts that only have a common passage don't meet.  Of two components one isn't the
    largest with a shingle, so only documents outside the largest look for partners.

    Two tests then drop pairs that can't be similar enough, and never others.  Behind the
    first common shingle, each set needs room for the rest of the common ones.  And the
    cells in which the sets' parities differ are at most the shingles that one set lacks.
    """
    labelled = members.where(F.col("size") > settings.centres + 1).join(
        found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = stage(_split_groups(labelled, "bucket").select("doc_id", "component").distinct(), f"{work}/split")
    shingles = stage(docs.join(bounded_broadcast(split.select("doc_id")), "doc_id", "left_semi").mapInPandas(
        _single_shingles(settings.shingle_words), "doc_id long, shingle long").distinct(), f"{work}/shingles")
    sets = split.join(shingles.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_shingles"), _parities("shingle").alias("parities")), "doc_id")
    rarest = Window.partitionBy("doc_id").orderBy("n", "shingle")
    first = shingles.join(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shingle", "left") \
        .withColumn("n", F.coalesce("n", F.lit(1))).withColumn("place", F.row_number().over(rarest)) \
        .join(sets, "doc_id").where(F.col("n") > 1) \
        .where(100 * (F.col("place") - 1) <= (100 - settings.percent) * F.col("n_shingles")).drop("n")
    first = stage(_split_groups(first, "shingle"), f"{work}/first-shingles")
    side = lambda x: first.select("shingle", F.col("doc_id").alias(x), F.col("component").alias(f"in_{x}"),
                                  F.col("n_shingles").alias(f"size_{x}"), F.col("largest").alias(f"largest_{x}"),
                                  F.col("place").alias(f"place_{x}"), F.col("parities").alias(f"parities_{x}"))
    both = F.col("size_x") + F.col("size_y")
    room = 1 + F.least(F.col("size_x") - F.col("place_x"), F.col("size_y") - F.col("place_y"))
    differing = sum((F.bit_count(F.col("parities_x")[i].bitwiseXOR(F.col("parities_y")[i]))
                     for i in range(PARITY_WORDS)), F.lit(0))
    alike = ((100 + settings.percent) * room >= settings.percent * both) \
        & ((100 + settings.percent) * differing <= (100 - settings.percent) * both)
    once = (F.col("in_y") == F.col("largest_y")) | (F.col("x") < F.col("y"))
    pairs = side("x").where("in_x != largest_x").join(side("y"), "shingle").where(
        (F.col("in_x") != F.col("in_y")) & once & alike)
    return stage(pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
                 .join(met, ["a", "b"], "left_anti"), f"{work}/stragglers")


def near_duplicates(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    its links lead to) and ``kept`` (whether that is its own).

    Needs ``doc_id`` and ``text``; other columns are ignored.  Null, empty and blank
    texts have no shingles and link with nothing.  Rows that repeat a ``doc_id`` count
    as one document and each give a row.  An empty table gives an empty result.
    """
    work = scratch_path(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text")
    all_docs = stage(docs.mapInPandas(
        _sketch_documents(settings), "doc_id long, n_shingles long, digest binary, sketch binary"), f"{work}/sketches")
    copies = stage(all_docs.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), f"{work}/copies")
    classed = all_docs.drop("sketch").join(copies, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))
    sketches = stage(all_docs.where(F.col("digest").isNotNull()).join(copies, "digest", "left")
                     .where("first is null or first = doc_id").select("doc_id", "n_shingles", "sketch"),
                     f"{work}/representatives")

    members = _bucket_members(sketches, settings, work)
    pairs = _star_pairs(members, settings, work)
    links = _links(pairs.where("rank = 1").select("a", "b"), sketches, docs, settings, f"{work}/first")
    found = stage(connected_components(links, f"{work}/first"), f"{work}/first/components")
    label = lambda x: found.select(F.col("node").alias(x), F.col("component").alias(f"in_{x}"))
    apart = pairs.where("rank > 1").join(label("a"), "a", "left").join(label("b"), "b", "left").where(
        F.coalesce("in_a", "a") != F.coalesce("in_b", "b"))
    apart = stage(apart.select("a", "b"), f"{work}/apart")
    more = _links(apart, sketches, docs, settings, f"{work}/more")
    if not more.isEmpty():
        found = stage(connected_components(found.union(more), f"{work}/more"), f"{work}/more/components")
    stragglers = _straggler_pairs(members, docs, found, pairs, settings, work)
    if not stragglers.isEmpty():
        last = _links(stragglers, sketches, docs, settings, f"{work}/last")
        found = connected_components(found.union(last), f"{work}/last")
    return classed.join(found.select(F.col("node").alias("first"), "component"), "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
