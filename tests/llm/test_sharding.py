"""Shards against draws made in plain Python, and how little a change of weights moves."""

import math
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from orderlens.llm.sharding import Shard, even_shards, shard_of, sharded_documents, with_new_region, with_slots


def winner(key, names):
    """The name with the least exponential draw for ``key``, given the names' weights."""
    def draw(name):
        first = xxhash.xxh64_intdigest(struct.pack("<q", key), seed=42)
        share = ((xxhash.xxh64_intdigest(name.encode(), seed=first) >> 11) + 0.5) / 2**53
        return -math.log(share) / names[name]
    return min(names, key=draw)


def test_shards_match_plain_draws_down_the_tree(spark):
    shards = [Shard(0, "a", "x", 1.0), Shard(1, "a", "x", 3.0), Shard(2, "b", "x", 2.0), Shard(3, "a", "y", 0.5), Shard(4, "a", "y", 0.0)]
    got = {r.id: r.shard for r in spark.range(3000).select("id", shard_of(F.col("id"), shards).alias("shard")).collect()}
    for key, shard in got.items():
        region = winner(key, {"x": 6.0, "y": 0.5})
        rack = winner(key, {"x/a": 4.0, "x/b": 2.0} if region == "x" else {"y/a": 0.5})
        leaves = {"x/a": {"shard 0": 1.0, "shard 1": 3.0}, "x/b": {"shard 2": 2.0}, "y/a": {"shard 3": 0.5}}[rack]
        assert f"shard {shard}" == winner(key, leaves)
    counts = Counter(got.values())
    assert all(abs(counts[s.number] - 3000 * s.weight / 6.5) < 150 for s in shards)


def test_rows_move_only_into_the_new_shard_or_within_changed_subtrees(spark):
    shards = even_shards(16)
    heavier = [Shard(s.number, s.rack, s.region, 2.0 if s.number == 5 else 1.0) for s in shards]
    rows = spark.range(20_000).select(*[shard_of(F.col("id"), tree).alias(name) for name, tree in (
        ("old", shards), ("new", with_new_region(shards)), ("heavier", heavier))]).collect()
    moved = [r for r in rows if r.old != r.new]
    assert {r.new for r in moved} == {16}
    assert abs(len(moved) - 20_000 / 17) < 150
    region = {s.number: s.region for s in shards}
    assert all(region[r.heavier] == region[5] for r in rows if r.heavier != r.old)


def test_sizes_digests_and_slots_of_odd_documents(spark):
    texts = [None, "", "ünï", "same", "same", *("word " * i for i in range(200))]
    rows = [(i if i != 2 else None, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[3:4] * 50, "doc_id long, text string, shard int").repartition(5)
    got = sharded_documents(docs, even_shards(4)).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows + rows[3:4] * 50)
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in got if r.doc_id == 3}) == 1
    assert sharded_documents(docs.limit(0), even_shards(4)).count() == 0


def test_one_shard_of_all_rows_is_numbered_without_gaps(spark):
    got = with_slots(spark.range(0, 5000, numPartitions=7).select("id", F.lit(1).alias("shard"))).collect()
    assert sorted(r.slot for r in got) == list(range(5000))


@pytest.mark.parametrize("shards", [[], [Shard(0, "a", "x", 0.0)], [Shard(0, "a", "x"), Shard(0, "b", "x")],
                                    [Shard(0, "a", "x"), Shard(1, "a", "x", -1.0)]])
def test_impossible_trees_are_refused(spark, shards):
    with pytest.raises(ValueError):
        shard_of(F.lit(1), shards)
