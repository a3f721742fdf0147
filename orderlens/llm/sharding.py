"""Shards chosen by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws a number from the row's key, its own name and its weight,
and the least draw wins; a child gets rows in proportion to its weight.  No draw depends on
another child, so when a weight changes, rows move only into or out of the subtrees that
hold the change.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import bounded_broadcast, scratch_path, stage


@dataclass(frozen=True)
class Shard:
    """A shard in its rack and region; one without weight holds nothing."""

    number: int
    rack: str
    region: str
    weight: float = 1.0


def even_shards(n: int, per_rack: int = 4, per_region: int = 8) -> list[Shard]:
    """Shards 0 to ``n`` - 1 of equal weight, racks and regions filled one after the other."""
    return [Shard(i, f"rack {i // per_rack}", f"region {i // per_region}") for i in range(n)]


def with_new_region(shards: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """``shards`` and one more, alone in a region of its own.

    No other region changes its weight, so rows move only into the new shard.  In a rack
    that exists already, a new shard would also draw rows from other regions into that rack's
    old shards.
    """
    number = max((s.number for s in shards), default=-1) + 1
    return [*shards, Shard(number, f"rack of shard {number}", f"region of shard {number}", weight)]


def _node(name: str, weight: float, below: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), below.alias("below"))


def _tree(shards: Sequence[Shard]) -> Column:
    """Regions with their racks with their shards, as one constant."""
    used = [s for s in shards if s.weight > 0]
    if not used or any(s.weight < 0 for s in shards) or max(Counter(s.number for s in shards).values()) > 1:
        raise ValueError("shards need distinct numbers and weights of at least 0, one of them above 0")

    def total(members: list[Shard]) -> float:
        return sum(s.weight for s in members)

    regions = []
    for region in dict.fromkeys(s.region for s in used):
        here = [s for s in used if s.region == region]
        racks = []
        for rack in dict.fromkeys(s.rack for s in here):
            members = [s for s in here if s.rack == rack]
            leaves = [_node(f"shard {s.number}", s.weight, F.lit(s.number)) for s in members]
            racks.append(_node(f"{region}/{rack}", total(members), F.array(*leaves)))
        regions.append(_node(region, total(here), F.array(*racks)))
    return F.array(*regions)


def _winner(nodes: Column, key: Column) -> Column:
    """What lies below the node with the least draw: exponential, at the rate of its weight."""
    def draw(node: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(share) / node["weight"]).alias("draw"), node.alias("node"))
    return F.array_min(F.transform(nodes, draw))["node"]["below"]


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """The number of the shard for ``key``; rows with a null key share one shard."""
    return _winner(_winner(_winner(_tree(shards), key), key), key)


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with the place of each row in its shard, from 0 without gaps.

    Rows stand in the order in which they are read.  Each task's rows are numbered on
    their own and then moved up by the rows of earlier tasks, so a shard of any size needs no task
    of its own.  The rows are written to the work folder first, so select only narrow
    columns.  An empty table gives an empty result.
    """
    read = rows.withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    fixed = stage(read, scratch_path(rows.sparkSession, "slots"))
    earlier = Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = fixed.groupBy(shard, "_task").agg(F.count(F.lit(1)).alias("_n")) \
        .select(shard, "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(shard, "_task").orderBy("_row"))
    return fixed.withColumn("_place", place).join(bounded_broadcast(starts), [shard, "_task"]) \
        .withColumn(slot, F.col("_start") + F.col("_place") - 1).select(*rows.columns, slot)


def sharded_documents(docs: DataFrame, shards: Sequence[Shard]) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text in UTF-8 and 1 for its end), ``text_crc32``,
    ``shard`` and ``slot``, the place in the shard.

    Only ``doc_id`` decides the shard, so repeated ids stay together; null ids share one
    shard.  A null text counts as empty.  Needs ``doc_id`` and ``text`` and reads no other column.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return with_slots(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard")))
