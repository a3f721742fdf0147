"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import stage


def connected_components(edges: DataFrame, work: str) -> DataFrame:
    """``node`` and the smallest node it can reach, for every node with an edge.

    ``edges`` has two columns of ids; self-loops and repeats are allowed.  Every
    pass hangs each node's larger neighbours, then its smaller ones, on the smallest
    of them, until only stars are left.  A pass is a grouped minimum and a join, so
    a node with very many edges is never gathered; passes grow with the logarithm
    of the longest path.  Each pass is written below ``work``.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links = stage(links, f"{work}/links-0")
    step = 0
    while not _only_stars(links):
        step += 1
        both = links.select(F.col("high").alias("at"), F.col("low").alias("to")).union(links.select("low", "high"))
        least = both.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("least"))
        larger = both.where("to > at").join(least, "at").select(
            F.col("to").alias("high"), F.col("least").alias("low")).distinct()
        larger = stage(larger, f"{work}/larger-{step}")
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(
            F.explode(F.array(F.struct(F.col("high").alias("high"), F.col("least").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e")
        ).select("e.high", "e.low").where("high != low").distinct()
        links = stage(smaller, f"{work}/links-{step}")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())


def _only_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one other that itself hangs on none."""
    if not links.groupBy("high").count().where("count > 1").isEmpty():
        return False
    return links.join(links.select(F.col("high").alias("low")), "low", "left_semi").isEmpty()
