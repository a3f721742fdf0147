"""URL filtering by rules and, where no rule fits, by what a host's links say of it.

Trust starts at hosts that the rules allow throughout and follows links forward, as a
site worth reading rarely links to bad ones.  Distrust starts at hosts blocked
throughout and follows links backward.  Both are personalised PageRanks over the
weighted edges between hosts.  Every listed host starts with a rank of 1, however many
there are, so hosts that no link connects have no say in each other's verdicts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import ascii_lower
from orderlens.session import bounded_broadcast, scratch_path, stage

# A tag ends where the next begins, so an open one isn't searched through the rest of the page.
LINK = r"""(?i)<a\s[^<>]*?href\s*+=\s*+["']?\s*+((?:[a-z][a-z0-9+.-]*+:)?//[^"'\s<>]++)"""


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationSettings:
    """``damping`` is the share of rank passed on along links.  Ranks are passed on until what a step
    still adds to any host is at most ``settled``.  A host is blocked if its distrust is over
    ``ratio`` times its trust and over ``least``."""

    damping: float = 0.85
    settled: float = 1e-6
    ratio: float = 1.0
    least: float = 1e-5

    def __post_init__(self) -> None:
        if not (0 < self.damping < 1 and 0 < self.settled <= self.least):
            raise ValueError("need 0 < damping < 1 and 0 < settled <= least")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower
    case; empty for null and for urls without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null.  Of equally long
    rules the one listed first wins.  ``rules`` is a short list kept by hand."""
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_edges(pages: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``weight`` (pages with such a link) between different hosts."""
    links = F.array_distinct(F.transform(
        F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)),
        lambda link: url_host(F.when(link.startswith("//"), F.concat(F.lit("http:"), link)).otherwise(link))))
    return pages.select(url_host(F.col("url")).alias("src"), F.explode(links).alias("dst")).where(
        "src != dst and src != '' and dst != ''").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def host_ranks(edges: DataFrame, seeds: DataFrame, settings: PropagationSettings, work: str) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of all hosts that either reaches.

    ``seeds`` has ``host`` and ``kind`` (trust or distrust).  Edges are laid out
    once for each kind, those of distrust reversed, so one pass moves both.
    """
    both = edges.select(F.lit("trust").alias("kind"), "src", "dst", "weight").union(
        edges.select(F.lit("distrust"), "dst", "src", "weight"))
    total = both.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    moves = stage(both.join(total, ["kind", "src"]).select(
        "kind", F.col("src").alias("host"), "dst", (F.col("weight") / F.col("total")).alias("part")), f"{work}/moves")
    # What each seed gives reaches other hosts in waves, each at most ``damping`` times the one before.
    wave = ranks = seeds.select("host", "kind", F.lit(1 - settings.damping).alias("rank"))
    step = 0
    while not moves.isEmpty() and not wave.where(F.col("rank") > settings.settled).isEmpty():
        wave = stage(moves.join(wave, ["kind", "host"]).groupBy(F.col("dst").alias("host"), "kind").agg(
            F.sum(settings.damping * F.col("rank") * F.col("part")).alias("rank")), f"{work}/wave-{step}")
        ranks = stage(ranks.union(wave).groupBy("host", "kind").agg(F.sum("rank").alias("rank")), f"{work}/ranks-{step}")
        step += 1
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule],
                settings: PropagationSettings = PropagationSettings()) -> DataFrame:
    """One row per page: ``host``, ``path``, the ``rule`` that decides (or null), ``verdict``
    (allow or block), and the host's ``trust`` and ``distrust``.

    Needs ``page_id``, ``url`` and ``html``.  A page that no rule fits is judged by its
    host; hosts that no link connects with a listed one are allowed, as are null urls.
    Rules on a part of a host say nothing about its other pages.
    """
    work = scratch_path(pages.sparkSession, "urls")
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.coalesce(F.col("_rule.verdict") == verdict, F.lit(False)).cast("double"))
    hosts = judged.where("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    seeds = hosts.where("allowed = 1 or blocked = 1").select(
        "host", F.when(F.col("allowed") == 1, "trust").otherwise("distrust").alias("kind"))
    seeds = stage(seeds, f"{work}/seeds")
    ranks = bounded_broadcast(stage(host_ranks(host_edges(pages), seeds, settings, work), f"{work}/hosts"))
    bad = (F.col("distrust") > settings.least) & (F.col("distrust") > settings.ratio * F.col("trust"))
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(bad, "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
