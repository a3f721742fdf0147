"""Main text of web pages, from the part of the page that its host's pages agree on.

Each page scores its containers and votes for the whole text around the best; votes for
tag-class paths add up per host.  The text then comes from the container at the host's winning path, which a
page with little text of its own would often miss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.markup import best_container, main_text, page_blocks
from orderlens.llm.url_filter import url_host
from orderlens.session import bounded_broadcast, scratch_path, stage


def _votes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        votes = []
        for host, html in zip(batch["host"], batch["html"], strict=True):
            page = page_blocks(html)
            if best := best_container(page):
                votes.append((host, page.path_text(best[0]), best[1]))
        yield pd.DataFrame(votes, columns=["host", "path", "score"])


def _texts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(page_blocks(html), path) for html, path in zip(batch["html"], batch["path"], strict=True)]
        yield batch[["page_id", "url"]].assign(text=texts)


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and ``path`` of the container that most of a host's pages vote for; ties go to
    the path with more text, then to the greater path."""
    votes = pages.select(url_host(F.col("url")).alias("host"), "html").mapInPandas(
        _votes, "host string, path string, score double")
    counted = votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"))
    return counted.groupBy("host").agg(F.max_by("path", F.struct("n", "score", "path")).alias("path"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the main text of each page, one line per block and an
    empty line between blocks.

    Needs ``page_id``, ``url`` and ``html``.  Null and empty html give an empty text.  Pages
    without a host agree among themselves.  Repeated rows each give a row.
    """
    paths = stage(host_paths(pages), scratch_path(pages.sparkSession, "host-paths"))
    return pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host")).join(
        bounded_broadcast(paths), "host", "left").mapInPandas(_texts, "page_id long, url string, text string")
