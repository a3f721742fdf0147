"""The operators applied to whole tables, one function per result.

Each takes the session and a folder with the tables ``documents``, ``pages``, ``benchmark``
and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.classifier import classify_documents
from orderlens.llm.decontamination import contamination
from orderlens.llm.extraction import extract_text
from orderlens.llm.infilling import infilled_texts, restored
from orderlens.llm.license_texts import known_licenses
from orderlens.llm.licenses import license_matches
from orderlens.llm.line_dedup import remove_boilerplate
from orderlens.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from orderlens.llm.packing import pack_documents
from orderlens.llm.quality import judge_quality
from orderlens.llm.sharding import even_shards, shard_of, sharded_documents, with_new_region
from orderlens.llm.url_filter import UrlRule, filter_urls
from orderlens.llm.warc import archive_index, read_archives, write_archives
from orderlens.session import scratch_path

URL_RULES = (
    UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies by word pairs, and whether it stays."""
    return near_duplicates(_table(spark, folder, "documents"), NearDuplicateSettings(shingle_words=2))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text; the items it holds as count and digest."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of quality and toxicity for every document, learned from the labels."""
    return classify_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1,024 tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), vocabulary_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return remove_boilerplate(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list what reading them back gives."""
    archives = scratch_path(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archives)
    return archive_index(read_archives(spark, archives))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence texts and notices in every document."""
    return license_matches(_table(spark, folder, "documents"), known_licenses(spark))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules, or else the links between hosts, allow each page."""
    return filter_urls(_table(spark, folder, "pages"), URL_RULES)


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the new text and
    of the text restored from it."""
    texts = infilled_texts(_table(spark, folder, "documents"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 16, its place there, and its shard once there is one more."""
    shards = even_shards(16)
    return sharded_documents(_table(spark, folder, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), with_new_region(shards)).alias("grown_shard"))
