"""Web pages to WARC archives and back.

Archives are written by Spark's own text writer, whose line separator is set to the two
line ends that close a record, so they go to any storage Spark can write, and a failed
task leaves no half-written file.  Long records are cut into segments, which may end up
anywhere; the reader groups them by the record they continue.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.warc_records import (
    SAME_PAYLOAD, http_payload, http_response, payload_digest, read_records, segments)
from orderlens.session import bounded_broadcast, scratch_path, stage

FIELDS = "record_id string, type string, target_uri string, refers_to string, payload_digest string"


@dataclass(frozen=True)
class ArchiveSettings:
    """``revisit_from``: payloads of at least so many bytes are stored once.  ``date`` is the
    capture date of all records."""

    date: str = "2024-01-01T00:00:00Z"
    revisit_from: int = 0
    segment_bytes: int = 64 * 1024
    chunk_bytes: int = 16 * 1024
    records_per_file: int = 2_000


# Records that a reading task holds at a time; those of ``write_archives`` have a segment's size at most.
RECORDS_AT_A_TIME = 100


def record_id(page_id: int, digest: str) -> str:
    return f"<urn:page:{page_id}:{digest}>"


def _to_records(settings: ArchiveSettings):
    def to_records(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page_id, url, html, first in zip(batch["page_id"], batch["url"], batch["html"], batch["first"], strict=True):
                payload = (html or "").encode("utf-8", "surrogatepass")
                digest = payload_digest(payload)
                own = record_id(page_id, digest)
                revisit = not pd.isna(first) and int(first) != page_id
                fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", own),
                          ("WARC-Date", settings.date), ("Content-Type", "application/http; msgtype=response"),
                          ("WARC-Payload-Digest", f"sha1:{digest}")]
                if url:
                    fields.append(("WARC-Target-URI", url))
                if revisit:
                    fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", record_id(int(first), digest))]
                block = http_response(None if revisit else payload, settings.chunk_bytes)
                out += segments(fields, own, block, settings.segment_bytes)
            yield pd.DataFrame({"record": out})
    return to_records


def write_archives(pages: DataFrame, path: str, settings: ArchiveSettings = ArchiveSettings()) -> None:
    """Write a record per page to gzipped archives in the new folder ``path``.

    Of pages with equal payloads the smallest ``page_id`` is stored in full and the others
    refer to it.  Needs ``page_id``, ``url`` and ``html``; null html is an empty payload.
    Repeated rows give equal records.  An empty table gives an archive without records.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(html).alias("_digest")).where(F.octet_length(html) >= settings.revisit_from)
    repeated = digests.groupBy("_digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = bounded_broadcast(stage(repeated.drop("n"), scratch_path(pages.sparkSession, "payloads")))
    first = pages.select("page_id", "url", "html", F.sha1(html).alias("_digest")).join(repeated, "_digest", "left")
    records = first.select("page_id", "url", "html", "first").mapInPandas(_to_records(settings), "record binary")
    records.select(F.col("record").cast("string")).write.option(
        "maxRecordsPerFile", settings.records_per_file).text(path, compression="gzip", lineSep="\r\n\r\n")


def _fields(fields: dict[str, str]) -> tuple:
    return (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
            fields.get("warc-refers-to"), (fields.get("warc-payload-digest") or "").removeprefix("sha1:") or None)


def _frames(rows: Iterable[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    for part in batched(rows, RECORDS_AT_A_TIME):
        yield pd.DataFrame(part, columns=names)


def _records(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[dict[str, str], bytes]]:
    for batch in batches:
        for archive in batch["content"]:
            yield from read_records(archive)


def _whole(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _frames(((*_fields(fields), None if fields["warc-type"] == "revisit" else http_payload(block))
                    for fields, block in _records(batches) if "warc-segment-number" not in fields),
                   ["record_id", "type", "target_uri", "refers_to", "payload_digest", "payload"])


def _parts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _frames(((*_fields(fields), fields.get("warc-segment-origin-id", fields["warc-record-id"]),
                     int(fields["warc-segment-number"]), int(fields.get("warc-segment-total-length", 0)), block)
                    for fields, block in _records(batches) if "warc-segment-number" in fields),
                   ["record_id", "type", "target_uri", "refers_to", "payload_digest", "origin", "number", "total", "block"])


def _joined(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        payloads = []
        for origin, numbers, total, blocks in zip(
                batch["record_id"], batch["numbers"], batch["total"], batch["blocks"], strict=True):
            block = b"".join(blocks)
            if list(numbers) != list(range(1, len(numbers) + 1)) or len(block) != total:
                raise ValueError(f"record {origin} lacks a segment: {len(block)} of {total} bytes")
            payloads.append(http_payload(block))
        yield batch.drop(columns=["numbers", "total", "blocks"]).assign(payload=payloads)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of all archives in ``path``: ``record_id``, ``type``,
    ``target_uri``, ``refers_to``, ``payload_digest`` and ``payload`` (null for revisits).

    Segments are put together in the order of their numbers wherever they lie; a missing
    one, or a wrong total length, is an error.  A record stored several times is returned as often.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    whole = files.mapInPandas(_whole, f"{FIELDS}, payload binary")
    parts = files.mapInPandas(_parts, f"{FIELDS}, origin string, number int, total long, block binary")
    head = lambda c: F.max(F.when(F.col("number") == 1, F.col(c))).alias(c)
    ordered = F.array_sort(F.collect_list(F.struct("number", "block")))
    named = ("type", "target_uri", "refers_to", "payload_digest")
    once = parts.groupBy("origin", "number").agg(
        *[F.first(c).alias(c) for c in (*named, "total", "block")], F.count(F.lit(1)).alias("copies"))
    joined = once.groupBy("origin").agg(
        *map(head, named), F.max("total").alias("total"), F.min("copies").alias("copies"), ordered.alias("parts"),
    ).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(F.col("origin").alias("record_id"), "type", "target_uri", "refers_to", "payload_digest", "total",
             F.col("parts.number").alias("numbers"), F.col("parts.block").alias("blocks"))
    return whole.union(joined.mapInPandas(_joined, f"{FIELDS}, payload binary")).where("type in ('response', 'revisit')")


def archive_index(records: DataFrame) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of
    records that ``write_archives`` wrote.  Digests are taken from the payloads read; those of
    revisits, with their lengths, from the record they refer to."""
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+):", 1).cast("long")
    lengths = records.select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("_sha1"), F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))
    lengths = stage(lengths, scratch_path(records.sparkSession, "archive-index"))
    stored = lengths.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes"), F.col("_sha1").alias("_stored"))
    # 40 bits make ten hexadecimal or eight base-32 digits.
    groups = [F.lpad(F.conv(F.substring("_sha1", i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    base32 = F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    # Responses refer to nothing; joined, they would all meet in the partition of the null key.
    revisits = lengths.where("refers_to is not null").join(stored.dropDuplicates(["refers_to"]), "refers_to", "left")
    responses = lengths.where("refers_to is null").withColumns(
        {"_bytes": F.lit(None).cast("long"), "_stored": F.lit(None).cast("string")})
    return revisits.unionByName(responses).select(
        "page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
        F.coalesce("_sha1", "_stored").alias("_sha1"), "record_type", "refers_to",
    ).select("page_id", "payload_bytes", base32.alias("payload_digest"), "record_type", "refers_to")
