"""WARC records and the HTTP messages in them, as bytes."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator

VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def record(fields: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """A record without the two line ends that close it.  Control characters in field
    values become %XX, as they would end the field."""
    lines = [VERSION]
    for name, value in [*fields, ("Content-Length", str(len(block)))]:
        safe = re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value)
        lines.append(f"{name}: {safe}".encode())
    return b"\r\n".join(lines) + b"\r\n\r\n" + block


def http_response(payload: bytes | None, chunk: int) -> bytes:
    """An HTTP response with its payload in chunks of up to ``chunk`` bytes; only its
    head if the payload is None."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return head
    parts = [payload[i:i + chunk] for i in range(0, len(payload), chunk)]
    return head + b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def segments(fields: list[tuple[str, str]], record_id: str, block: bytes, size: int) -> Iterator[bytes]:
    """The record as one, or as a first segment and continuations of up to ``size`` bytes."""
    if len(block) <= size:
        yield record(fields, block)
        return
    yield record([*fields, ("WARC-Segment-Number", "1")], block[:size])
    date = next(value for name, value in fields if name == "WARC-Date")
    for number, start in enumerate(range(size, len(block), size), 2):
        last = [("WARC-Segment-Total-Length", str(len(block)))] if start + size >= len(block) else []
        yield record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"{record_id[:-1]}/{number}>"),
                      ("WARC-Date", date), ("WARC-Segment-Origin-ID", record_id),
                      ("WARC-Segment-Number", str(number)), *last], block[start:start + size])


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Lower-cased fields and block of each record of a plain or gzipped archive, in turn."""
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record was expected, not {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} ends early")
        yield fields, block


def unchunk(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        if len(out[-1]) < size:
            raise ValueError("a chunk ends early")
        at = end + 4 + size


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP message, without transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunk(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head) else body
