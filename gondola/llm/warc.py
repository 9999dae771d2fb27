"""Web archives (WARC) in which equal payloads are stored once.

``resolve_revisits`` shuffles only the pages' headers, by payload digest, and
names the page each repeated payload was first captured as.
``write_archives`` then writes a ``response`` record with the payload for first
captures and a short ``revisit`` record for the others, with fresh headers.
``read_archives`` parses such files again and joins revisit records to their
responses, so every page gets its whole payload's length and digest back.

Records go through Spark's text writer, whose line separator is the blank line
that ends a WARC record.  The files are therefore valid archives on any storage
Spark can write, and a lost executor's files are written again.  Every file is
one gzip stream.

A null payload counts as an empty one.  Line breaks and other control
characters in a URL are left out of the header; pages without a URL get no
target header.  Pages must have a ``page_id``; rows without one are not
archived.  Repeated rows give repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.llm.tables import staged

RECORD_ID = "urn:page:"
RECORD_END = "\r\n\r\n"
READ_BYTES = 1 << 20


def base32_sha1(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1, from 40 bits of the hex digest at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Headers of all pages: page_id, payload_bytes, payload_digest, refers_to (null for responses)."""
    payload = F.coalesce("html", F.lit(""))
    headers = pages.where(F.col("page_id").isNotNull()).select(
        "page_id", F.octet_length(payload).cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest")
    )
    first = (
        headers.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"))
    )
    # Read back as a plain table, so that Spark can split the headers of a very common payload.
    first = staged(first, "first-captures")
    refers_to = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    return headers.join(first, "payload_digest", "left").select(
        "page_id", "payload_bytes", "payload_digest", refers_to.alias("refers_to")
    )


def _record() -> Column:
    """One WARC record without the blank line that ends it."""
    revisit = F.col("refers_to").isNotNull()
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "")
    optional = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD_ID}"), F.col("page_id").cast("string"), F.lit(">\r\n"),
        F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\n"),
        optional("WARC-Target-URI", url),
        optional("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n").otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.when(revisit, "0").otherwise(F.col("payload_bytes").cast("string")),
        F.lit(RECORD_END),
        F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))),
    )


def write_archives(pages: DataFrame, headers: DataFrame, folder: str) -> None:
    """Write the pages as WARC files into the new folder ``folder``, one for each partition of the joined pages."""
    fresh = headers.select("page_id", "payload_bytes", "payload_digest", "refers_to").distinct()
    (
        pages.select("page_id", "url", "html")
        .join(fresh, "page_id")
        .select(_record().alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .text(folder)
    )


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and payload of each record in a gzip archive, read piece by piece."""
    unzip, view, at, held = zlib.decompressobj(31), memoryview(content), 0, bytearray()

    def fill(size: int) -> bool:
        nonlocal at
        while len(held) < size and at < len(view):
            held.extend(unzip.decompress(view[at : at + READ_BYTES]))
            at += READ_BYTES
        return len(held) >= size

    while fill(1):
        while (end := held.find(RECORD_END.encode())) < 0:
            if not fill(len(held) + 1):
                raise ValueError("an archive ends within a record's headers")
        lines = held[:end].decode().split("\r\n")
        headers = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines[1:])}
        start, size = end + 4, int(headers["content-length"])
        if not lines[0].startswith("WARC/") or not fill(start + size + 4):
            raise ValueError("an archive holds a broken record")
        yield headers, bytes(held[start : start + size])
        del held[: start + size + 4]


RECORD_SCHEMA = "page_id long, record_type string, url string, payload_bytes long, payload_digest string, refers_to long"


def _page_of(record_id: str | None) -> int | None:
    return int(record_id.strip("<>").removeprefix(RECORD_ID)) if record_id else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["page_id", "record_type", "url", "payload_bytes", "payload_digest", "refers_to"]
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for h, payload in parse_records(content.as_buffer()):
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if h["warc-type"] == "response" and h["warc-payload-digest"] != f"sha1:{digest}":
                    raise ValueError(f"the payload of {h['warc-record-id']} is damaged")
                rows.append((_page_of(h["warc-record-id"]), h["warc-type"], h.get("warc-target-uri"), len(payload), digest, _page_of(h.get("warc-refers-to"))))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to, url.

    Lengths and digests are those of the payloads read; a revisit record takes
    them from the response it refers to.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    records = files.mapInArrow(_read, RECORD_SCHEMA)
    responses = (
        records.where(F.col("record_type") == "response")
        .groupBy(F.col("page_id").alias("refers_to"))
        .agg(F.first("payload_bytes").alias("whole_bytes"), F.first("payload_digest").alias("whole_digest"))
    )
    responses = staged(responses, "responses")
    return records.join(responses, "refers_to", "left").select(
        "page_id",
        F.coalesce("whole_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("whole_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )
