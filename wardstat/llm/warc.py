"""Web archives: write pages as WARC files and read them back.

Pages with equal payloads are stored once: the one with the largest key as a
``response``, the others as ``revisit`` records that refer to it.  A response
longer than a segment is spread over continuation records.  Reading groups the
segments of a record by its id, puts them in order, verifies the total length
and decodes the chunked framing of the HTTP body.

Archives are written by Spark's text writer, so they may lie in any store that
Spark reaches, and lost tasks are simply run again.  Every file row is a record
without its last line feed, which the writer adds.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.common import limit_batches, stored

SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 16
# A file takes as many records of average size as fill so many bytes.
FILE_BYTES = 64 << 20
RECORDS_PER_FILE = 4096
ROWS_BYTES = 8 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
PAYLOADS = (
    "key long, url string, record_type string, record_id string, refers_to_id string,"
    " payload_bytes long, payload_digest string, html string"
)
# A record as read; only those of a split response keep their block.
RECORDS = f"{PAYLOADS}, segment int, total long, block binary"
RECORD_SCHEMA = pa.schema([
    ("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("refers_to_id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("html", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary()),
])


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(key: int | None, payload_digest: str, segment: int = 1) -> str:
    """The same id whenever the same page is written again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'record/{key}/{payload_digest}/{segment}')}>"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Undo chunked transfer framing; raises ValueError where the frames don't add up."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2 : end + 2 + size]
        if len(part) != size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("broken chunk")
        parts.append(part)
        at = end + 4 + size


def record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    """One record as the writer takes it, without its last line feed."""
    lines = [f"{name}: {value}" for name, value in headers if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return head + block + b"\r\n\r"


def page_records(
    key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, segment_bytes: int
) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response in segments."""
    mark = digest(payload)
    common = [
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"\s", "%20", url) if url else None),
        ("WARC-Payload-Digest", f"sha1:{mark}"),
        ("X-Page-Key", key),
    ]
    if refers_to is not None:
        yield record(
            [("WARC-Type", "revisit"), ("WARC-Record-ID", record_id(key, mark)), *common,
             ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
             ("WARC-Refers-To", record_id(refers_to, mark))], b"",
        )
        return
    block = HTTP_HEAD + chunked(payload)
    cuts = range(0, len(block), segment_bytes)
    split = len(cuts) > 1
    for segment, start in enumerate(cuts, 1):
        yield record(
            [("WARC-Type", "response" if segment == 1 else "continuation"),
             ("WARC-Record-ID", record_id(key, mark, segment)), *common,
             ("Content-Type", "application/http; msgtype=response" if segment == 1 else None),
             ("WARC-Segment-Number", segment if split else None),
             ("WARC-Segment-Origin-ID", record_id(key, mark) if segment > 1 else None),
             ("WARC-Segment-Total-Length", len(block) if split and segment == len(cuts) else None)],
            block[start : start + segment_bytes],
        )


def write_archives(pages: DataFrame, path: str, key: str = "page_id", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write every page (``key``, ``url``, ``html``) to compressed WARC files in the new folder ``path``.

    A null html is an empty payload, a null url is left out.  A page with a null
    key is always a response.  Exact repeats of a row are written as often as
    they occur.
    """
    limit_batches(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(key).cast("long").alias("key"), F.col("url"), F.coalesce(F.col("html"), F.lit("")).alias("html")
    ).withColumn("mark", F.sha1(F.col("html").cast("binary")))
    marks = rows.select("key", "mark")
    shared = marks.groupBy("mark").agg(F.max("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = marks.join(shared, "mark").where("key <> refers_to").select("key", "mark", "refers_to").distinct()

    def to_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256).to_pydict()
                found = [
                    r for k, url, text, other in zip(part["key"], part["url"], part["html"], part["refers_to"])
                    for r in page_records(k, url, text.encode("utf-8"), other, date, segment_bytes)
                ]
                yield pa.record_batch([pa.array(found, pa.binary())], ["record"])

    average = rows.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    (
        rows.join(revisits, ["key", "mark"], "left")
        .mapInArrow(to_records, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("maxRecordsPerFile", min(RECORDS_PER_FILE, int(FILE_BYTES / min(average + 1, segment_bytes)) + 1))
        .option("compression", "gzip")
        .text(path)
    )


def parse(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive, read one at a time."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {version[:20]}")
        headers = {}
        while (line := archive.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        if archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record {headers.get('warc-record-id')} doesn't end where it says")
        yield headers, block


def payload_of(block: bytes, recorded: str) -> bytes:
    """The decoded payload of a whole response, checked against its recorded digest."""
    payload = unchunked(block[block.index(b"\r\n\r\n") + 4 :])
    if digest(payload) != recorded:
        raise ValueError(f"a payload doesn't match its digest {recorded}")
    return payload


def record_row(headers: dict[str, str], block: bytes, with_html: bool) -> dict:
    """What one record tells of its page; a response in one piece is decoded at once."""
    number = lambda name: int(headers[name]) if name in headers else None
    row = {
        "key": number("x-page-key"), "url": headers.get("warc-target-uri"), "record_type": headers["warc-type"],
        "record_id": headers.get("warc-segment-origin-id", headers["warc-record-id"]),
        "refers_to_id": headers.get("warc-refers-to"),
        "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
        "segment": number("warc-segment-number"), "total": number("warc-segment-total-length"),
    }
    if row["segment"]:
        row["block"] = block
    elif row["record_type"] == "response":
        payload = payload_of(block, row["payload_digest"])
        row |= {"payload_bytes": len(payload), "html": payload.decode("utf-8") if with_html else None}
    return row


def read_records(spark: SparkSession, path: str, with_html: bool = True) -> DataFrame:
    """Every record of the archives below ``path``, one row for each segment."""

    def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for headers, block in parse(gzip.GzipFile(fileobj=io.BytesIO(archive.as_py()))):
                    rows.append(record_row(headers, block, with_html))
                    size += len(block)
                    if len(rows) == 256 or size > ROWS_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0)
    return files.select("content").mapInArrow(to_rows, RECORDS)


def reassembled(segments: pd.DataFrame) -> pd.DataFrame:
    """One response from all its segments, in order; raises ValueError if one is missing.

    A page that was written several times gives as many rows.
    """
    ordered = segments.drop_duplicates("segment").sort_values("segment")
    block = b"".join(ordered["block"])
    if list(ordered["segment"]) != list(range(1, len(ordered) + 1)) or ordered["total"].iloc[-1] != len(block):
        raise ValueError(f"segments of {ordered['record_id'].iloc[0]} are missing")
    payload = payload_of(block, ordered["payload_digest"].iloc[0])
    row = ordered.iloc[0].to_dict() | {"payload_bytes": len(payload), "html": payload.decode("utf-8")}
    return pd.DataFrame([row] * int((segments["segment"] == 1).sum()))[[f.name for f in RECORD_SCHEMA][:8]]


def assembled(records: DataFrame) -> DataFrame:
    """One row per page: split responses are put together, other records stand for themselves."""
    names = [f.name for f in RECORD_SCHEMA][:8]
    split = records.where("segment is not null").groupBy("record_id").applyInPandas(reassembled, PAYLOADS)
    return records.where("segment is null").select(names).unionByName(split)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every page of the archives below ``path``.

    Columns: ``key``, ``url``, ``record_type``, ``record_id``, ``refers_to_id``,
    ``payload_bytes``, ``payload_digest`` and ``html``.  Revisits hold no
    payload of their own: their length and html are null and their digest is the
    recorded one.  Broken framing, digests or missing segments raise an error.
    """
    return assembled(read_records(spark, path))


def archived_pages(pages: DataFrame, path: str, key: str = "page_id") -> DataFrame:
    """Write ``pages`` to archives in ``path`` and return what reading them back tells of each page.

    Columns: ``key``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to`` (the key of the response that a revisit
    refers to).  Lengths and digests are those of the full payload; revisits
    take the length from the response that they name.
    """
    write_archives(pages, path, key)
    read = assembled(stored(read_records(pages.sparkSession, path, with_html=False), "records"))
    target = read.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("key").alias("refers_to"), F.col("payload_bytes").alias("_bytes")
    ).dropDuplicates(["refers_to_id"])
    # Only revisits are joined: responses refer to nothing and would all meet in one task.
    revisits = read.where("refers_to_id is not null").join(target, "refers_to_id", "left")
    responses = read.where("refers_to_id is null").withColumns({"refers_to": F.lit(None).cast("long"), "_bytes": F.lit(None).cast("long")})
    return revisits.unionByName(responses).select(
        F.col("key").alias(key), "url", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to",
    )
