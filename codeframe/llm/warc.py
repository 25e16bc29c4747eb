"""Web archives: writing pages as segmented WARC records, and putting the segments together again.

Blocks longer than a segment are written as a first record and continuation records.
Reading groups continuations by the identifier of their first record, orders them by segment
number, checks that no number is missing and that the lengths add up to the declared total, and undoes
the chunked transfer framing of the HTTP message inside.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.llm.tables import materialize, read_table
from codeframe.session import run_dir

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 4_096
RECORDS_PER_FILE = 20_000
END_OF_RECORD = "\r\n\r\n"
RECORD = "urn:page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join([b"%x\r\n%b\r\n" % (len(p), p) for p in parts]) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken or ends early."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size < 0:
            return None
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        if body[at:at + 2] != b"\r\n":
            return None
        parts.append(body[end + 2:at])
        at += 2


def http_payload(message: bytes) -> bytes | None:
    """The payload of an HTTP response message."""
    head, found, body = message.partition(b"\r\n\r\n")
    if not found:
        return None
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, headers: list[tuple[str, str | int | None]], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *[f"{k}: {v}" for k, v in headers if v is not None],
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def page_records(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str,
                 segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The WARC records of one page, without the blank lines that end a record."""
    name = f"<{RECORD}{page_id}>"
    head = [("WARC-Date", date), ("WARC-Target-URI", quote(url or f"{RECORD}{page_id}", safe=":/?#[]@!$&'()*+,;=%~"))]
    digest = ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}")
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record("revisit", [("WARC-Record-ID", name), *head, digest, ("WARC-Profile", profile),
                                    ("WARC-Refers-To", f"<{RECORD}{refers_to}>")], HTTP_HEAD)]
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record("response", [("WARC-Record-ID", name), *head, digest], block)]
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    records = [_record("response", [("WARC-Record-ID", name), *head, digest, ("WARC-Segment-Number", 1)], parts[0])]
    for n, part in enumerate(parts[1:], 2):
        total = len(block) if n == len(parts) else None
        records.append(_record("continuation", [
            ("WARC-Record-ID", f"<{RECORD}{page_id}:{n}>"), *head, ("WARC-Segment-Origin-ID", name),
            ("WARC-Segment-Number", n), ("WARC-Segment-Total-Length", total)], part))
    return records


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``refers_to`` of pages whose payload an earlier page_id has already."""
    seen = materialize(pages.select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest")), "digests")
    first = seen.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    first = materialize(first.select("digest", "refers_to"), "first_pages")
    return seen.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed WARC files into the folder ``path``.

    A null html is an empty payload, a null url becomes the record's own name.
    """

    def records(batches):
        for batch in batches:
            ids, urls, refers = (batch.column(i).to_pylist() for i in (0, 1, 3))
            for lo in range(0, len(ids), 500):
                html = batch.column(2).slice(lo, 500).cast(pa.binary()).to_pylist()
                rows = [r for i, h in enumerate(html, lo)
                        for r in page_records(ids[i], urls[i], h or b"", refers[i], date)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])

    known = materialize(revisits(pages), "revisits")
    rows = pages.select("page_id", "url", "html").join(known, "page_id", "left")
    out = rows.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    (out.write.option("lineSep", END_OF_RECORD).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


PARSED = ("record_id string, kind string, target_uri string, refers_to string, origin_id string, segment int, "
          "total_length long, block binary, payload binary")


def parse_records(stream) -> list[tuple]:
    """Yield the records of an uncompressed WARC stream as rows of ``PARSED``."""
    while True:
        line = stream.readline()
        while line == b"\r\n":
            line = stream.readline()
        if not line:
            return
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode().partition(":")
            head[key.strip().lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        kind, number = head["warc-type"], head.get("warc-segment-number")
        name = head["warc-record-id"].strip("<>")
        origin = head.get("warc-segment-origin-id", name).strip("<>") if number else None
        whole = kind == "response" and not number
        total = head.get("warc-segment-total-length")
        yield (name, kind, head.get("warc-target-uri"), head.get("warc-refers-to", "").strip("<>") or None, origin,
               int(number) if number else None, int(total) if total else None,
               block if number else None, http_payload(block) if whole else None)


def _binary_rows(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Response and revisit records of the WARC files in ``path``, segments put together.

    Columns ``record_id``, ``kind``, ``target_uri``, ``refers_to`` and ``payload``.  The payload is null for
    revisits, and where a segment is missing, the total length is wrong or the framing is broken.
    Segments that were stored twice count once.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    text, number, binary = pa.string(), pa.int64(), pa.binary()
    names = [c.split()[0] for c in PARSED.split(", ")]
    types = [text, text, text, text, text, pa.int32(), number, binary, binary]

    def parsed(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_py())) as stream:
                    for row in parse_records(stream):
                        rows.append(row)
                        size += len(row[7] or row[8] or b"")
                        if size > 8 << 20 or len(rows) >= 5_000:
                            yield _binary_rows(rows, names, types)
                            rows, size = [], 0
                yield _binary_rows(rows, names, types)

    def joined(batches):
        for batch in batches:
            for row in batch.to_pylist():
                blocks = [p["block"] for p in row["parts"]]
                right = [p["segment"] for p in row["parts"]] == list(range(1, len(blocks) + 1))
                right = right and sum(map(len, blocks)) == row["total_length"]
                yield _binary_rows([(row["record_id"], "response", row["target_uri"], None,
                                     http_payload(b"".join(blocks)) if right else None)],
                                   ["record_id", "kind", "target_uri", "refers_to", "payload"],
                                   [text, text, text, text, binary])

    records = materialize(files.mapInArrow(parsed, PARSED), "records")
    columns = ["record_id", "kind", "target_uri", "refers_to", "payload"]
    whole = records.where("segment is null").select(*columns)
    segments = records.where("segment is not null").groupBy("origin_id").agg(
        F.min("target_uri").alias("target_uri"), F.max("total_length").alias("total_length"),
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"))
    segments = segments.select(F.col("origin_id").alias("record_id"), "target_uri", "total_length", "parts")
    return whole.union(segments.mapInArrow(
        joined, "record_id string, kind string, target_uri string, refers_to string, payload binary"))


def base32_of_hex(digest: Column) -> Column:
    """Upper-case base32 of a hexadecimal digest whose length is a multiple of five digits."""
    parts = [F.lpad(F.conv(F.substring(digest, i + 1, 5), 16, 32), 4, "0") for i in range(0, 40, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Archive every page, read the archives back, and report size and digest of each payload."""
    path = path or run_dir(spark, "archives")
    write_archives(read_table(spark, base, "pages"), path)
    records = read_archives(spark, path)
    facts = materialize(records.select(
        F.substring("record_id", len(RECORD) + 1, 20).cast("long").alias("page_id"),
        F.col("kind").alias("record_type"),
        F.substring("refers_to", len(RECORD) + 1, 20).cast("long").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_of_hex(F.sha1("payload")).alias("payload_digest")).dropDuplicates(["page_id"]), "page_facts")
    responses = facts.where("record_type = 'response'")
    first = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    again = facts.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(first, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(*columns).union(again.select(*columns))
