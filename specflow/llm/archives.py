"""Web archives (WARC 1.1) in which a repeated payload is stored once.

The payload digests of all pages are gathered by digest. Of equal payloads, one page keeps
its response record; the others become revisit records that name it. Reading joins every
revisit record to the response it refers to, which restores its payload's length and digest.

Records are text (headers and an HTML payload in UTF-8), so Spark's text writer writes the
archives and its commit protocol guards them against lost and repeated tasks.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.llm.tables import attach_by_key, stored

LEAST_BYTES = 1000  # a revisit record for a shorter payload would save nothing
FILE_BYTES = 64 << 20  # aimed at per archive file; a reading task holds one file
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")  # digits of base 32, and RFC 4648's


def _digest_label(hex_digest: Column) -> Column:
    """``sha1:`` and the digest in base 32, as archives write it; five hex digits make four."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*parts), *BASE32))


def _record_id(record: Column, copy: Column) -> Column:
    """A name that follows from the row's content, so that a repeated task writes the same one."""
    h = F.md5(F.concat_ws(" ", F.lit("page"), record, copy.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def _payload(pages: DataFrame) -> DataFrame:
    """``(page_id, uri, payload, digest, record)``; only equal rows have the same ``record``."""
    url = F.regexp_replace(F.when(F.length(F.trim("url")) > 0, F.col("url")), r"[\x00-\x20\x7f]", "%20")
    uri = F.coalesce(url, F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")), F.lit("urn:page:none"))
    rows = pages.select("page_id", uri.alias("uri"), F.coalesce("html", F.lit("")).alias("payload")).withColumn("digest", F.sha1("payload"))
    return rows.withColumn("record", F.md5(F.concat_ws(" ", F.coalesce(F.col("page_id").cast("string"), F.lit("none")), "digest", "uri")))


def revisits(pages: DataFrame) -> DataFrame:
    """``(record, refers_to, copies)`` for rows that are repeated or whose payload another row keeps.

    ``refers_to`` is the record that keeps the payload, one with the largest page_id, and
    ``copies`` the number of equal rows. Only digests are shuffled. Payloads under
    ``LEAST_BYTES`` and those of rows without page_id are never kept by another row.
    """
    long = (F.octet_length("payload") >= LEAST_BYTES) & F.col("page_id").isNotNull()
    headers = _payload(pages).select("record", "page_id", F.when(long, F.col("digest")).alias("digest"))
    headers = stored(headers.groupBy("record", "page_id", "digest").agg(F.count("*").alias("copies")), "payload-digests")
    first = (headers.where("digest IS NOT NULL").groupBy("digest").agg(F.max(F.struct("page_id", "record")).alias("kept"), F.sum("copies").alias("n"))
             .where("n > 1").select("digest", F.col("kept.record").alias("refers_to")))
    return headers.join(first, "digest", "left").where("record <> refers_to OR copies > 1").select("record", "refers_to", "copies")


def write_archives(pages: DataFrame, path: str, date: str = "2020-01-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html)`` as WARC files under ``path``, one record per row.

    A null html is an empty payload. Control characters and spaces in a URL are written as
    %20; a page without URL gets a URN from its id. Other columns are ignored.
    """
    others = stored(revisits(pages), "revisits")
    rows = attach_by_key(_payload(pages), others, "record", F.lit(100)).withColumn("copy", F.lit(0).cast("long"))
    rows = rows.withColumn("size", F.octet_length("payload"))
    first = F.col("refers_to").isNull() | (F.col("record") == F.col("refers_to")) & (F.col("copy") == 0)
    if not others.where("copies > 1").isEmpty():  # equal rows are taken once and numbered
        repeated = rows.where("copies > 1").dropDuplicates(["record"]).withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
        repeated = repeated.withColumn("payload", F.when(first, F.col("payload"))).repartition("record", "copy")
        rows = rows.where("copies IS NULL OR copies = 1").unionByName(repeated)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END))
    fields = [
        ("WARC-Type", F.when(first, "response").otherwise("revisit")),
        ("WARC-Record-ID", _record_id(F.col("record"), F.col("copy"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.col("uri")),
        ("WARC-Payload-Digest", _digest_label(F.col("digest"))),
        ("WARC-Refers-To", F.when(~first, _record_id(F.col("refers_to"), F.lit(0)))),
        ("WARC-Profile", F.when(~first, PROFILE)),
        ("Page-Id", F.col("page_id").cast("string")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.when(first, F.col("size")).otherwise(0)).cast("string")),
    ]
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.when(v.isNotNull(), F.concat(F.lit(k + ": "), v)) for k, v in fields])
    record = F.concat(lines, F.lit(END), http, F.when(first, F.col("payload")).otherwise(""))
    mean = pages.agg(F.avg(F.coalesce(F.octet_length("html"), F.lit(0)))).first()[0] or 0
    (rows.select(record.alias("value")).write.option("lineSep", END)
     .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (mean + 700)))).text(path))


def _records(data: memoryview) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields (names in lower case) and block of every record of an archive."""
    at, end = 0, END.encode()
    raw = data.obj
    while at < len(data):
        stop = raw.index(end, at)
        lines = raw[at:stop].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines[1:])}
        start = stop + len(end)
        at = start + int(fields["content-length"])
        yield fields, data[start:at]
        at += len(end)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives under ``path``: record_id, page_id, record_type, refers_to_record,
    payload_digest (hex) and payload (null in revisit records). A payload that does not have
    its record's digest is an error."""
    names = ["record_id", "page_id", "record_type", "refers_to_record", "payload_digest", "payload"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        for b in batches:
            for data in b.column(0):
                rows, size = [], 0
                for fields, block in _records(memoryview(data.as_py())):
                    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    payload = None
                    if fields["warc-type"] == "response":
                        payload = bytes(block)
                        payload = payload[payload.index(END.encode()) + len(END):]
                        if hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"payload of {fields['warc-record-id']} is damaged")
                    page = fields.get("page-id")
                    rows.append((fields["warc-record-id"], page and int(page), fields["warc-type"], fields.get("warc-refers-to"), digest, payload))
                    size += len(payload or b"")
                    if size > 8 << 20:
                        yield out(rows)
                        rows, size = [], 0
                if rows:
                    yield out(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "record_id string, page_id long, record_type string, refers_to_record string, payload_digest string, payload binary")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of every record; a
    revisit takes the length and the page from the response it refers to. No payload is shuffled."""
    heads = stored(records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload"), "record-headers")
    original = heads.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"))
    return heads.join(original, "refers_to_record", "left").select(
        "page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
