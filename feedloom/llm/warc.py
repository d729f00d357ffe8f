"""Web archives: write captures as WARC files, read them back, assemble each capture.

A capture is a transaction of three records: the request, the response (or a
revisit that points to an earlier response with the same payload) and a
metadata record. Request and metadata name the response they belong to in
``WARC-Concurrent-To``; assembly joins them on it into one nested row.

A WARC record ends with two line breaks, and so does a line of Spark's text
writer if told so, which makes each output file a gzipped WARC file in any
store that Spark can write to. Records are found again by their stated length.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.session import run_dir

END = "\r\n\r\n"
LEAST_SHARED_BYTES = 100
DATE = "2024-01-01T00:00:00Z"

RECORD = "record_id string, warc_type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, body string, body_bytes string, body_sha256 string"


def _urn(kind: str, key: Column) -> Column:
    """A record id that is the same each time the record is written."""
    h = F.md5(F.concat(F.lit(kind + ":"), key))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: str, record_id: Column, body: Column, *fields: tuple[str, Column | str | None]) -> Column:
    """One WARC record without its end; fields that are null are left out."""
    head = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {DATE}\r\nWARC-Record-ID: "), record_id]
    for name, value in fields:
        value = F.lit(value) if isinstance(value, str) else value
        head.append(F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit("")))
    return F.concat(*head, F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit(END), body)


def revisits(captures: DataFrame) -> DataFrame:
    """``key, first_key`` of every capture whose payload an earlier one has too.

    The first of equal payloads is the one with the smallest page id. Payloads
    under 100 bytes are never shared. Only payloads that occur more than once
    are joined, from a written table, so that a payload that very many pages
    share can be split over tasks.
    """
    spark, folder = captures.sparkSession, run_dir(captures.sparkSession, "warc-payloads")
    large = captures.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES).select("key", "page_id", "url", "digest")
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url", "key"))["key"]
    (large.groupBy("digest").agg(first.alias("first_key"), F.count(F.lit(1)).alias("n"))
     .where("n > 1").select("digest", "first_key").write.parquet(folder))
    return large.join(spark.read.parquet(folder), "digest").where("key != first_key").select("key", "first_key").distinct()


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   records_per_file: int = 3000) -> None:
    """Write three records for every page into gzipped WARC files in a new ``folder``.

    A null page is an empty payload; a null address is left out. Records are
    named by page id, address and payload, so rows equal in these are one capture.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": F.sha2("html", 256), "payload_bytes": F.octet_length("html").cast("long")})
    rows = rows.withColumn("key", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    marked = rows.join(revisits(rows.drop("html")), "key", "left")
    key, html = F.col("key"), F.col("html")
    response = _urn("response", key)
    # Header values hold no white space; the metadata record keeps the address as it is.
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "_")
    fields = F.to_json(F.struct("page_id", "url", "payload_bytes"))
    digest = F.concat(F.lit("sha256:"), "digest")
    is_revisit = F.col("first_key").isNotNull()
    ok = F.lit(f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{END}")
    records = F.array(
        _record("request", _urn("request", key), F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{END}")),
                ("WARC-Target-URI", uri), ("WARC-Concurrent-To", response), ("Content-Type", "application/http;msgtype=request")),
        F.when(is_revisit, _record(
            "revisit", response, ok, ("WARC-Target-URI", uri), ("WARC-Payload-Digest", digest),
            ("WARC-Refers-To", _urn("response", F.col("first_key"))),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("Content-Type", "application/http;msgtype=response"),
        )).otherwise(_record(
            "response", response, F.concat(ok, html), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", digest),
            ("Content-Type", "application/http;msgtype=response"))),
        _record("metadata", _urn("metadata", key), fields, ("WARC-Target-URI", uri), ("WARC-Concurrent-To", response),
                ("Content-Type", "application/json")),
    )
    writer = marked.select(F.explode(records).alias("value")).write.option("maxRecordsPerFile", records_per_file)
    writer.option("lineSep", END).option("compression", "gzip").text(folder)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one gzipped or plain archive file."""
    if data[:2] == b"\x1f\x8b":
        plain = []
        while data:  # one gzip member after the other
            member = zlib.decompressobj(31)
            plain.append(member.decompress(data))
            data = member.unused_data
        data = b"".join(plain)
    at = 0
    while (head := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:head].decode("utf-8", "replace").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        body = head + 4, head + 4 + int(fields["content-length"])
        yield fields | {"body": data[slice(*body)]}
        at = body[1] + 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive files in a folder, one row each.

    ``body`` is the record's block; of responses, without the HTTP header. Its
    length and digest are taken from the bytes as they were read.
    """
    names = ["warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest"]
    schema = T._parse_datatype_string(RECORD)

    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for r in parse_records(content.as_py()):
                    if r["warc-type"] in ("response", "revisit"):
                        r["body"] = r["body"].partition(b"\r\n\r\n")[2]
                    body = r["body"]
                    rows.append([*(r.get(n) for n in names), body.decode("utf-8", "replace"), str(len(body)), hashlib.sha256(body).hexdigest()])
                    size += len(r["body"])
                    if size > 4 << 20:
                        yield _rows(rows, schema)
                        rows, size = [], 0
                yield _rows(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content")
    return files.mapInArrow(read, schema)


def _rows(rows: list, schema: T.StructType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], schema.names)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, with request and metadata.

    A record that was written twice counts once. A capture whose request or
    metadata is missing has null there. Records that belong to no response are
    left out.
    """
    records = records.dropDuplicates(["record_id"])
    part = F.struct("record_id", "target_uri", "body")
    of = {kind: records.where(F.col("warc_type") == kind).select(F.col("concurrent_to").alias("capture_id"), part.alias(kind))
          for kind in ("request", "metadata")}
    captures = records.where(F.col("warc_type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), "warc_type",
        F.struct("target_uri", "payload_digest", "refers_to", "body", "body_bytes", "body_sha256").alias("response"))
    return captures.join(of["request"], "capture_id", "left").join(of["metadata"], "capture_id", "left")


def page_captures(captures: DataFrame) -> DataFrame:
    """What became of every page: payload size and digest, record type, and the page a revisit refers to.

    Size and digest are those of the payload in the archive, for a revisit of
    the one that it refers to.
    """
    meta = F.from_json("metadata.body", "page_id long, url string, payload_bytes long")
    rows = captures.select("capture_id", "warc_type", "response.refers_to", meta["page_id"].alias("page_id"),
                           F.col("response.body_bytes").cast("long").alias("payload_bytes"), F.col("response.body_sha256").alias("payload_digest"))
    responses = rows.where("warc_type = 'response'")
    referred = responses.select(F.col("capture_id").alias("refers_to"), F.col("page_id").alias("refers_to_page"), "payload_bytes", "payload_digest")
    revisits = rows.where("warc_type = 'revisit'").drop("payload_bytes", "payload_digest").join(referred, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type")]
    return responses.select(*columns, F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.select(*columns, F.col("refers_to_page").alias("refers_to")))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages into archives, read them back and return one row per page.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``. Equal rows give one row; other columns are not carried.
    """
    spark, folder = pages.sparkSession, run_dir(pages.sparkSession, "warc")
    write_archives(pages, folder)
    return page_captures(assemble_captures(read_archives(spark, folder)))
