"""Write page captures as WARC 1.1 archives, and read them back as captures.

A capture is three records: the request, the response (or, for a payload seen
before, a revisit that names it) and metadata.  Request and metadata name the
response as concurrent-to.  Archives are files of plain records, written and
read by Spark's text source, so both sides stream and split at record
boundaries.  Every record of one writing job starts with the same random
boundary header, which makes the start of a record recognisable
even if a payload contains records itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_path
from strata.sources.tables import read_table

VERSION = "WARC/1.1"
#: Payloads below this many bytes are stored again instead of referred to.
LEAST_REVISIT = 1_000
END = "\r\n"


def start_line(boundary: str) -> str:
    """The first two lines of every record of a writing job."""
    return f"{VERSION}{END}X-Record-Boundary: {boundary}{END}"


def _record_id(kind: str, page: Column) -> Column:
    """A name-based record id, the same in every run."""
    h = F.sha1(F.concat_ws(":", F.lit(kind), page.cast("string")).cast("binary"))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _one_line(value: Column) -> Column:
    return F.regexp_replace(F.coalesce(value, F.lit("")), "[\\x00-\\x20]+", "%20")


def _record(boundary: str, fields: dict[str, Column | str], block: Column) -> Column:
    """A whole record but for its last line feed, which the text writer adds.
    A null field is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v) for name, v in fields.items()]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.lit(start_line(boundary)), F.concat_ws(END, *lines, size), F.lit(END * 2), block, F.lit(END + "\r"))


def with_first_payload(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """Add ``payload`` (null: empty), its ``digest`` and ``refers_to``: the
    largest ``page_id`` with an equal payload of at least ``least`` bytes, or
    null for that page itself and for short payloads."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("_n"))
    first = (rows.filter(F.col("_n") >= least).groupBy("digest", "_n")
                 .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_k"))
                 .filter("_k > 1").drop("_k"))
    return rows.join(first, ["digest", "_n"], "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("refers_to") != F.col("page_id"), F.col("refers_to")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, boundary: str, least: int = LEAST_REVISIT) -> None:
    """Write three records for every row of ``(page_id, url, html)`` below
    ``path``, compressed.  A null URL is written as empty."""
    rows = with_first_payload(pages, least)
    page, url = F.col("page_id"), _one_line(F.col("url"))
    response = _record_id("response", page)
    revisit = F.col("refers_to").isNotNull()
    http = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END * 2}")
    target = {"WARC-Target-URI": url, "X-Page-Id": page.cast("string")}
    main = _record(boundary, {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": response, **target,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Refers-To": F.when(revisit, _record_id("response", F.col("refers_to"))),
        "Content-Type": "application/http; msgtype=response",
    }, F.when(revisit, http).otherwise(F.concat(http, F.col("payload"))))
    host = F.regexp_extract(url, "^[A-Za-z]+://([^/]*)", 1)
    request = _record(boundary, {
        "WARC-Type": "request", "WARC-Record-ID": _record_id("request", page), **target, "WARC-Concurrent-To": response,
        "Content-Type": "application/http; msgtype=request",
    }, F.concat(F.lit("GET "), url, F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(END * 2)))
    metadata = _record(boundary, {
        "WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", page), **target, "WARC-Concurrent-To": response,
        "Content-Type": "application/warc-fields",
    }, F.concat(F.lit("payload-bytes: "), F.octet_length("payload").cast("string"), F.lit(END)))
    (rows.select(F.explode(F.array(request, main, metadata)).alias("value"))
         .write.option("compression", "gzip").text(path))


def read_records(spark: SparkSession, path: str, boundary: str) -> DataFrame:
    """``(headers, content)`` of every record: a map by header name, and the bytes
    that Content-Length covers."""
    lines = spark.read.option("lineSep", start_line(boundary)).text(path).filter("value != ''")
    head = F.substring_index("value", END * 2, 1)
    pairs = F.transform(F.split(head, END), lambda x: F.struct(
        F.substring_index(x, ": ", 1).alias("k"), F.regexp_replace(x, "^[^:]*: ", "").alias("v")))
    rows = lines.select(F.map_from_entries(pairs).alias("headers"), F.octet_length(head).alias("_at"), "value")
    content = F.substring(F.col("value").cast("binary"), F.col("_at") + 5, F.col("headers")["Content-Length"].cast("int"))
    return rows.select("headers", content.alias("content"))


def read_captures(spark: SparkSession, path: str, boundary: str) -> DataFrame:
    """One row per capture: ``id``, ``request``, ``response`` and ``metadata``,
    each a struct of headers and content.

    Requests and metadata join the response that they name as concurrent-to;
    a capture without one of them has null there.
    """
    records = read_records(spark, path, boundary)
    kind = F.col("headers")["WARC-Type"]
    body = F.struct("headers", "content")

    def beside(name: str) -> DataFrame:
        return (records.filter(kind == name)
                       .select(F.col("headers")["WARC-Concurrent-To"].alias("id"), body.alias(name)))

    main = records.filter(kind.isin("response", "revisit")).select(
        F.col("headers")["WARC-Record-ID"].alias("id"), body.alias("response"))
    return main.join(beside("request"), "id", "left").join(beside("metadata"), "id", "left").select(
        "id", "request", "response", "metadata")


def payload(response: str = "response") -> Column:
    """The bytes after the HTTP header of a response's content."""
    content = F.col(f"{response}.content")
    head = F.octet_length(F.substring_index(content.cast("string"), END * 2, 1))
    return F.substring(content, head + 5, F.octet_length(content))


def page_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives in the shared folder, read the captures back
    and list each page's payload, revisits by the response that they refer to."""
    boundary, path = uuid.uuid4().hex, scratch_path(spark, "warc")
    write_archives(read_table(spark, root, "pages"), path, boundary)
    header = F.col("response.headers")
    seen = read_captures(spark, path, boundary).filter("request is not null and metadata is not null").select(
        "id", header["X-Page-Id"].cast("long").alias("page_id"), header["WARC-Type"].alias("record_type"),
        F.coalesce(header["WARC-Refers-To"], "id").alias("original"), F.octet_length(payload()).cast("long").alias("payload_bytes"),
        F.sha1(payload()).alias("payload_digest"))
    full = seen.filter("record_type = 'response'").select(
        F.col("id").alias("original"), F.col("page_id").alias("_page"), F.col("payload_bytes").alias("_n"),
        F.col("payload_digest").alias("_d"))
    return seen.select("page_id", "record_type", "original").join(full, "original", "left").select(
        "page_id", F.col("_n").alias("payload_bytes"), F.col("_d").alias("payload_digest"), "record_type",
        F.when(F.col("record_type") == "revisit", F.col("_page")).alias("refers_to"))
