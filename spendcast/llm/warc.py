"""Write web pages to WARC 1.1 archives and read such archives back.

Spark's text files with the record end as line separator are WARC files, so both directions
run on Spark's own readers and writers, on any file system, and archives split across tasks.
Pages travel in chunked transfer framing. Long ones are cut into segments: a first record and
continuations that name it, which the reader groups, orders and checks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.llm.common import stored

RECORD_END = "\r\n\r\n"
VERSION = "WARC/1.1\r\n"
CHUNK_CHARS = 4096
CHUNKS_PER_SEGMENT = 8


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: each five hexadecimal digits make four of base 32."""
    digits = F.upper(F.sha1(payload))
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) under ``path``.

    Of the pages with equal payloads of at least ``revisit_from`` bytes, one with the smallest
    id is written as response and the others as revisits that refer to it. Null html is an
    empty payload, a null url is left out, and an empty table makes an empty archive. Rows that repeat an id and its payload, or have no
    id, get records of their own too. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.lit(0).cast("long").alias("row"))

    def digests(rows: DataFrame) -> DataFrame:
        return stored(rows.select("page_id", "row", base32_sha1(F.col("html")).alias("digest"),
                                  F.octet_length("html").alias("size")), "warc-digests")

    index = digests(pages)
    if index.groupBy("page_id", "digest").count().where("count > 1").limit(1).count():
        # stored, so that a row has the same number whenever it is read
        pages = stored(pages.withColumn("row", F.monotonically_increasing_id()), "warc-rows")
        index = digests(pages)
    name = F.concat_ws(":", F.coalesce(F.col("page_id").cast("string"), F.lit("")), "row")
    order = F.struct(F.col("page_id").isNull(), "page_id", "row")
    shared = index.where(F.col("size") >= revisit_from).groupBy("digest").agg(
        F.min_by(name, order).alias("first_name"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    later = stored(index.withColumn("_name", name).join(shared, "digest").where("_name != first_name").select(
        "_name", F.col("digest").alias("_digest"), "first_name"), "warc-revisits")
    pages = pages.withColumns({"digest": base32_sha1(F.col("html")), "name": name})
    roles = pages.join(later, (pages["name"] == later["_name"]) & (pages["digest"] == later["_digest"]), "left")
    _records(roles).write.option("lineSep", RECORD_END).text(path)


def _records(pages: DataFrame) -> DataFrame:
    revisit = F.col("first_name").isNotNull()
    # no chunk holds the version, so neither a page about archives nor a chunk's line end can start a record
    pieces = F.regexp_extract_all("html", F.lit(rf"(?s).(?:(?!ARC/1\.1).){{0,{CHUNK_CHARS - 1}}}+"), F.lit(0))
    framed = F.concat(F.transform(pieces, lambda c: F.concat(F.conv(F.octet_length(c), 10, 16), F.lit("\r\n"), c, F.lit("\r\n"))),
                      F.array(F.lit("0\r\n\r\n")))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), F.when(
        revisit, F.concat(F.lit("Content-Length: "), F.octet_length("html"), F.lit("\r\n\r\n"))).otherwise(
            F.lit("Transfer-Encoding: chunked\r\n\r\n")))
    rows = pages.select(
        "name", "url", "digest", "first_name", revisit.alias("revisit"), head.alias("head"),
        F.when(revisit, F.array().cast("array<string>")).otherwise(framed).alias("framed"))
    count = F.greatest(F.lit(1), F.ceil(F.size("framed") / CHUNKS_PER_SEGMENT)).cast("int")
    cut = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(
        F.slice("framed", (i - 1) * CHUNKS_PER_SEGMENT + 1, CHUNKS_PER_SEGMENT), ""))
    total = F.octet_length("head") + F.octet_length(F.array_join("framed", ""))
    rows = rows.select("*", count.alias("segments"), total.alias("total"), F.posexplode(cut).alias("part", "body"))
    block = F.when(F.col("part") == 0, F.concat("head", "body")).otherwise(F.col("body"))
    number = F.col("part") + 1

    def line(field: str, value: Column, when: Column | None = None) -> Column:
        text = F.concat(F.lit(field + ": "), value, F.lit("\r\n"))
        return F.coalesce(text if when is None else F.when(when, text), F.lit(""))

    first, split = F.col("part") == 0, F.col("segments") > 1
    return rows.select(F.concat(
        F.lit(VERSION),
        line("WARC-Type", F.when(~first, F.lit("continuation")).when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "name", F.lit(":"), "digest", F.lit(":"), number, F.lit(">"))),
        # a space after an address that ends like the start of a record; the reader takes one off
        line("WARC-Target-URI", F.regexp_replace(F.regexp_replace("url", r"[\r\n]", ""), r"(WARC/1\.1 *)$", "$1 "), first),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first_name", F.lit(":"), "digest", F.lit(":1>")), F.col("revisit")),
        line("WARC-Segment-Number", number.cast("string"), split),
        line("WARC-Segment-Origin-ID", F.concat(F.lit("<urn:page:"), "name", F.lit(":"), "digest", F.lit(":1>")), ~first),
        line("WARC-Segment-Total-Length", F.col("total").cast("string"), number == F.col("segments")),
        line("Content-Type", F.lit("application/http;msgtype=response"), first),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block).alias("value"))


def dechunk(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken or the last chunk is missing."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end > 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        if size < 0 or body[end + 2 + size:end + 4 + size] != b"\r\n":
            return None
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


@F.pandas_udf(T.BinaryType())
def _dechunked(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda b: None if b is None else dechunk(bytes(b)))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per response and revisit record of the archives under ``path``.

    Columns: ``record_id, record_type, target_uri, refers_to, payload_digest`` (as written),
    ``payload`` (binary; null for revisits and broken records), ``payload_bytes`` (of the full
    page, also for revisits) and ``whole`` (false if a length does not match, a segment is
    missing or the chunks are broken). Segments may lie in any order and file.
    """
    # the separator must not overlap itself, or Hadoop's line reader can miss it between two buffers
    lines = spark.read.option("lineSep", VERSION).text(path)
    head, at = F.substring_index("value", RECORD_END, 1), F.col("value")

    def field(name: str, source=head) -> Column:
        found = F.regexp_extract(source, rf"(?im)^{name}: *([^\r\n]*)", 1)
        return F.when(found != "", found)

    rows = lines.select(
        field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("record_id"),
        F.regexp_replace(field("WARC-Target-URI"), r"(WARC/1\.1 *) $", "$1").alias("target_uri"), field("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Digest").alias("payload_digest"), field("WARC-Segment-Number").cast("int").alias("segment"),
        field("WARC-Segment-Origin-ID").alias("origin"), field("WARC-Segment-Total-Length").cast("long").alias("total"),
        field("Content-Length").cast("long").alias("length"),
        F.substring(at, F.length(head) + 5, F.length(at)).alias("block")).where("record_type is not null")
    rows = rows.withColumn("block", F.when(F.col("block").endswith(RECORD_END), F.substring(
        "block", F.lit(1), F.length("block") - len(RECORD_END))).otherwise(F.col("block")))
    whole = F.octet_length("block") == F.col("length")
    about = ["record_type", "target_uri", "refers_to", "payload_digest"]
    single = rows.where("segment is null").select("record_id", *about, "block", whole.alias("whole"))
    parts = rows.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in about],
        F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"),
        F.max("total").alias("total"), F.bool_and(whole).alias("whole"))
    joined = parts.withColumn("block", F.array_join("parts.block", "")).select(
        "record_id", *about, "block",
        (F.col("whole") & F.coalesce(F.octet_length("block") == F.col("total"), F.lit(False))).alias("whole"))
    both = single.unionByName(joined)
    http = F.substring_index("block", RECORD_END, 1)
    body = F.substring("block", F.length(http) + 5, F.length("block"))
    both = both.select("record_id", *about, "whole", field("Content-Length", http).cast("long").alias("told"),
                       F.when(F.col("record_type") == "response", body).cast("binary").alias("body"),
                       F.lower(http).contains("transfer-encoding: chunked").alias("chunked"))
    both = both.withColumn("payload", _dechunked(F.when(F.col("chunked"), F.col("body"))))
    payload = F.when(F.col("chunked"), F.col("payload")).otherwise(F.col("body"))
    return both.withColumn("payload", payload).select(
        "record_id", *about, "payload", F.coalesce(F.octet_length("payload"), "told").cast("long").alias("payload_bytes"),
        (F.col("whole") & ((F.col("record_type") != "response") | F.col("payload").isNotNull())).alias("whole"))
