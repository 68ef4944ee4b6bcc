"""Content-addressed web archive: payloads stored once, record headers kept exactly.

``write_archive`` turns page rows into WARC records and stores them as two
Parquet tables under one folder:

* ``payloads``: address (SHA-256 of the payload, lower-case hex), payload bytes;
  one row per distinct payload, however many pages share it.
* ``headers``: one row per record: its exact WARC header, its HTTP header and
  the address of its payload.

``read_archive`` joins both back into the original records and checks every
payload against its address, so a damaged store fails instead of returning
wrong bytes.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.llm.common import let, new_path, read_table

#: The alphabet of RFC 4648 base 32.
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in upper-case base 32 (32 characters, no padding)."""

    def four(digest: Column, i: Column) -> Column:
        # Five hex digits are twenty bits: four letters.
        bits = F.conv(F.substring(digest, i * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.concat(*[F.substring(F.lit(BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)])

    # Bound once: written into the inner function, the digest would be computed for every letter.
    return let(F.sha1(payload), lambda digest: F.concat_ws("", F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: four(digest, i))))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines ``Name: value`` with CRLF ends; a null value leaves its line out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields])


def write_archive(pages: DataFrame, path: str, *, captured_at: datetime | None = None) -> None:
    """Store ``pages`` (page_id, url, html) as WARC records under ``path``, which must not exist yet.

    Of the pages with equal payloads the one with the smallest id is the
    ``response`` record; the others are ``revisit`` records that refer to it.
    A null html is an empty payload; a null url leaves the target line out.
    Rows that repeat the smallest id are all responses; null ids sort after
    all others and are written as ``null``. Other columns are ignored.
    """
    at = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("page_id"),
        F.regexp_replace("url", r"[\x00-\x20]+", "%20").alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("address", F.sha2("payload", 256))

    # One partial aggregate per task keeps a payload shared by many pages from meeting in one place.
    rows.groupBy("address").agg(F.any_value("payload").alias("payload")).write.parquet(f"{path}/payloads")

    records = rows.select(
        "page_id", "url", "address", base32_sha1(F.col("payload")).alias("sha1"), F.octet_length("payload").cast("long").alias("size")
    )
    first = records.groupBy("address").agg(F.min("page_id").alias("first_id"))
    records = records.join(first, "address")
    is_first = F.col("page_id").eqNullSafe(F.col("first_id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("null")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size").cast("string"))),
        F.lit("\r\n"),
    )
    block = F.octet_length("http") + F.when(is_first, F.col("size")).otherwise(0)
    warc = F.concat(
        F.lit("WARC/1.1\r\n"),
        _lines(
            ("WARC-Type", F.when(is_first, "response").otherwise("revisit")),
            ("WARC-Record-ID", name(F.col("page_id"))),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Date", F.lit(at)),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
            ("WARC-Refers-To", F.when(~is_first, name(F.col("first_id")))),
            ("WARC-Profile", F.when(~is_first, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("Content-Type", F.lit("application/http; msgtype=response")),
            ("Content-Length", block.cast("string")),
        ),
        F.lit("\r\n"),
    )
    records.withColumn("http", http).select(warc.alias("warc"), "http", "address").write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: warc (header), http (header), payload (bytes), record (the whole record's bytes).

    A revisit's ``payload`` is that of the record it refers to; its ``record``
    carries no payload, as in a WARC file. A payload that doesn't match its
    address raises an error.
    """
    headers = spark.read.parquet(f"{path}/headers")
    payloads = spark.read.parquet(f"{path}/payloads").withColumn(
        "payload",
        F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")
        ),
    )
    body = F.when(F.col("warc").contains("\r\nWARC-Type: response\r\n"), F.col("payload")).otherwise(F.lit(b""))
    as_bytes = lambda c: F.encode(c, "UTF-8")
    return headers.join(payloads, "address").select(
        "warc", "http", "payload", F.concat(as_bytes(F.col("warc")), as_bytes(F.col("http")), body, F.lit(b"\r\n\r\n")).alias("record")
    )


def header_field(header: Column, name: str) -> Column:
    """The value of a header line, or null."""
    value = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every row of ``pages``, read the archive back and describe its records."""
    path = new_path(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    page = lambda field: F.regexp_extract(header_field(F.col("warc"), field), r"<urn:page:(-?\d+)>", 1)
    number = lambda c: F.when(c != "", c).cast("long")
    return read_archive(spark, path).select(
        number(page("WARC-Record-ID")).alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(header_field(F.col("warc"), "WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header_field(F.col("warc"), "WARC-Type").alias("record_type"),
        number(page("WARC-Refers-To")).alias("refers_to"),
    )
