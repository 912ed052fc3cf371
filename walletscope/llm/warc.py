"""WARC archives in which repeated payloads are stored once.

Headers (id, digest, length) are shuffled by payload digest to choose the original of each payload;
payloads are never grouped. They meet the list of revisits in a join, in which Spark moves them only if
that list is too long to broadcast. Every other record of a payload becomes a revisit that names the original.
An archive is one gzip stream, to be read from its start. Spark's text source writes and reads the archives, so they can lie in any store
that Spark reaches and a lost task is simply run again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.llm.common import read_table, written
from walletscope.session import fresh_work_path

#: Payloads of fewer bytes are always stored in full.
LEAST_BYTES = 1_000
VERSION, RECORD_END = b"WARC/1.0\r\n", "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD = "record_id string, type string, uri string, refers_to string, digest string, length long, payload binary"


def revisits(headers: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """(id, digest, original) for every record whose payload a record with a larger id also has.

    ``headers`` has columns id, digest and bytes. The original of a payload is its largest id.
    Copies of a payload meet in a map-side maximum and then in a join that Spark can split, so one
    payload may make up any share of the rows. Null ids are never original nor revisit.
    """
    large = headers.where((F.col("bytes") >= least_bytes) & F.col("id").isNotNull())
    original = (large.groupBy("digest").agg(F.max("id").alias("original"), F.min("id").alias("least"))
                .where("original != least").select("digest", "original"))
    return (large.join(original.hint("rebalance"), "digest").where("id != original")
            .select("id", "digest", "original").distinct())


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", uri_column: str = "url",
                   payload_column: str = "html", least_bytes: int = LEAST_BYTES) -> None:
    """Write one WARC record per row of ``pages`` into new gzip archives under ``path``.

    Records are HTTP responses with the payload in UTF-8 (null: empty). A revisit has the HTTP
    header alone. Ids should be unique; rows that share id and payload are written alike. Line
    breaks in an address become spaces, and a null one is left out.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(uri_column).cast("string").alias("uri"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).alias("bytes"))
    again = written(revisits(rows.select("id", "digest", "bytes"), least_bytes), "revisits")
    rows = rows.join(again, ["id", "digest"], "left")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(RECORD_END))
    revisit = F.col("original").isNotNull()
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    header = F.concat(
        F.lit(VERSION.decode()), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                        "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(F.col("uri").isNull(), "").otherwise(
            line("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]+", " "))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn(F.col("original"))),
                                 line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), size.cast("string"), F.lit(RECORD_END), http)
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload")).cast("string")
    rows.select(F.concat(header, body).alias("value")).write.option("lineSep", RECORD_END).option(
        "compression", "gzip").text(path)


FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")


def _record(head: bytes, block: bytes) -> tuple:
    fields = {k.lower(): v.decode("utf-8", "replace") for k, v in FIELD.findall(head)}
    http, _, payload = block.partition(b"\r\n\r\n")
    told = {k.lower(): v for k, v in FIELD.findall(http)}
    kind = fields.get(b"warc-type")
    length = int(told.get(b"content-length", 0)) if kind == "revisit" else len(payload)
    return (fields.get(b"warc-record-id"), kind, fields.get(b"warc-target-uri"),
            fields.get(b"warc-refers-to"), fields.get(b"warc-payload-digest"), length,
            None if kind == "revisit" else payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the HTTP archives under ``path``, payloads included.

    The text source cuts the stream at each version line. Where a payload holds such a line itself,
    its pieces are joined again up to the length that the header states.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = b""
        for batch in batches:
            out = []
            for piece in batch["value"]:
                held = held + VERSION + piece if held else bytes(piece)
                head, gap, block = held.partition(b"\r\n\r\n")
                size = re.search(rb"(?i)(?:^|\n)content-length:[ \t]*(\d+)", head)
                if gap and size and len(block) >= int(size[1]):
                    out.append(_record(head, block[:int(size[1])]))
                    held = b""
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RECORD.split(", ")])

    pieces = spark.read.option("lineSep", VERSION.decode()).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInPandas(records, RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with the payload of the original in every revisit."""
    originals = records.where("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload").alias("original"))
    return records.join(originals, "refers_to", "left").select(
        *[F.coalesce("payload", "original").alias(c) if c == "payload" else c for c in records.columns])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold: payload, record type and original."""
    path = fresh_work_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).try_cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), F.col("length").alias("payload_bytes"),
        F.substring_index("digest", ":", -1).alias("payload_digest"), F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"))
