"""WARC archives in which equal payloads are stored once.

Archives are written by Spark's text writer: every record is one row, and the
line separator is the blank line that ends a WARC record.  Tasks that are
repeated on another executor therefore leave no partial files.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.graph import lookup_join, stored
from netpulse.llm.shipping import ship_package
from netpulse.session import run_dir

RECORD_END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1000
_CARRIED = {"warc-record-id": 0, "warc-type": 1, "warc-refers-to": 2, "warc-target-uri": 3, "warc-payload-digest": 4}


def revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``id`` and ``refers_to`` of the records whose payload another record already holds.

    ``headers`` has ``id``, ``digest`` and ``size``.  Of equal payloads of at
    least ``min_bytes`` the record with the largest id is the response.  Only
    headers are shuffled, and a payload that very many records share is
    reduced to its largest id before that.
    """
    large = headers.where(F.col("size") >= min_bytes)
    originals = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("copies"))
    found = lookup_join(large, originals.where("copies > 1").drop("copies"), ["digest"], "id")
    return found.where("refers_to > id").select("id", "refers_to").distinct()


def _uri(url: Column) -> Column:
    """The address on one header line: white space and control characters can't break it."""
    return F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7f]+", "%20")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one WARC record per row of ``pages(id, url, payload)``: responses, and revisits of equal payloads.

    ``payload`` is text, stored in UTF-8; NULL counts as empty.  Ids are whole
    numbers, not NULL.  Rows with equal ids and payloads are all responses.
    """
    spark = pages.sparkSession
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit("")))
    pages = pages.withColumn("digest", F.sha1(F.encode("payload", "UTF-8"))).withColumn("size", F.octet_length("payload"))
    # A stored table has a known size: with few revisits the payloads needn't be shuffled to join them.
    repeated = stored(revisits(pages.select("id", "digest", "size"), min_bytes), f"{run_dir(spark, 'warc')}/revisits")
    name = lambda number: F.concat(F.lit("<urn:page:"), number, F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(RECORD_END)
    )
    block = F.when(F.col("refers_to").isNull(), F.concat("http", "payload")).otherwise(F.col("http"))
    revisit = F.concat(
        F.lit("revisit\r\nWARC-Profile: " + IDENTICAL + "\r\nWARC-Refers-To: "), name(F.col("refers_to"))
    )
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.coalesce(revisit, F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), _uri(F.col("url")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        F.lit(RECORD_END), "block",
    )
    rows = pages.join(repeated, "id", "left").withColumn("http", http).withColumn("block", block)
    rows.select(record).write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def _records(file: io.BufferedIOBase) -> Iterator[tuple]:
    """Id, type, id referred to, address, digest, payload size and payload of each record."""
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        found, length = [None] * 5, 0
        while line := file.readline().strip():
            field, _, value = line.decode().partition(": ")
            if field.lower() in _CARRIED:
                found[_CARRIED[field.lower()]] = value
            elif field.lower() == "content-length":
                length = int(value)
        head, _, payload = file.read(length).partition(RECORD_END.encode())
        file.read(len(RECORD_END))
        if found[1] == "revisit":
            yield *found[:4], found[4].removeprefix("sha1:"), int(head.rpartition(b": ")[2]), None
        else:
            yield *found[:4], hashlib.sha1(payload).hexdigest(), len(payload), payload


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``.

    ``payload_digest`` and ``payload_bytes`` of a response are taken from its
    payload, those of a revisit from its headers.  ``payload`` is NULL for
    revisits; their responses hold it.  Records are delimited by their length,
    so a payload may hold anything, WARC records included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "refers_to", "url", "payload_digest", "payload_bytes", "payload"]
        kinds = [*[pa.string()] * 5, pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for content in batch.column(0):
                with gzip.open(pa.BufferReader(content.as_buffer())) as file:
                    rows, size = [], 0
                    for record in _records(file):
                        rows.append(record if with_payload else (*record[:-1], None))
                        size += record[5] * with_payload + 200
                        if size > 8 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(
        run,
        "record_id string, record_type string, refers_to string, url string, "
        "payload_digest string, payload_bytes long, payload binary",
    )
