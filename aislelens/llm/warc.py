"""WARC archives whose payloads are stored once.

``page_records`` turns web pages into WARC records, ``write_warc`` writes records as
compressed WARC files and ``read_warc`` reads such files, also those of other writers.
``store_records`` keeps them by content: every different payload once, under the SHA-256
digest of its bytes, and the exact header of every record in a table of its own.
``restore_records`` joins the two again and checks every payload against its digest.

Among pages with the same payload of at least ``SHORTEST_SHARED`` bytes, the one with the
smallest page_id is a response, and the others are revisits that refer to it and carry no
payload. A page without html has an empty payload, one without url no target, and one
without page_id is always a response. Rows that repeat the page_id of the response are
responses too. Line breaks in a url are percent-encoded. No pages give no records.

A WARC file is read as one value, so writers should keep files well below an executor's
memory; ``write_warc`` puts at most ``FILE_RECORDS`` records into one.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislelens.llm.corpus import read_table, settle
from aislelens.session import checkpoint_root

SHORTEST_SHARED = 100
FILE_RECORDS = 2000
BATCH_BYTES = 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def header_field(name: str) -> Column:
    """The value of a field in the column ``headers``; null without such a field."""
    value = F.regexp_extract(F.col("headers").cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def page_records(pages: DataFrame, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """The WARC record of every page: ``headers`` and ``block``, both binary."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (settle(rows.where(F.octet_length("payload") >= SHORTEST_SHARED).select("page_id", "digest"))
              .groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("pages"))
              .where("pages > 1").drop("pages"))
    revisit = F.coalesce(F.col("page_id") != F.col("first_page"), F.lit(False))
    block = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    page = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": page("page_id"),
        "WARC-Date": F.lit(captured),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(revisit, page("first_page")),
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "Content-Type": F.lit("text/html"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields.items()]
    headers = F.concat_ws("", F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"))
    return rows.join(shared, "digest", "left").select(headers.cast("binary").alias("headers"), block.alias("block"))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write ``headers`` and ``block`` of all records as compressed WARC files into a new folder."""
    (records.select(F.concat("headers", "block").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip")
     .text(folder))


def _split_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record of one file, which may be compressed."""
    file = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        file = gzip.GzipFile(fileobj=file)
    while line := file.readline():
        if not line.strip():
            continue
        headers, length = [line], 0
        while (line := file.readline()).strip():
            headers.append(line)
            if line.lower().startswith(b"content-length:"):
                length = int(line.split(b":", 1)[1])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"a WARC record ends after {len(block)} of {length} bytes")
        yield b"".join([*headers, line]), block


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, size = [], 0
    for batch in batches:
        for content in batch["content"]:
            for record in _split_records(content.as_py()):
                records.append(record)
                size += sum(map(len, record))
                if size >= BATCH_BYTES:
                    yield _batch(records)
                    records, size = [], 0
    yield _batch(records)


def _batch(records: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in records], pa.binary()) for i in (0, 1)],
                                      ["headers", "block"])


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """``headers`` and ``block`` of every record in a folder of WARC files, compressed or not."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_read_files, "headers binary, block binary")


def store_records(records: DataFrame, folder: str) -> None:
    """Store records by content: ``payloads`` holds each different payload once, ``headers`` every header.

    A revisit is filed under the digest that it names, any other record under that of its own block.
    """
    named = F.regexp_extract(header_field("WARC-Payload-Digest"), "^sha256:([0-9a-f]{64})$", 1)
    refers = (header_field("WARC-Type") == "revisit") & (named != "")
    filed = records.select("headers", "block", F.coalesce(refers, F.lit(False)).alias("refers"), named.alias("named"))
    digest = F.when(F.col("refers"), F.col("named")).otherwise(F.sha2("block", 256)).alias("digest")
    filed.select("headers", digest).write.parquet(f"{folder}/headers")
    (filed.where("not refers").select(digest, "block").groupBy("digest").agg(F.first("block").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored record: ``headers``, ``block`` as it was, and ``payload``, which a revisit takes from its response.

    Stops with an error if a payload is missing or does not match its digest.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        F.col("digest"), F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest"))).alias("found"))
    payload = F.coalesce("found", F.raise_error(F.concat(F.lit("no payload is stored for "), "digest")).cast("binary"))
    block = F.when(header_field("Content-Length").cast("bigint") == 0, F.lit(b"")).otherwise(F.col("payload"))
    return (spark.read.parquet(f"{folder}/headers").join(payloads, "digest", "left")
            .select("headers", "digest", payload.alias("payload")).select("headers", block.alias("block"), "payload", "digest"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as WARC files, read and store them by content, and describe every restored record."""
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    write_warc(page_records(read_table(spark, base, "pages")), f"{folder}/files")
    store_records(read_warc(spark, f"{folder}/files"), f"{folder}/store")
    page = lambda field: F.regexp_extract(header_field(field), "^<urn:page:(.*)>$", 1).try_cast("bigint")
    return restore_records(spark, f"{folder}/store").select(
        page("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), header_field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"))
