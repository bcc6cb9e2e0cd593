"""Web pages as WARC archives, and the hashes of the records that archive files hold."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import zlib
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION = "WARC/1.0"
RECORD_END = "\r\n\r\n"
RECORDS = "archive bigint, offset bigint, length bigint, digest string"
_FIRST_LINE = f"{VERSION}\r\n".encode()
_CHUNK = 1 << 20
#: Bytes of records in an archive before the next one begins.
ARCHIVE_BYTES = 1 << 30


def _record(url: Column, body: Column, number: Column, archived_at: dt.datetime) -> Column:
    """A resource record without its closing line breaks; a page without a URL has no target line."""
    digits = F.md5(F.concat_ws(" ", F.lit(archived_at.isoformat()), number.cast("string")))
    uuid = F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    lines = F.concat_ws(
        "\r\n",
        F.lit(VERSION),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), uuid, F.lit(">")),
        F.lit(f"WARC-Date: {archived_at:%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(url, r"\s", "%20")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    )
    return F.concat(lines, F.lit(RECORD_END), body)


def page_records(
    pages: DataFrame, archived_at: dt.datetime, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """One WARC record per page, with its ``archive`` and its ``position`` there.

    Each input task fills one archive after the other; one ends when its records have ``archive_bytes`` bytes. The numbers depend on
    the splits: save the result before using it twice. A null page has an empty body; repeated rows are records of their own.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, total = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = total + np.cumsum(pc.binary_length(batch.column("record")).to_numpy(), dtype=np.int64)
            archives = first + np.concatenate(([total], ends[:-1])) // archive_bytes if len(batch) else ends
            total = int(ends[-1]) if len(batch) else total
            yield pa.RecordBatch.from_arrays([pa.array(archives, pa.int64()), *batch.columns], ["archive", *batch.schema.names])

    numbered = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("body"),
        F.monotonically_increasing_id().alias("number"),
    )
    records = numbered.select(
        "id", F.col("number").alias("position"), _record(F.col("url"), F.col("body"), F.col("number"), archived_at).alias("record")
    )
    id_type = records.schema["id"].dataType.simpleString()
    return records.mapInArrow(deal, f"archive bigint, id {id_type}, position bigint, record string")


def write_archives(records: DataFrame, path: str) -> None:
    """Write each archive as one compressed WARC file in a folder of its own."""
    (
        records.repartition("archive")
        .sortWithinPartitions("archive", "position")
        .select("archive", "record")
        .write.partitionBy("archive")
        .option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .text(path)
    )


def record_hashes(records: DataFrame) -> DataFrame:
    """Where each record lies in its archive, and the hash of its bytes."""
    before = Window.partitionBy("archive").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.concat("record", F.lit(RECORD_END))
    hashed = records.select("id", "archive", "position", F.octet_length(whole).cast("long").alias("length"), F.sha2(whole.cast("binary"), 256).alias("digest"))
    return hashed.select("id", "archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "digest")


def hash_stream(stream: BinaryIO) -> Iterator[tuple[int, int, str]]:
    """Offset, length and hash of each record.

    Whatever follows a body up to the next first line of a record belongs to the record before, so
    a damaged length spoils few records.
    """
    offset, line = 0, stream.readline()
    while line:
        digest, length, body = sha256(line), len(line), 0
        while line.strip():  # up to the blank line that ends the header
            line = stream.readline()
            digest.update(line)
            length += len(line)
            name, _, value = line.partition(b":")
            if name.lower() == b"content-length" and value.strip().isdigit():
                body = int(value)
        while body > 0 and (part := stream.read(min(body, _CHUNK))):
            digest.update(part)
            length += len(part)
            body -= len(part)
        while (line := stream.readline()) and line != _FIRST_LINE:
            digest.update(line)
            length += len(line)
        yield offset, length, digest.hexdigest()
        offset += length


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, content in zip(*batch.columns):
            rows = []
            try:
                with gzip.open(io.BytesIO(content.as_py())) as stream:
                    for record in hash_stream(stream):
                        rows.append(record)
            except (EOFError, OSError, zlib.error):
                pass  # records behind unreadable bytes are missing
            offsets, lengths, digests = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([archive.as_py()] * len(rows), pa.int64()), pa.array(offsets, pa.int64()),
                    pa.array(lengths, pa.int64()), pa.array(digests, pa.string()),
                ],
                ["archive", "offset", "length", "digest"],
            )


def stored_hashes(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives that ``write_archives`` put under a path and hash their records anew."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.col("archive").cast("bigint"), "content").mapInArrow(_hash_files, RECORDS)
