"""Build, parse, read and write WARC 1.1 records (ISO 28500).

A record is a row with two binary columns. ``head`` holds the raw bytes of the WARC header and, if
the block is an HTTP message, its HTTP header. ``payload`` holds the rest of the block.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmstrata.functions.names import named
from filmstrata.llm.arrays import to_struct_array
from filmstrata.llm.frames import CHUNK_BYTES, flat_map_chunks
from filmstrata.sources import filesystem
from filmstrata.sources.scratch import materialize

_LINE_END = "\r\n"
_BLOCK_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID_PREFIX = "urn:x-page:"

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"

# Salting spreads pages with the same payload across tasks to avoid skew.
_NUM_SALT_BUCKETS = 4096


def pages_to_records(
    pages: DataFrame,
    crawl_date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Convert each row (``page_id``, ``url``, ``html``) to a WARC record dated ``crawl_date``.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes a response record,
    and the others become revisit records that refer to it and have no payload. Smaller payloads
    always produce response records.

    Duplicate rows produce duplicate records. A page without an ID becomes a response with the ID
    ``null``, and a page without a URL gets the target URI ``about:blank``. Line breaks in URLs are
    percent-encoded to prevent header injection. Other columns are ignored.
    """
    payload = F.coalesce(named("html").cast("binary"), F.lit(b""))
    pages = pages.select(named("page_id"), named("url"), payload.alias("payload"))
    join_keys = {
        "digest": F.unhex(F.sha2("payload", 256)),
        "salt": F.pmod(F.hash("page_id"), _NUM_SALT_BUCKETS),
    }
    pages = pages.withColumns({"size": F.length("payload"), **join_keys})
    originals = (
        pages.filter(F.col("size") >= min_revisit_bytes)
        .groupBy(*join_keys)
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .withColumn("original", F.max("last").over(Window.partitionBy("digest")))
        .filter(F.col("first") < F.col("original"))
        .select(*join_keys, "original")
    )
    is_revisit = F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))
    target_uri = F.coalesce("url", F.lit("about:blank"))
    for line_break, escaped in (("\r", "%0D"), ("\n", "%0A")):
        target_uri = F.replace(target_uri, F.lit(line_break), F.lit(escaped))

    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _format_record_id(F.col("page_id")),
        "WARC-Date": F.lit(crawl_date),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Refers-To": F.when(is_revisit, _format_record_id(F.col("original"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("http")
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return (
        pages.join(materialize(originals), list(join_keys), "left")
        .withColumn("http", _build_header("HTTP/1.1 200 OK", http_fields))
        .select(
            F.concat(_build_header("WARC/1.1", warc_fields), "http")
            .cast("binary")
            .alias("head"),
            F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        )
    )


def records_to_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from records produced by :func:`pages_to_records`.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, and the ``payload_bytes`` and
    SHA-1 ``payload_digest`` of the full payload. The last two are computed from the payload for
    response records and read from the headers for revisit records.
    """
    head = F.col("head")
    is_revisit = F.col("record_type") == "revisit"
    http_header = F.substring_index(head.cast("string"), 2 * _LINE_END, -2)
    declared_size = _get_header_field(http_header, "Content-Length")
    declared_digest = F.substring_index(
        get_warc_field(head, "WARC-Payload-Digest"), ":", -1
    )
    size = F.when(is_revisit, declared_size.try_cast("long")).otherwise(
        F.length("payload")
    )
    return records.withColumn("record_type", get_warc_field(head, "WARC-Type")).select(
        _parse_page_id(get_warc_field(head, "WARC-Record-ID")).alias("page_id"),
        size.alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        _parse_page_id(get_warc_field(head, "WARC-Refers-To")).alias("refers_to"),
        get_warc_field(head, "WARC-Target-URI").alias("url"),
    )


def get_warc_field(head: Column, name: str) -> Column:
    """Return the value of a WARC header field, or an empty string if the field is missing."""
    return _get_header_field(
        F.substring_index(head.cast("string"), 2 * _LINE_END, 1), name
    )


def write_warc_files(
    records: DataFrame, folder: str, records_per_file: int = 10_000
) -> None:
    """Write records to ``.warc.gz`` files in a new folder, with one gzip member per record."""
    serialized = records.select(F.concat("head", "payload", F.lit(_BLOCK_END)))
    members = flat_map_chunks(serialized, _gzip_members, "member binary")
    # Use the text writer for Spark's commit protocol. Its line separator restores the last byte
    # of each gzip member.
    writer = members.select(F.col("member").cast("string")).write
    writer.options(lineSep="\0", maxRecordsPerFile=records_per_file).text(
        folder, "none"
    )
    spark = records.sparkSession
    for name in filesystem.list_names(spark, folder):
        if name.endswith(".txt"):
            part_path = filesystem.join(folder, name)
            filesystem.move(
                spark, part_path, part_path.removesuffix(".txt") + ".warc.gz"
            )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files, adding each record's ``file`` and index (``place``).

    Each task holds one file in memory at a time, still compressed. Malformed records fail the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                yield from _iter_record_batches(file_path.as_py(), content.as_py())

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        parse_files, "file string, place long, head binary, payload binary"
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def _get_header_field(header: Column, name: str) -> Column:
    return F.regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]?([^\r\n]*)", 1)


def _format_record_id(page_id: Column) -> Column:
    id_string = F.coalesce(page_id.cast("string"), F.lit("null"))
    return F.concat(F.lit(f"<{_RECORD_ID_PREFIX}"), id_string, F.lit(">"))


def _parse_page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, f"<{_RECORD_ID_PREFIX}(.*)>", 1).try_cast("long")


def _gzip_members(records: pa.Array) -> pa.StructArray:
    """Gzip each record, ensure the output ends in a zero byte, and strip that byte."""

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record, compresslevel=6, mtime=0)
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    return to_struct_array(
        member=pa.array(map(compress_record, records.to_pylist()), pa.binary())
    )


def _iter_record_batches(file_path: str, content: bytes) -> Iterator[pa.RecordBatch]:
    stream = io.BytesIO(content)
    stream = (
        gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream
    )
    rows, batch_bytes = [], 0
    for record_idx, (head, payload) in enumerate(_split_records(stream, file_path)):
        rows.append(
            {"file": file_path, "place": record_idx, "head": head, "payload": payload}
        )
        batch_bytes += len(head) + len(payload)
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _split_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    while line := stream.readline():
        header = line
        while line.strip():
            line = stream.readline()
            header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or length_match is None:
            raise ValueError(f"{file_path} has a record without a WARC header")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_BLOCK_END)) != _BLOCK_END:
            raise ValueError(
                f"{file_path} has a record that does not end where its header says"
            )
        http_header, blank_line, body = block.partition(_BLOCK_END)
        if blank_line and _HTTP_CONTENT_TYPE_PATTERN.search(header):
            yield header + http_header + blank_line, body
        else:
            yield header, block
