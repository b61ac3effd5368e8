"""Tests for lossless WARC archive round trips, using synthetic valid and corrupt records."""

from __future__ import annotations

import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from filmstrata.llm import warc
from filmstrata.llm.archive import WarcArchive
from tests.llm.made_up_corpus import SCHEMAS
from tests.support import assert_rows

RECORDS_SCHEMA = "head binary, payload binary"
BODY = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\r\n"
HTTP = b"HTTP/1.0 200 OK\r\nX-Odd:  caf\xe9\r\n\r\n"


def record(
    record_type: bytes, http_header: bytes, payload: bytes
) -> tuple[bytes, bytes]:
    content_type = b"application/http" if http_header else b"text/plain"
    fields = (record_type, content_type, len(http_header + payload))
    header = (
        b"WARC/1.0\r\nwarc-type: %s\r\nContent-Type: %s\r\nCONTENT-LENGTH:%d\r\n\r\n"
        % fields
    )
    return header + http_header, payload


CRAWL_RECORDS = [
    record(b"warcinfo", b"", b"software: made up\r\n\r\n"),
    *[record(b"response", HTTP, BODY)] * 2,
    record(b"resource", b"", BODY),
    record(b"response", HTTP, b""),
]
CRAWL_BYTES = b"".join(head + payload + b"\r\n\r\n" for head, payload in CRAWL_RECORDS)


@pytest.fixture
def archive(tmp_path) -> WarcArchive:
    return WarcArchive(str(tmp_path / "archive"))


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_round_trip_is_lossless_and_deduplicates_payloads(
    spark, archive, tmp_path, pack
):
    (tmp_path / "crawl.warc").write_bytes(pack(CRAWL_BYTES))
    archive.write(warc.read_warc_files(spark, str(tmp_path / "crawl.warc")))
    restored = archive.read(spark).orderBy("place").select("head", "payload").collect()
    assert [tuple(row) for row in restored] == CRAWL_RECORDS
    stored = spark.read.parquet(f"{archive.folder}/payloads")
    assert_rows(
        stored,
        {(hashlib.sha256(payload).digest(), payload) for _, payload in CRAWL_RECORDS},
    )
    is_resource = warc.get_warc_field(F.col("head"), "WARC-Type") == "resource"
    assert archive.read(spark, is_resource).count() == 1


def test_writes_one_gzip_member_per_record(spark, frame, tmp_path):
    records = [*CRAWL_RECORDS, record(b"resource", b"", b"long" * 5_000_000)]
    warc.write_warc_files(
        frame(RECORDS_SCHEMA, records).coalesce(1), str(tmp_path / "out")
    )
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    remaining = file.read_bytes()
    for head, payload in records:
        decompressor = zlib.decompressobj(wbits=31)
        assert decompressor.decompress(remaining) == head + payload + b"\r\n\r\n"
        remaining = decompressor.unused_data
    result = warc.read_warc_files(spark, str(tmp_path / "out")).select(
        "head", F.length("payload")
    )
    assert_rows(result, [(head, len(payload)) for head, payload in records])


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(CRAWL_BYTES[:-9])
    with pytest.raises(Exception, match="does not end where its header says"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("left", [[], [(hashlib.sha256(BODY).digest(), BODY[1:])]])
def test_missing_or_corrupt_payload_raises(spark, frame, archive, left):
    archive.write(frame(RECORDS_SCHEMA, CRAWL_RECORDS[1:2]))
    corrupt_payloads = frame("digest binary, payload binary", left)
    corrupt_payloads.write.parquet(f"{archive.folder}/payloads", "overwrite")
    with pytest.raises(Exception, match="damaged or missing"):
        archive.read(spark).collect()


def test_handles_null_fields_and_conflicting_columns(spark, frame, archive):
    archive.write(
        frame(f"{RECORDS_SCHEMA}, digest int, note int", [(None, None, 1, 2)])
    )
    assert_rows(archive.read(spark), [(2, b"", b"")])


def test_large_duplicates_become_revisit_records_of_max_page_id(frame):
    large, small = "é" * 500, "x" * 999
    rows = [
        (1, large),
        (3, large),
        (3, large),
        (None, large),
        (4, small),
        (5, small),
        (6, None),
    ]
    pages = frame(
        f"{SCHEMAS['pages']}, size int", [(n, "a\r\nb", html, 0) for n, html in rows]
    )
    records = warc.pages_to_records(pages)
    page_metadata = warc.records_to_pages(records).drop("payload_digest")
    responses = [(3, 1000), (3, 1000), (None, 1000), (4, 999), (5, 999), (6, 0)]
    expected = [
        (1, 1000, "revisit", 3),
        *[(*page, "response", None) for page in responses],
    ]
    assert_rows(page_metadata, [(*page, "a%0D%0Ab") for page in expected])
    for head, payload in records.collect():
        header, _, http_header = head.partition(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % len(http_header + payload))
