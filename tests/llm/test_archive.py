"""Round-trip tests for WARC files and the content-addressed archive."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from quartercast.llm import archive as archive_module
from quartercast.llm.archive import Archive, DigestCollision, describe_records
from quartercast.llm.queries import archived_pages
from quartercast.llm.warc import read_warc_files, write_warc_files
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    PAGES_SCHEMA,
    create_corpus_folder,
    null_first,
    table,
    with_clashing_columns,
)

# Synthetic test data, including a page and a URL that mimic WARC headers.
EDGE_CASE_PAGES = [
    (1, "http://a.test/", "<p>same é</p>"),
    (5, "http://b.test/", "<p>same é</p>"),
    (None, "http://c.test/", "<p>same é</p>"),
    (2, None, None),
    (3, "http://d.test/\r\nPage-ID: 99\r\n\r\n", ""),
    (4, "http://é.test/a b", "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n\x00"),
    (6, "http://e.test/", "long " * 400_000),
    (7, "http://f.test/", "twice"),
    (8, "http://f.test/", "twice"),
    (8, "http://f.test/", "twice"),
]


def build_expected_records(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            (
                other_id
                for other_id, _, other_html in pages
                if (other_html or "") == (html or "")
            ),
            key=null_first,
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )


def record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def test_deduplicates_payloads_and_round_trips_records(spark, tmp_path):
    pages_df = with_clashing_columns(
        table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), "payload", "address"
    )
    archive_path = str(tmp_path / "archive")
    result_df = archived_pages(
        spark, create_corpus_folder(tmp_path, "pages", pages_df), archive_path
    )
    assert_same_rows(
        result_df.select(result_df.columns[:5]), build_expected_records(EDGE_CASE_PAGES)
    )
    assert spark.read.parquet(f"{archive_path}/payloads").count() == 5

    records_df = Archive(spark, archive_path).records()
    for compress in (True, False):
        write_warc_files(records_df, str(tmp_path / f"files-{compress}"), 3, compress)
    assert_same_rows(
        read_warc_files(spark, f"{tmp_path}/files-*").select("head", "payload"),
        records_df.collect() * 2,
    )


def test_skips_revisit_records_below_min_payload_size(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.store_pages(
        table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), min_revisit_bytes=6
    )
    result_df = describe_records(archive.records())
    assert_same_rows(
        result_df.select(result_df.columns[:5]),
        build_expected_records(EDGE_CASE_PAGES, 6),
    )


def test_external_warc_file_round_trips_byte_for_byte(spark, tmp_path):
    binary_payload = bytes(range(256)) * 3
    content_type_header = b"Content-Type: application/http;msgtype=response\r\n"
    original_records = [
        record(b"WARC-Type: warcinfo\r\nX-Odd:\t\xff kept \r\n", b"software: none\r\n"),
        record(
            content_type_header, b"HTTP/1.0 200 OK\r\nserver:x\r\n\r\n" + binary_payload
        ),
        record(b"warc-type:resource\r\n", binary_payload),
        record(content_type_header, b"HTTP/1.1 204 cut short"),
    ]
    (tmp_path / "in.warc.gz").write_bytes(
        b"".join(map(gzip.compress, original_records))
    )
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.store_records(read_warc_files(spark, str(tmp_path / "in.warc.gz")))
    rows = archive.records().orderBy("position").collect()
    assert [row["head"] + row.payload + b"\r\n\r\n" for row in rows] == original_records
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 3


def test_raises_on_truncated_file_or_corrupted_payload(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record(b"", b"content")[:-6])
    with pytest.raises(Exception, match="does not end"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()
    address = F.unhex(F.sha2(F.lit("original"), 256)).alias("address")
    for name in ("head", "payload"):
        corrupted_df = spark.range(1).select(F.lit(b"altered").alias(name), address)
        corrupted_df.write.parquet(f"{tmp_path}/{name}s")
    with pytest.raises(Exception, match="Lost or altered payload"):
        Archive(spark, str(tmp_path)).records().collect()


def test_raises_on_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archive_module, "_address", lambda payload: F.substring(payload, 1, 1)
    )
    with pytest.raises(DigestCollision):
        Archive(spark, str(tmp_path)).store_pages(
            table(spark, [(1, "", "ab"), (2, "", "ac")], PAGES_SCHEMA)
        )


def test_empty_table(spark, tmp_path):
    corpus_dir = create_corpus_folder(tmp_path, "pages", table(spark, [], PAGES_SCHEMA))
    assert archived_pages(spark, corpus_dir).collect() == []
