"""Tests for WARC round trips, gzip member indexing and corrupt input, using synthetic pages."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from birthlake.llm import queries, warc
from birthlake.llm.warc_records import publish_file
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, with_conflicting_columns
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"

EDGE_CASE_PAGES = [
    *[
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ],
    (-1, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    (50, "http://é.example/a b\r\nWARC-Type: forged", "x"),
    (None, "", "x"),
    *[(51, "http://a.example/twice", make_random_text(0, 300_000))] * 2,
]


def make_external_record(record_number: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:n:{record_number}>\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


@pytest.mark.parametrize("kind", ["typical", "odd", "empty"])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, typical, tmp_path, kind
):
    pages = {
        "typical": [tuple(row.values()) for row in typical.rows("pages")],
        "odd": EDGE_CASE_PAGES,
        "empty": [],
    }[kind]
    with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            pid
            for pid, _, text in pages
            if (text or "") == (html or "") and pid is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)).collect(), expected)


def test_payloads_round_trip_across_archives_without_deduplicating_small_pages(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA).coalesce(1)
    archives_df = warc.write_archives(
        pages_df, f"{tmp_path}/a b%", min_revisit_bytes=100, archive_bytes=2000
    )
    assert archives_df.count() > 2
    warc.normalize(archives_df, f"{tmp_path}/c d%")
    records_df = warc.read_records(warc.read_index(spark, f"{tmp_path}/c d%"))
    actual_df = records_df.select(
        warc.extract_page_id(F.col("fields")["warc-record-id"]),
        F.col("payload").cast("string"),
    )
    assert_same_rows(
        actual_df.collect(),
        [(page_id, html or "") for page_id, _, html in EDGE_CASE_PAGES],
    )


def test_normalize_indexes_one_gzip_member_per_record_and_reports_corruption(
    spark, tmp_path
):
    records = [
        make_external_record(i, make_random_text(i, 100 * i).encode())
        for i in range(20)
    ]
    warc_bytes = b"".join(records)
    # The last three files are intentionally corrupt.
    files = {
        "whole": gzip.compress(warc_bytes),
        "members": b"".join(map(gzip.compress, records)),
        "cut_record": gzip.compress(warc_bytes[:-50]),
        "cut_stream": gzip.compress(warc_bytes)[:-50],
        "no_archive": b"plain text",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    paths_df = spark.createDataFrame(
        [(f"{tmp_path}/{name}",) for name in [*files, "whole"]] + [(None,)],
        "path string",
    )
    for _ in range(2):
        results = {
            to_local_path(row.source).name: row
            for row in warc.normalize(paths_df, f"{tmp_path}/out").collect()
        }
    assert [(results[name].records, results[name].error is None) for name in files] == [
        (20, True),
        (20, True),
        (19, False),
        (19, False),
        (0, False),
    ]

    index_df = warc.read_index(spark, f"{tmp_path}/out")
    assert index_df.count() == 78
    entries_df = index_df.filter(F.col("path") == results["whole"].path).orderBy(
        "offset"
    )
    content = to_local_path(results["whole"].path).read_bytes()
    assert [
        gzip.decompress(content[entry.offset :][: entry.length])
        for entry in entries_df.collect()
    ] == records
    assert gzip.decompress(content) == warc_bytes
    [record] = warc.read_records(entries_df.filter("record_id = '<urn:n:7>'")).collect()
    assert record.payload == make_random_text(7, 700).encode()


def test_interrupted_write_does_not_publish_file(tmp_path):
    with pytest.raises(InterruptedError), publish_file(f"{tmp_path}/a.warc.gz") as file:
        file.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "a.warc.gz").exists()
