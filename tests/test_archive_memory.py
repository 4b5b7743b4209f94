"""Tests that Python worker memory stays bounded regardless of archive size or count."""

import io
import random
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from birthlake.queries import ingest, quality
from birthlake.sources import archives
from birthlake.sources.downloads import select_archives
from tests.awkward_tables import write_edge_case_tables
from tests.support import archive_path, make_file_table, make_zip

BATCH_LIMIT = 6 << 20


def made_up_archive(records: int) -> bytes:
    """Build an uncompressed archive of synthetic 1 KiB records, with the row number in `CONTADOR`."""
    lines = "".join(
        f"{row_number};{'x' * 1024}\n" for row_number in range(1, records + 1)
    )
    return make_zip({"a.csv": "CONTADOR;ORIGEM\n" + lines}, zipfile.ZIP_STORED)


@pytest.fixture
def bounded_batches(monkeypatch):
    """Fail any task that receives an Arrow batch larger than `BATCH_LIMIT` bytes."""
    original_rows_fn = archives._rows
    max_bytes = BATCH_LIMIT

    def iter_rows_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > max_bytes:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_rows_fn([batch])

    monkeypatch.setattr(archives, "_rows", iter_rows_with_size_check)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Create a data folder with 9,005 records: one archive larger than `BATCH_LIMIT` between two small ones."""
    folder = tmp_path_factory.mktemp("large_archive")
    write_edge_case_tables(folder)
    record_counts = {
        archive_path(2015): 2,
        archive_path(2018): 9000,
        archive_path(2021): 3,
    }
    files = {
        "path": list(record_counts),
        "content": list(map(made_up_archive, record_counts.values())),
    }
    pq.write_table(pa.table(files), folder / "raw_files.parquet")
    return str(folder)


def test_map_archives_reassembles_content_from_bounded_batches(spark, bounded_batches):
    sizes = [0, 1, (1 << 20) - 1, 1 << 20, (1 << 20) + 1, 2 << 20, 9 << 20, 5]
    files = {
        archive_path(2020, str(size)): random.Random(size).randbytes(size)
        for size in sizes
    }

    def read_content(stream: io.IOBase) -> list[dict]:
        return [{"text": stream.read()}]

    archives_df = select_archives(make_file_table(spark, files)).coalesce(1)
    rows = archives._map_archives(
        archives_df, read_content, "path string, text binary"
    ).collect()
    assert len(rows) == len(files) and all(row.text == files[row.path] for row in rows)


def test_many_small_archives_in_one_partition_use_bounded_batches(
    spark, bounded_batches
):
    files = dict.fromkeys(
        [archive_path(2020, str(i)) for i in range(200)], made_up_archive(50)
    )
    checks_df = archives.check_integrity(
        select_archives(make_file_table(spark, files)).coalesce(1)
    )
    assert sorted(checks_df.select("path", "status").collect()) == [
        (path, "ok") for path in sorted(files)
    ]


def test_integrity_report_reads_large_archive_in_bounded_batches(
    spark, data_dir, bounded_batches
):
    report = quality.integrity_report(spark, data_dir).first()
    assert report[:7] == (9005, 9005, 0, True, False, 3, 0)


def test_harmonize_reads_large_archive_in_bounded_batches(
    spark, data_dir, bounded_batches
):
    year_counts_df = ingest.harmonize_archives(spark, data_dir).groupBy("year").count()
    assert sorted(year_counts_df.collect()) == [(2015, 2), (2018, 9000), (2021, 3)]


def test_run_log_counts_large_archive_rows_in_bounded_batches(
    spark, data_dir, bounded_batches
):
    runs_df = ingest.harmonize_run_log(spark, data_dir).select(
        "end_year", "files_processed", "rows_read", "rows_written"
    )
    assert sorted(runs_df.collect()) == [(2018, 2, 9002, 9002), (2023, 3, 9005, 9005)]


def test_zip_csv_scan_preserves_row_numbers_across_batches(
    spark, data_dir, bounded_batches
):
    records_df = (
        ingest.zip_csv_scan(spark, data_dir)
        .filter("ano = 2018")
        .select("source_row_number", "contador", "origem")
    )
    assert sorted(records_df.collect()) == [
        (row_number, str(row_number), "x" * 1024) for row_number in range(1, 9001)
    ]
