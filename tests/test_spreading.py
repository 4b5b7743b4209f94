"""Tests that an input table is shuffled into bounded-size partitions only if its files give too little parallelism."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from birthlake.queries import cleaning, inputs, quality
from birthlake.registry import RAW_FIELDS
from birthlake.sources import tables
from tests.support import get_physical_plan


def write_raw_births(data_dir: Path, rows_per_file: list[int]) -> str:
    """Write one file of synthetic raw births per row count, each an archive whose rows alternate between two years."""
    (data_dir / "raw_births.parquet").mkdir(parents=True)
    for index, num_rows in enumerate(rows_per_file):
        row_numbers = range(1, num_rows + 1)
        columns = {
            "source_zip": [f"{index:04}"] * num_rows,
            "source_row_number": list(row_numbers),
            "ano": pa.array([2020 + number % 2 for number in row_numbers], pa.int16()),
            **dict.fromkeys(RAW_FIELDS, pa.nulls(num_rows, pa.string())),
            "peso": [f" {3000 + number % 2} " for number in row_numbers],
        }
        pq.write_table(
            pa.table(columns), data_dir / "raw_births.parquet" / f"part-{index}.parquet"
        )
    return str(data_dir)


def get_partition_sizes(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.fixture
def files(spark) -> int:
    return max(2, spark.sparkContext.defaultParallelism)


@pytest.fixture
def unshuffled(tmp_path, files, monkeypatch):
    """Yield a data directory with `files` files of ten records each, then assert they were read without a shuffle."""
    plans, original_read = [], inputs.spread_records

    def read_and_capture_plan(*args):
        records_df = original_read(*args)
        plans.append(get_physical_plan(records_df))
        return records_df

    monkeypatch.setattr(inputs, "spread_records", read_and_capture_plan)
    yield write_raw_births(tmp_path / "data", [10] * files)
    assert plans and not any("Exchange" in plan for plan in plans)


def test_larger_file_increases_partition_count_not_size(
    spark, tmp_path, files, monkeypatch
):
    small_dir, large_dir = (
        write_raw_births(tmp_path / str(num_rows), [num_rows])
        for num_rows in (20_000, 80_000)
    )
    small_file_bytes = (
        Path(small_dir, "raw_births.parquet", "part-0.parquet").stat().st_size
    )
    monkeypatch.setattr(
        tables, "_SPREAD_BYTES", small_file_bytes // files + 1, raising=False
    )
    small_sizes, large_sizes = (
        get_partition_sizes(inputs.spread_records(spark, path))
        for path in (small_dir, large_dir)
    )
    assert (sum(small_sizes), sum(large_sizes)) == (20_000, 80_000) and max(
        large_sizes
    ) < 1.5 * max(small_sizes)


def test_skewed_input_files_are_repartitioned(spark, tmp_path, files):
    sizes = get_partition_sizes(
        inputs.spread_records(
            spark, write_raw_births(tmp_path, [200_000] + [1] * files)
        )
    )
    assert sum(sizes) == 200_000 + files and max(sizes) <= 2 * sum(sizes) / files


def test_approx_distinct_values_avoids_input_shuffle(spark, unshuffled, files):
    estimates_df = quality.approx_distinct_values(spark, unshuffled).filter(
        "field = 'peso'"
    )
    assert sorted(estimates_df.collect()) == [
        (2020, "peso", 5 * files, 1),
        (2021, "peso", 5 * files, 1),
    ]


def test_field_drift_by_year_avoids_input_shuffle(spark, unshuffled, files):
    drift_df = quality.field_drift_by_year(spark, unshuffled).filter("distance > 0")
    assert drift_df.collect() == [("peso", 2021, 2020, 1, 1, 5 * files, 1.0)]


def test_harmonize_records_avoids_input_shuffle(spark, unshuffled, files, awkward):
    Path(unshuffled, "municipality_cache.parquet").symlink_to(
        f"{awkward.path}/municipality_cache.parquet"
    )
    weight_counts_df = (
        cleaning.harmonize_records(spark, unshuffled).groupBy("peso_int").count()
    )
    assert sorted(weight_counts_df.collect()) == [(3000, 5 * files), (3001, 5 * files)]


def test_normalize_nulls_avoids_input_shuffle(spark, unshuffled, files):
    weight_counts_df = (
        cleaning.normalize_nulls(spark, unshuffled).groupBy("peso").count()
    )
    assert sorted(weight_counts_df.collect()) == [
        ("3000", 5 * files),
        ("3001", 5 * files),
    ]


def test_frequent_values_avoids_input_shuffle(spark, unshuffled, files):
    frequent_df = quality.frequent_values(spark, unshuffled)
    assert sorted(frequent_df.collect()) == [
        ("peso", "3000", 5 * files),
        ("peso", "3001", 5 * files),
    ]


def test_duplicate_records_avoids_input_shuffle(spark, unshuffled, files):
    groups_df = (
        quality.duplicate_records(spark, unshuffled)
        .groupBy("first_zip", "first_row_number", "group_size")
        .count()
    )
    assert sorted(groups_df.collect()) == [
        ("0000", number, 5 * files, 5 * files) for number in (1, 2)
    ]
