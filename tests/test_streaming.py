"""Tests for streaming queries, including recovery from a crash between writing a batch and committing it."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from birthlake.queries import inputs, streams, streams_sql, warehouse_sql
from birthlake.schemas import BIRTHS, FACT_KEY
from birthlake.sources.revisions import RevisedTable
from birthlake.sources.tables import table_path
from birthlake.streaming import running
from birthlake.streaming.archive_ingest import ArchiveIngest
from birthlake.streaming.monitors import IndicatorMonitor, create_quality_monitor
from birthlake.streaming.running import replay_table
from tests.support import archive_path, assert_same_rows, birth, births, make_zip


@pytest.fixture
def crash_then_resume(monkeypatch):
    """Return a helper that runs a stream, crashes it after its second write completes, and restarts it."""

    def run(start_query, target, method_name):
        original_write = getattr(target, method_name)
        calls = []

        def write_then_crash(*args):
            original_write(*args)
            calls.append(method_name)
            if len(calls) == 2:
                raise InterruptedError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(target, method_name, write_then_crash)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_rows_exactly_once_across_batches(spark, tmp_path, files):
    spark.range(60, numPartitions=files).write.parquet(f"{tmp_path}/table")
    batches = []
    stream_df = replay_table(spark, f"{tmp_path}/table")
    running.start(
        stream_df, lambda df, _: batches.append(df.collect()), f"{tmp_path}/progress"
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(60))


def test_stream_respects_batch_bytes_and_state_partitions(spark, tmp_path):
    spark.range(60, numPartitions=5).write.parquet(f"{tmp_path}/table")
    counts_df = (
        replay_table(spark, f"{tmp_path}/table", batch_bytes=1).groupBy("id").count()
    )
    query = running.start(
        counts_df,
        lambda df, _: df.collect(),
        f"{tmp_path}/progress",
        state_partitions=3,
    )
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numShufflePartitions
        for progress in query.recentProgress
    ] == [3] * 5
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_streaming_load_keys_match_batch_load(spark, data):
    columns = (
        "ano, run_id, source_row_number, {}, source_zip, codmunres_std, sexo, peso_int"
    )
    result_df = streams.stream_fact_load(spark, data.path)
    expected_keys_sql = f"SELECT ano, run_id, source_row_number, is_new FROM ({warehouse_sql.LOADED_ROWS_BY_ORIGIN})"
    data.assert_matches(result_df.select(*FACT_KEY, "is_new"), expected_keys_sql)
    allowed_rows = data.sql(
        f"SELECT {columns.format('false')} FROM fact_births "
        f"UNION ALL SELECT {columns.format('true')} FROM ({warehouse_sql.LOADABLE_ROWS})"
    )
    assert set(map(tuple, result_df.collect())) <= set(allowed_rows)


def test_indicator_monitor_resumes_without_double_counting(
    spark, awkward, tmp_path, crash_then_resume
):
    staged_df = replay_table(
        spark, table_path(awkward.path, "staged_births"), batches=4
    )
    monitor = IndicatorMonitor(staged_df, f"{tmp_path}/rates")
    crash_then_resume(monitor.start, RevisedTable, "add")
    awkward.assert_matches(monitor.current(), streams_sql.STREAM_MONTHLY_INDICATORS)


def test_quality_monitor_resumes_without_double_counting(
    spark, awkward, tmp_path, crash_then_resume
):
    records_df = replay_table(spark, table_path(awkward.path, "raw_births"), batches=4)
    monitor = create_quality_monitor(
        records_df, inputs.places(spark, awkward.path), f"{tmp_path}/counters"
    )
    crash_then_resume(monitor.start, RevisedTable, "add")
    awkward.assert_matches(monitor.current(), streams_sql.STREAM_QUALITY_COUNTERS)


def test_monthly_indicators_include_late_records_and_ignore_late_duplicates(
    spark, tmp_path
):
    old = birth(1, dtnasc_iso=date(2013, 1, 5), semagestac=30)
    recent = birth(2, dtnasc_iso=date(2023, 1, 5))
    (tmp_path / "landing").mkdir()
    monitor = IndicatorMonitor(
        spark.readStream.schema(BIRTHS).parquet(f"{tmp_path}/landing"),
        f"{tmp_path}/rates",
    )
    for batch, expected in [
        ([old, recent], (1, 100.0)),
        ([old, birth(3, dtnasc_iso=date(2013, 1, 9))], (2, 50.0)),
    ]:
        births(spark, batch).write.mode("append").parquet(f"{tmp_path}/landing")
        monitor.start().awaitTermination()
        old_month_df = monitor.current().filter("mes_ref = '2013-01-01'")
        assert old_month_df.select(
            "total_nascimentos", "indice_prematuridade_pct"
        ).collect() == [expected]


def test_archive_ingest_harmonizes_new_archives_exactly_once(
    spark, awkward, tmp_path, crash_then_resume
):
    def write_archive(year, name, content):
        (tmp_path / f"raw/{year}").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"raw/{year}/BIRTHS_{name}_csv.zip").write_bytes(content)

    def start_query():
        return ingest.watch(f"{tmp_path}/raw")

    ingest = ArchiveIngest(
        spark, f"{tmp_path}/ingest", inputs.places(spark, awkward.path), compact_every=2
    )
    write_archive(2020, "a", make_zip({"a.csv": "PESO\n1000\n2000\n"}))
    write_archive(2020, "broken", b"not an archive")
    write_archive(2020, "empty", b"")
    crash_then_resume(start_query, RevisedTable, "add")
    write_archive(2031, "a", make_zip({"a.csv": "NEW,peso\nx,3000\n"}))
    write_archive(2012, "a", make_zip({"a.csv": "PESO\n4000\n"}))
    start_query().awaitTermination()
    assert_same_rows(
        ingest.harmonized().select("year", "peso_int", "missing_count").collect(),
        [(2020, 1000, 67), (2020, 2000, 67), (2031, 3000, 67)],
    )
    write_archive(2021, "empty", b"")
    start_query().awaitTermination()
    skipped_paths = sorted(row.path for row in ingest.skipped_archives().collect())
    assert skipped_paths == [
        archive_path(2020, "broken"),
        archive_path(2020, "empty"),
        archive_path(2021, "empty"),
    ]
