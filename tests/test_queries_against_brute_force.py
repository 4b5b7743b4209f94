"""Tests comparing ZIP and gzip queries with a plain Python reference, since SQL cannot read these inputs."""

from datetime import UTC

from birthlake.queries import cleaning_sql, ingest, quality, quality_sql, streams
from birthlake.queries.inputs_sql import BIRTH_MONTH, COUNTS_AND_RATES
from birthlake.registry import RAW_FIELDS
from birthlake.schemas import DERIVED
from tests import plain_python
from tests.support import assert_same_rows


def get_study_archives(dataset):
    return plain_python.archives(dataset, 2013, 2023)


def build_tables_with_latest_municipalities(dataset, folder):
    cache_rows = [
        {
            "line_no": position,
            "ibge7": ibge7,
            "ibge6": ibge6,
            "municipio": name,
            "uf": state,
            "mesorregiao": "",
            "microrregiao": "",
        }
        for _, position, ibge7, ibge6, name, state, *_ in plain_python.get_latest_snapshot(
            dataset
        )
    ]
    return plain_python.build_raw_dataset(
        get_study_archives(dataset), cache_rows, folder
    )


def build_derived_columns_query(*excluded):
    columns = ", ".join(name for name in DERIVED.names if name not in excluded)
    return f"SELECT {columns} FROM ({cleaning_sql.HARMONIZED_ROWS})"


def test_file_inventory(spark, data):
    expected = [
        (a.path, a.year, a.size, position)
        for position, a in enumerate(get_study_archives(data), start=1)
    ]
    assert_same_rows(ingest.file_inventory(spark, data.path).collect(), expected)


def test_file_layouts(spark, data):
    usable = [a for a in plain_python.archives(data) if a.member]
    expected = [
        (a.path, a.year, a.member, a.delimiter, a.header, len(set(a.header)))
        for a in usable
    ]
    assert_same_rows(ingest.file_layouts(spark, data.path).collect(), expected)


def test_unusable_archives(spark, data):
    actual = ingest.unusable_archives(spark, data.path).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(a.path, a.year) for a in plain_python.archives(data) if not a.member],
    )
    assert all(row.problem for row in actual)


def test_archive_integrity(spark, data):
    expected = [
        (
            a.path,
            a.year,
            "ok" if a.opens and not a.bad_member else "corrupted",
            a.bad_member,
        )
        for a in plain_python.archives(data)
    ]
    assert_same_rows(quality.archive_integrity(spark, data.path).collect(), expected)


def test_union_columns(spark, data):
    usable = [a for a in get_study_archives(data) if a.member]
    expected = []
    for position, column in enumerate(plain_python.header_union(usable), start=1):
        matching = [a for a in usable if column in a.header]
        expected.append(
            (
                column,
                position,
                matching[0].path,
                len(matching),
                matching[0].year,
                matching[-1].year,
                matching == usable,
            )
        )
    assert_same_rows(ingest.union_columns(spark, data.path).collect(), expected)


def test_zip_csv_scan(spark, data):
    expected = plain_python.numbered_records(
        plain_python.archives(data), list(RAW_FIELDS)
    )
    assert_same_rows(ingest.zip_csv_scan(spark, data.path).collect(), expected)


def test_flatten_municipalities(spark, data):
    assert_same_rows(
        ingest.flatten_municipalities(spark, data.path).collect(),
        plain_python.flatten_municipality_payloads(data),
    )


def test_refresh_snapshot(spark, data):
    expected = [
        (position, fetch_id, *rest)
        for fetch_id, position, *rest in plain_python.get_latest_snapshot(data)
    ]
    assert_same_rows(ingest.refresh_snapshot(spark, data.path).collect(), expected)


def test_harmonize_archives(spark, data, tmp_path):
    actual_df = ingest.harmonize_archives(spark, data.path)
    assert actual_df.schema == DERIVED
    assert actual_df.select("run_id").distinct().count() == 1
    excluded = ("run_id", "missing_count")
    build_tables_with_latest_municipalities(data, tmp_path).assert_matches(
        actual_df.drop(*excluded), build_derived_columns_query(*excluded)
    )

    archives = get_study_archives(data)
    records = plain_python.numbered_records(
        archives, plain_python.header_union(archives)
    )
    missing_counts = [
        (path, row_number, sum(map(plain_python.is_missing, values)))
        for path, row_number, _, *values in records
    ]
    assert_same_rows(
        actual_df.select("source_zip", "source_row_number", "missing_count").collect(),
        missing_counts,
    )


def test_harmonize_run_log(spark, data, tmp_path):
    raw_dataset = build_tables_with_latest_municipalities(data, tmp_path)
    first_run, second_run = sorted(ingest.harmonize_run_log(spark, data.path).collect())
    for run, end_year in [(first_run, 2018), (second_run, 2023)]:
        usable = [a for a in plain_python.archives(data, 2013, end_year) if a.member]
        subquery = f"{build_derived_columns_query('run_id')} WHERE year <= {end_year}"
        [(row_count, invalid_count)] = raw_dataset.sql(
            f"SELECT count(*), count(*) - count(codestab_std) FROM ({subquery})"
        )
        assert (run.start_year, run.end_year, run.etl_version) == (
            2013,
            end_year,
            "1.0.0",
        )
        assert run.is_latest == (run is second_run)
        assert (run.files_processed, run.rows_read, run.rows_written) == (
            len(usable),
            row_count,
            row_count,
        )
        assert (run.invalid_codestab, run.total_columns) == (
            invalid_count,
            23 + len(plain_python.header_union(usable)),
        )
        assert run.run_id == run.started_at.astimezone(UTC).strftime("%Y%m%dT%H%M%SZ")
    assert (
        first_run.started_at
        < first_run.finished_at
        <= second_run.started_at
        < second_run.finished_at
    )


def test_archives_to_indicators(spark, data, tmp_path):
    expected_sql = f"""
        SELECT {BIRTH_MONTH} AS mes_ref, {COUNTS_AND_RATES}
        FROM ({cleaning_sql.TYPED_STAGING_ROWS})
        WHERE dtnasc_iso IS NOT NULL AND NOT cast_failed AND coalesce(semagestac, 0) BETWEEN 0 AND 60
          AND length(coalesce(consultas, '')) <= 2
          AND regexp_full_match(coalesce(codmunres_uf, 'SP'), '[A-Z][A-Z]')
          AND regexp_full_match(coalesce(codmunnasc_uf, 'SP'), '[A-Z][A-Z]')
        GROUP BY mes_ref
    """
    build_tables_with_latest_municipalities(data, tmp_path).assert_matches(
        ingest.archives_to_indicators(spark, data.path), expected_sql
    )


def test_stream_archive_ingest(spark, data, tmp_path):
    raw_dataset = plain_python.build_raw_dataset(
        plain_python.archives(data, 2013), data.rows("municipality_cache"), tmp_path
    )
    actual_df = streams.stream_archive_ingest(spark, data.path)
    raw_dataset.assert_matches(
        actual_df.drop("run_id"), build_derived_columns_query("run_id")
    )
    assert (
        actual_df.select("source_zip", "run_id").distinct().count()
        == actual_df.select("source_zip").distinct().count()
    )


def test_reconcile_rows_by_year(spark, data):
    def build_expected_row(year, archives):
        raw_count = sum(len(a.records) for a in archives)
        written_count = sum(len(a.records) for a in archives if 2013 <= a.year <= 2023)
        return (
            year,
            len(archives),
            sum(not a.member for a in archives),
            raw_count,
            written_count,
            written_count - raw_count,
            written_count == raw_count,
        )

    archives = plain_python.archives(data)
    yearly_rows = [
        build_expected_row(year, [a for a in archives if a.year == year])
        for year in {a.year for a in archives}
    ]
    assert_same_rows(
        quality.reconcile_rows_by_year(spark, data.path).collect(),
        [*yearly_rows, build_expected_row(None, archives)],
    )


def test_integrity_report(spark, data):
    archives = plain_python.archives(data)
    raw_count, written_count = (
        sum(len(a.records) for a in group)
        for group in (archives, get_study_archives(data))
    )
    corrupt_count = sum(not a.opens or bool(a.bad_member) for a in archives)
    [download_totals] = data.sql(quality_sql.DOWNLOAD_TOTALS)
    expected = (
        raw_count,
        written_count,
        written_count - raw_count,
        raw_count == written_count,
        raw_count != written_count,
        len(archives),
        corrupt_count,
        *download_totals,
    )
    assert_same_rows(quality.integrity_report(spark, data.path).collect(), [expected])
