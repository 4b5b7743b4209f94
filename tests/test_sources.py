"""Tests for sources and sinks: block splitting, file listing, CSV round trips, table revisions and JDBC."""

import csv
import gzip
import io
import os
from dataclasses import replace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from birthlake.functions.documents import parse_document
from birthlake.queries import inputs
from birthlake.registry import STUDY_YEARS, YearRange
from birthlake.schemas import build_string_schema
from birthlake.sources.archives import (
    RECORD_LIMIT_SETTING,
    Unpacked,
    check_integrity,
    to_column_names,
    inspect_archives,
    resolve_header,
    scan_records,
)
from birthlake.sources.database import (
    PASSWORD_ENV_VAR,
    URL_SETTING,
    ExternalFactTable,
    get_configured_table,
)
from birthlake.sources.downloads import (
    ARCHIVE_NAME_SETTING,
    INLINE_LIMIT_SETTING,
    list_archives,
    read_folder,
    select_archives,
)
from birthlake.sources.municipalities import read_payload_files, update_snapshot
from birthlake.sources.revisions import RevisedTable
from birthlake.sources.zipped_csv import (
    CORRUPT_ARCHIVE_ERRORS,
    find_first_corrupt_member,
    open_member,
    parse_columns,
    parse_records,
)
from birthlake.storage import Intermediates, materialize, store_table
from tests.awkward_tables import raw_files
from tests.support import (
    archive_path,
    assert_same_rows,
    birth,
    births,
    make_file_table,
    get_physical_plan,
    make_corrupt_zip,
    make_zip,
)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    text=st.text('"";;,\n\r a', min_size=1, max_size=60), block_bytes=st.integers(1, 20)
)
def test_block_records_match_sequential_read(text, block_bytes):
    member = open_member(io.BytesIO(make_zip({"a.csv": text})), block_bytes)
    header, *lines = csv.reader(
        io.StringIO(text, newline=""), delimiter=member.delimiter
    )
    blocks = [
        (block.record_count, parse_records(block.text, member.delimiter))
        for block in member.blocks
    ]
    assert member.header == [name.strip().upper() for name in header]
    assert [record for _, records in blocks for record in records] == [
        line for line in lines if line
    ]
    assert all(count == len(records) for count, records in blocks)


@settings(max_examples=3000, deadline=None, database=None)
@given(
    text=st.text('"";;\n\n\r \0\\é', min_size=1, max_size=40), width=st.integers(1, 3)
)
@example(text='"\r', width=2)
def test_columnar_block_parsing_matches_sequential_read(text, width):
    actual_records = []
    for block in open_member(io.BytesIO(make_zip({"a.csv": "HEADER\n" + text}))).blocks:
        table, ragged_rows = parse_columns(block.text, ";", width)
        records = [list(row.values()) for row in table.to_pylist()]
        for index, record in zip(
            ragged_rows,
            parse_records(b"\n".join(ragged_rows.values()), ";"),
            strict=True,
        ):
            records.insert(index, record)
        actual_records += records
    assert actual_records == [
        line
        for line in csv.reader(io.StringIO(text, newline=""), delimiter=";")
        if line
    ]


@settings(max_examples=2000, deadline=None, database=None)
@given(
    changes=st.lists(
        st.tuples(st.integers(0, 10_000), st.integers(0, 255)), min_size=1, max_size=4
    )
)
def test_corrupt_archive_raises_known_error_or_preserves_record_count(changes):
    # Corrupt the archive on purpose by overwriting random bytes.
    content = bytearray(make_zip({"é.txt": "note", "a.csv": "A;B\n" + "1;2\n" * 20}))
    for offset, value in changes:
        content[offset % len(content)] = value
    try:
        find_first_corrupt_member(io.BytesIO(content))
        blocks = list(open_member(io.BytesIO(content)).blocks)
    except CORRUPT_ARCHIVE_ERRORS:
        return
    assert sum(block.record_count for block in blocks) == 20


def make_numbered_archive(spark, num_records):
    text = "N;NOTE\n" + "".join(
        f'{number};"line\nbreak"\n\n' for number in range(1, num_records + 1)
    )
    return select_archives(
        make_file_table(spark, {archive_path(2020): make_zip({"a.csv": text})})
    )


def test_large_archive_is_parsed_in_parallel_and_preserves_row_numbers(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records_df = scan_records(
        make_numbered_archive(spark, 20_000), ["N"], block_bytes=2000
    )
    rows = records_df.select(
        "source_row_number", "n", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted((row.source_row_number, row.n) for row in rows) == [
        (n, str(n)) for n in range(1, 20_001)
    ]
    assert len({row.task for row in rows}) == 8


def test_ragged_rows_in_large_block_preserve_row_numbers(spark):
    lines = [
        [str(number), "é\nx", "third", "surplus"][: number % 7 + 1]
        for number in range(1, 9001)
    ]
    text = "N;B;C\r\n" + "".join(
        ";".join(f'"{value}"' for value in line) + "\r\n\r\n" for line in lines
    )
    archives_df = select_archives(
        make_file_table(spark, {archive_path(2020): make_zip({"a.csv": text})})
    )
    records_df = scan_records(archives_df, ["C", "OTHER", "N", "B"]).select(
        "source_row_number", "other", "n", "b", "c"
    )
    assert_same_rows(
        records_df.collect(),
        [(int(line[0]), None, *[*line, None, None][:3]) for line in lines],
    )


def test_delimiter_detection_uses_entire_header_line():
    member = open_member(
        io.BytesIO(make_zip({"a.csv": "A" + " " * 600_000 + ",B\n1,2\n"}))
    )
    assert (member.delimiter, member.header) == (",", ["A", "B"])


def test_resolves_all_columns_of_wide_header(spark):
    names = [f"C{number}" for number in range(10_050)]
    archives_df = select_archives(
        make_file_table(
            spark, {archive_path(2020): make_zip({"a.csv": ";".join(names)})}
        )
    )
    assert resolve_header(inspect_archives(archives_df)) == names


def test_corruption_detected_late_discards_earlier_blocks(spark, configure):
    lines = "N\n" + "1234567\n" * 20_000
    files = {
        archive_path(2020, "checksum"): make_corrupt_zip(
            {"a.csv": lines + "last"}, "last"
        ),
        archive_path(2020, "open_quote"): make_zip({"a.csv": f'{lines}"{lines}'}),
        archive_path(2020, "long_value"): make_zip(
            {"a.csv": f'N\n"{lines[:40_000]}"\n'}
        ),
    }
    configure({RECORD_LIMIT_SETTING: "50000"})
    with Intermediates(spark) as intermediates:
        unpacked = Unpacked.of(
            select_archives(make_file_table(spark, files)),
            intermediates,
            block_bytes=5000,
        )
        assert [row.n for row in unpacked.records(["N"]).collect()] == [lines[:40_000]]
        checksum_error, open_quote_error = (
            row.problem for row in sorted(unpacked.unusable().collect())
        )
    assert "CRC" in checksum_error and "quote" in open_quote_error


def test_parse_json_strict_requires_single_complete_value(spark):
    # All but the first two are deliberately malformed to break out of the envelope the parser wraps them in.
    suffixes = [
        "",
        " \n",
        '], "x": [1',
        '], "x": [',
        '], "documents": [',
        '], "complete": true}',
        "]}}",
        ",{}",
        "x",
    ]
    bodies_df = spark.createDataFrame(
        [('{"year": 2020}' + suffix,) for suffix in suffixes], "body string"
    )
    years_df = bodies_df.select(
        parse_document(F.col("body"), "struct<year: int>")["year"]
    )
    assert [year for year, in years_df.collect()] == [2020, 2020] + [None] * 7


def test_header_names_never_collide_with_derived_columns():
    assert to_column_names(["PESO", "YEAR", "YEAR_RAW", "ANO"]) == [
        "peso",
        "year_raw",
        "year_raw_raw",
        "ano_raw",
    ]


@pytest.mark.parametrize("bounds", [(2012, 2020), (2020, 2019), (2013, 2012)])
def test_invalid_year_ranges_are_rejected(bounds):
    with pytest.raises(ValueError):
        YearRange(*bounds)


def test_listing_fails_without_archives(spark):
    with pytest.raises(FileNotFoundError):
        list_archives(make_file_table(spark, {archive_path(2024): b""}), STUDY_YEARS)


def test_directory_listing_handles_empty_files_and_special_characters(
    spark, tmp_path, configure
):
    raw_dir = tmp_path / "raw data+1"
    for name, content in {
        "2020/BIRTHS_é 1_csv.zip": b"abc",
        "2020/BIRTHS_a b%20_csv.zip": b"",
        "2021/x.zip": b"x",
    }.items():
        (raw_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / name).write_bytes(content)
    files_df = read_folder(spark, str(raw_dir))
    assert_same_rows(
        list_archives(files_df, STUDY_YEARS).collect(),
        [
            (archive_path(2020, "a b%20"), 2020, 0, 1),
            (archive_path(2020, "é 1"), 2020, 3, 2),
        ],
    )
    configure({ARCHIVE_NAME_SETTING: "x*.zip"})
    assert [row.path for row in list_archives(files_df, STUDY_YEARS).collect()] == [
        "data/raw/2021/x.zip"
    ]


def test_uncommitted_revision_is_ignored_and_overwritten(spark, tmp_path):
    table = RevisedTable(spark, str(tmp_path), build_string_schema(["key", "value"]))
    table.add(spark.createDataFrame([("a", "1"), ("b", "1")], table.schema))
    spark.createDataFrame([("a", "unfinished")], table.schema).write.parquet(
        f"{tmp_path}/revision=1"
    )
    assert_same_rows(table.newest().collect(), [("a", "1"), ("b", "1")])
    table.add(spark.createDataFrame([("b", "2")], table.schema))
    assert_same_rows(table.merged(["key"]).collect(), [("a", "1"), ("b", "2")])


def test_upsert_compacts_old_revisions_to_limit_read_amplification(spark, tmp_path):
    table = RevisedTable(
        spark, str(tmp_path), build_string_schema(["key", "value"]), carry_over_every=2
    )
    for revision, key in [(0, "a"), (1, "b"), (2, "a"), (2, "a"), (3, "c")]:
        table.upsert(
            spark.createDataFrame([(key, str(revision))], table.schema),
            ["key"],
            revision,
        )
    assert_same_rows(
        table.merged(["key"]).collect(), [("a", "2"), ("b", "1"), ("c", "3")]
    )
    assert {file.split("/")[-2] for file in table.merged(["key"]).inputFiles()} == {
        "revision=2",
        "revision=3",
    }


def test_store_table_only_overwrites_previous_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            store_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
    assert [
        store_table(spark.range(size), str(tmp_path / "out")).count() for size in (3, 2)
    ] == [3, 2]


def test_store_table_detects_unrelated_file_after_many_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "birthlake.storage.child_names", lambda *_: ["part-0"] * 6000 + ["notes.txt"]
    )
    with pytest.raises(FileExistsError, match="notes.txt"):
        store_table(spark.range(1), str(tmp_path))


def test_advance_retains_only_latest_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("birthlake.storage.shared_root", lambda _: str(tmp_path))
    with Intermediates(spark) as intermediates:
        state_df = intermediates.advance(
            intermediates.advance(spark.range(3)).filter("id > 0")
        )
        assert (state_df.count(), len(list(tmp_path.iterdir()))) == (2, 1)
    assert not list(tmp_path.iterdir())


def test_appended_revisions_are_read_from_compacted_files(spark, tmp_path):
    table = RevisedTable(
        spark, str(tmp_path), build_string_schema(["value"]), carry_over_every=3
    )
    for value in "abcd":
        table.add(spark.range(1, numPartitions=1).select(F.lit(value).alias("value")))
        table.compact()
    assert sorted(row.value for row in table.appended().collect()) == list("abcd")
    assert len(table.appended().inputFiles()) == 2


def test_in_place_reads_of_large_archives_match_inline_reads(
    spark, awkward, tmp_path, configure
):
    for path, content in raw_files().items():
        (tmp_path / "a b%" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "a b%" / path).write_bytes(content)
    configure(
        {INLINE_LIMIT_SETTING: "0", "spark.sql.sources.binaryFile.maxLength": "0"}
    )
    in_place_df = select_archives(read_folder(spark, f"{tmp_path}/a b%/data/raw"))
    inline_df = select_archives(inputs.files(spark, awkward.path))
    for scan in (
        inspect_archives,
        check_integrity,
        lambda archives_df: scan_records(archives_df, ["PESO", "A"]),
    ):
        assert_same_rows(scan(in_place_df).collect(), scan(inline_df).collect())


def test_municipality_snapshot_ignores_invalid_and_stale_fetches(spark, tmp_path):
    def refresh(*fetches, initial=None):
        fetches_df = spark.createDataFrame(fetches, "fetch_id bigint, body binary")
        return [
            row.municipio
            for row in update_snapshot(
                spark, str(tmp_path / "list"), fetches_df, initial
            ).collect()
        ]

    with pytest.raises(FileNotFoundError):
        refresh((1, b"[]"))
    fallback_df = update_snapshot(
        spark,
        str(tmp_path / "other"),
        spark.createDataFrame([(0, b'[{"nome": "old"}]')], ["fetch_id", "body"]),
    )
    assert refresh((1, b"[]"), initial=fallback_df) == ["old"]
    assert refresh(
        (2, b'[{"nome": "a"}, {"nome": "b"}]'),
        (3, b'[{"nome": "c"}]'),
        initial=fallback_df,
    ) == ["c"]
    assert refresh(
        (4, b'[{"nome": "d"}, {"no'),
        (5, None),
        (2, b'[{"nome": "a"}]'),
        initial=fallback_df,
    ) == ["c"]


def test_snapshot_uses_most_recently_modified_payload_file(spark, tmp_path):
    (tmp_path / "saved").mkdir()
    for name, body, mtime in [
        ("z.json", b'[{"nome": "old"}]', 1000),
        ("a.json.gz", gzip.compress(b'[{"nome": "new"}]'), 2000),
    ]:
        (tmp_path / "saved" / name).write_bytes(body)
        os.utime(tmp_path / "saved" / name, (mtime, mtime))
    snapshot_df = update_snapshot(
        spark,
        str(tmp_path / "list"),
        read_payload_files(spark, str(tmp_path / "saved")),
    )
    assert [row.municipio for row in snapshot_df.collect()] == ["new"]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_republish_inserts_only_new_keys_and_preserves_values(spark, awkward):
    external_table = get_configured_table(spark, or_embedded=True)
    fact_df = spark.read.parquet(f"{awkward.path}/fact_births.parquet")
    external_table.publish(fact_df.filter("ano < 2022"))
    external_table.publish(fact_df)
    external_table.publish(fact_df)
    assert_same_rows(external_table.read().collect(), fact_df.collect())


def test_publish_recovers_when_task_retry_reinserts_committed_rows(spark, monkeypatch):
    external_table = get_configured_table(spark, or_embedded=True)
    original_append = ExternalFactTable._append
    calls = []

    def append_with_duplicate(self, df):
        calls.append(df)
        if len(calls) == 2:
            original_append(self, births(spark, [birth(1)]))
            original_append(self, births(spark, [birth(1)]))
        original_append(self, df)

    monkeypatch.setattr(ExternalFactTable, "_append", append_with_duplicate)
    external_table.publish(births(spark, map(birth, range(1, 20))))
    assert sorted(
        row.source_row_number for row in external_table.read().collect()
    ) == list(range(1, 20))


def test_password_is_not_exposed_in_repr_or_plan(spark, monkeypatch):
    with pytest.raises(ValueError, match=URL_SETTING):
        get_configured_table(spark)
    # Dummy password for this test.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up-password")
    external_table = get_configured_table(spark, or_embedded=True)
    external_table.publish(births(spark, [birth(1)]))
    assert external_table.options["password"] == "made-up-password"
    assert "made-up-password" not in repr(external_table) + get_physical_plan(
        external_table.read()
    )
