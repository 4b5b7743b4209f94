"""Integration tests for the batch jobs and CLI, using synthetic files on the local filesystem."""

import json
import re
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from birthlake import cli
from birthlake.operators.harmonize import CleaningRules, harmonize
from birthlake.operators.raw_profiles import count_parsing_losses
from birthlake.plans.audit import audit
from birthlake.plans.harmonize import (
    HarmonizeJob,
    ProcessedFolder,
    RawInputs,
    UnusableArchiveError,
)
from birthlake.plans.staging import load_staging_table, write_staging_csv
from birthlake.registry import Measure, YearRange
from birthlake.schemas import DERIVED
from birthlake.sources import zipped_csv
from birthlake.sources.manifests import read_manifest_files
from tests.support import (
    REJECT_ANCIENT_DATES_CONF,
    archive_path,
    assert_same_rows,
    births,
    inject_write_failure,
    get_physical_plan,
    make_zip,
)

MUNICIPALITIES = [
    {
        "id": 3509502,
        "nome": "Campinas",
        "microrregiao": {"mesorregiao": {"UF": {"sigla": "SP"}}},
    }
]
MANIFEST_ENTRIES = [
    {"saved_as": archive_path(2020, name).replace("/", "\\"), "status": "ok"}
    for name in "acd"
]

SOURCE_FILES = {
    "raw/2019/BIRTHS_a_csv.zip": make_zip(
        {"a.csv": "dtnasc,PESO,CODMUNRES\n01122019,2400,3509502\n02122019, NA ,1\n"}
    ),
    "raw/2020/BIRTHS_a_csv.zip": make_zip(
        {"a.csv": "SEMAGESTAC;DTNASC;CODESTAB\n36;31122019;123\n99;01012020;0\n"}
    ),
    "raw/2020/BIRTHS_b_csv.zip": make_zip(
        {"b.csv": "DTNASC;SEMAGESTAC\n05012020;40\n06012020;40s\n"}
    ),
    "raw/2020/BIRTHS_c_csv.zip": b"",
    "places/list.json": json.dumps(MUNICIPALITIES).encode(),
    "manifests/whole.json": json.dumps({"files": MANIFEST_ENTRIES}, indent=2).encode(),
    "manifests/cut_off.json": b'{"files": [',
}


@pytest.fixture
def root(tmp_path) -> Path:
    for relative_path, content in SOURCE_FILES.items():
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).write_bytes(content)
    return tmp_path


@pytest.fixture
def raw(spark, root) -> RawInputs:
    return RawInputs.from_folders(spark, f"{root}/raw", f"{root}/places")


@pytest.fixture
def processed(spark, root) -> ProcessedFolder:
    return ProcessedFolder(spark, f"{root}/processed")


def read_output_lines(folder: str | Path) -> list[str]:
    return [
        line
        for file in sorted(Path(folder).glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def test_harmonize_writes_table_and_metadata(raw, processed):
    HarmonizeJob().run(raw, processed, run_id="chosen")
    raw_columns = ["dtnasc", "peso", "codmunres", "semagestac", "codestab"]
    assert processed.read().columns == raw_columns + DERIVED.names
    row = processed.read().filter("year = 2019 AND source_row_number = 1").first()
    assert (row.run_id, row.codmunres_nome, row.peso_int, row.missing_count) == (
        "chosen",
        "Campinas",
        2400,
        2,
    )

    assert (
        json.loads(Path(processed.columns).read_text())["columns_raw_harmonized"]
        == raw_columns
    )
    assert read_output_lines(processed.codebook)[:2] == [
        "variable,code,label,is_missing",
        "SEXO,0,Ignorado,1",
    ]
    assert [
        json.loads(line)["path"]
        for line in read_output_lines(processed.skipped_archives)
    ] == [archive_path(2020, "c")]
    summary, latest_summary = (
        json.loads(Path(processed.log.folder, name).read_text())
        for name in ("run_chosen.json", "latest.json")
    )
    assert summary == latest_summary
    assert (
        summary["rows_written"],
        summary["invalid_codestab"],
        summary["files_skipped"],
    ) == (6, 5, 1)
    assert (summary["paths"]["raw"], summary["paths"]["table"]) == (
        raw.location,
        f"{processed.table}/revision=0",
    )
    assert re.search(
        r"PartitionFilters: \[.*year#\d+ = 2019",
        get_physical_plan(processed.read().filter("year = 2019")),
    )


def test_failed_runs_leave_run_log_and_table_unchanged(raw, processed):
    HarmonizeJob(YearRange(2019, 2019), strict=True).run(raw, processed)
    for job, expected_error in [
        (HarmonizeJob(), FileExistsError),
        (HarmonizeJob(overwrite=True, strict=True), UnusableArchiveError),
        (HarmonizeJob(YearRange(2021), overwrite=True), FileNotFoundError),
    ]:
        with pytest.raises(expected_error):
            job.run(raw, processed)
    with pytest.raises(ValueError, match="run id"):
        HarmonizeJob(overwrite=True).run(raw, processed, run_id="../elsewhere")
    assert processed.log.history().count() == 1
    assert processed.read().count() == 2


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        (lambda df: inject_write_failure(df, 2), "ANCIENT"),
        (lambda df: df.limit(1), "1 rows"),
    ],
)
def test_write_failure_or_row_loss_preserves_existing_table(
    raw, processed, monkeypatch, configure, fault, message
):
    configure(REJECT_ANCIENT_DATES_CONF)
    HarmonizeJob(YearRange(2019, 2019)).run(raw, processed)
    with monkeypatch.context() as patch, pytest.raises(Exception, match=message):
        patch.setattr(
            "birthlake.plans.harmonize.harmonize", lambda *args: fault(harmonize(*args))
        )
        HarmonizeJob(overwrite=True).run(raw, processed)
    assert processed.read().count() == processed.log.latest().first().rows_written == 2
    HarmonizeJob(overwrite=True).run(raw, processed)
    assert processed.read().count() == 6


def test_harmonize_and_audit_each_decompress_archives_once(
    spark, root, raw, processed, monkeypatch
):
    open_count = spark.sparkContext.accumulator(0)

    class CountingZipFile(zipfile.ZipFile):
        def open(self, *args):
            open_count.add(1)
            return super().open(*args)

    monkeypatch.setattr(
        zipped_csv,
        "zipfile",
        SimpleNamespace(ZipFile=CountingZipFile, BadZipFile=zipfile.BadZipFile),
    )
    HarmonizeJob().run(raw, processed)
    assert open_count.value == 3
    audit(
        raw, processed, read_manifest_files(spark, f"{root}/manifests"), f"{root}/audit"
    )
    assert open_count.value == 6


def test_harmonize_accepts_custom_columns_and_rules(raw, processed):
    rules = CleaningRules(measures={"peso": Measure(2500, 6000, "int")})
    run = HarmonizeJob(header=["peso", "extra"], rules=rules).run(raw, processed)
    assert (run.rows_read, run.total_columns) == (6, 25)
    assert_same_rows(
        processed.read().select("peso", "peso_int", "missing_count").collect(),
        [("2400", None, 1), *[(None, None, 2)] * 5],
    )


def test_harmonize_accepts_municipality_csv_instead_of_api_payloads(
    spark, root, processed
):
    lines = [
        "ibge7,ibge6,municipio,uf,mesorregiao,microrregiao",
        "3509502,350950,Old,RJ,,",
        "3509502,350950,New,SP,,",
    ]
    (root / "places.csv").write_text("\r\n".join(lines))
    HarmonizeJob().run(
        RawInputs.from_folders(spark, f"{root}/raw", places_csv=f"{root}/places.csv"),
        processed,
    )
    assert processed.read().select(
        "codmunres_nome", "codmunres_uf"
    ).dropna().collect() == [("New", "SP")]


def test_year_range_with_only_unusable_archives_writes_empty_table(
    spark, root, processed
):
    (root / "raw/2022").mkdir()
    (root / "raw/2022/BIRTHS_a_csv.zip").write_bytes(b"not an archive")
    run = HarmonizeJob(YearRange(2022)).run(
        RawInputs.from_folders(spark, f"{root}/raw", f"{root}/places"), processed
    )
    assert (run.files_processed, run.rows_written, processed.read().columns) == (
        0,
        0,
        DERIVED.names,
    )


def test_staging_fills_missing_columns_and_reports_cast_failures(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "YEAR,SOURCE_ZIP,SOURCE_ROW_NUMBER,SEMAGESTAC,DTNASC_ISO,OTHER\r\n"
        "2020,a,1,036,2020-01-02,x\r\n"
        "2020,a,2,38s,2020-1-2,x\r\n"
    )
    for _ in range(2):
        assert (
            write_staging_csv(spark, f"{tmp_path}/in.csv", f"{tmp_path}/staging") == 2
        )
    typed_df = load_staging_table(
        spark, f"{tmp_path}/staging", f"{tmp_path}/table", f"{tmp_path}/failures"
    )
    assert_same_rows(
        typed_df.select("ano", "semagestac", "sexo", "cast_failed").collect(),
        [(2020, 36, None, False), (2020, None, None, True)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/failures").collect(),
        [("a", 2, "semagestac", "38s"), ("a", 2, "dtnasc_iso", "2020-1-2")],
    )


def test_audit_requires_inputs_and_reports_all_injected_faults(
    spark, root, raw, processed
):
    manifests_df = read_manifest_files(spark, f"{root}/manifests")
    with pytest.raises(FileNotFoundError, match="harmonized"):
        audit(raw, processed, manifests_df, f"{root}/audit")
    HarmonizeJob(YearRange(2019, 2019)).run(raw, processed)
    with pytest.raises(FileNotFoundError, match="manifests"):
        audit(raw, processed, manifests_df.limit(0), f"{root}/audit")
    with pytest.raises(FileNotFoundError, match="archives"):
        audit(raw, processed, manifests_df, f"{root}/audit", years=YearRange(2030))
    assert audit(
        raw, processed, manifests_df, f"{root}/audit", years=YearRange(2019, 2019)
    )["row_counts"]["exact_match"]

    audit(raw, processed, manifests_df, f"{root}/audit")
    report = json.loads((root / "audit/report.json").read_text())
    assert report["conclusion"] == {
        "etl_lost_rows": True,
        "corrupted_archives": 1,
        "missing_local_files": 1,
        "zero_size_local_files": 1,
        "remote_size_mismatch_count": 0,
    }
    assert [
        (year["ano"], year["difference"]) for year in report["row_counts"]["by_year"]
    ] == [(2019, 0), (2020, -4)]
    missing_weight_counts = {
        row["layer"]: (row["empty_count"], row["missing_marker"])
        for row in report["missing_values"]
        if row["field"] == "peso"
    }
    assert missing_weight_counts == {"raw": (4, 5), "harmonized": (1, 1)}
    assert (len(report["missing_values"]), len(report["missing_before_after"])) == (
        30,
        6,
    )
    assert report["missing_before_after"] == [
        row.asDict() for row in count_parsing_losses(processed.read()).collect()
    ]
    assert report["downloads"]["unreadable_manifests"] == 1
    assert (
        len(read_output_lines(root / "audit/manifest_entries")),
        len(read_output_lines(root / "audit/archive_checks")),
    ) == (3, 4)


def test_cli_runs_each_stage(spark, root, typical, capsys):
    def run_cli(command: str, *extra_args: str) -> str:
        cli.main([*command.replace("@", f"{root}/").split(), *extra_args])
        return capsys.readouterr().out

    assert "6 rows from 3 archives, 1 skipped" in run_cli(
        "harmonize --raw @raw --municipalities @places --processed @p"
    )
    with pytest.raises(SystemExit):
        run_cli("harmonize --raw @raw --processed @p")
    assert "6 staging rows" in run_cli("stage --processed @p --folder @csv")
    assert "quarantined=2, inserted=2" in run_cli(
        "load --processed @p --warehouse @w --staging-csv @csv/staging_csv"
    )
    assert "inserted=2" not in run_cli(
        "run --raw @raw --processed @p --warehouse @w --series @series"
    )
    assert "etl_lost_rows: False" in run_cli(
        "audit --raw @raw --processed @p --manifests @manifests --folder @audit"
    )
    assert "Campinas" in run_cli(
        "sql --warehouse @w",
        "SELECT municipio_nome FROM view_pronta JOIN dim_municipio_ibge USING (uf)",
    )
    run_cli("check --warehouse @w --output @findings")
    assert spark.read.parquet(f"{root}/findings").count() == 0
    run_cli("export --warehouse @w --series @series")
    assert "1   |2020-01-01|too_short" in run_cli(
        "forecast --series @series --model lstm --end-year 2019"
    )
    assert "ARIMA" in run_cli(
        "compare --series @series --folder @study --cutoff 2019-12-01"
    )
    run_cli("query top_facilities --output @top --data", typical.path)
    assert spark.read.parquet(f"{root}/top").count() == 50
