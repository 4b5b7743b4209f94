"""Integrity audit: check that downloaded files exist and are intact, and that harmonization kept every record."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from birthlake.operators.harmonize import KEY_FIELDS
from birthlake.operators.raw_profiles import (
    HARMONIZED_FIELDS,
    PARSED_FIELDS,
    count_missing,
)
from birthlake.operators.reconciliation import audit_downloads, summarize_downloads
from birthlake.plans.concurrency import run_concurrently
from birthlake.plans.harmonize import ProcessedFolder, RawInputs
from birthlake.registry import YearRange
from birthlake.sources.archives import Unpacked
from birthlake.sources.downloads import select_archives
from birthlake.sources.manifests import (
    explode_manifest_entries,
    find_unreadable_manifests,
)
from birthlake.storage import Intermediates, store_table, write_json

REPORT_FILE = "report.json"

# Schema for the totals of the report's three main sections.
_SUMMARY_SCHEMA = """
    row_counts struct<
        raw_rows_total: bigint, harmonized_rows_total: bigint, difference: bigint, exact_match: boolean
    >,
    conclusion struct<etl_lost_rows: boolean>,
    archives struct<archives_checked: bigint, corrupted_archives: bigint>,
    downloads struct<
        total_manifest_files: bigint, ok_or_skip_files: bigint, missing_local_files: bigint,
        zero_size_local_files: bigint, remote_size_checked_count: bigint, remote_size_mismatch_count: bigint
    >
"""


def audit(
    inputs: RawInputs,
    processed: ProcessedFolder,
    manifests_df: DataFrame,
    report_dir: str,
    probes: DataFrame | None = None,
    years: YearRange | None = None,
) -> dict[str, Any]:
    """Write the audit report to `report_dir` and return it. Missing inputs raise an error; failed checks do not.

    `probes` holds the file sizes reported by the publisher's server. Without `years`, all archives are audited, so
    those outside the harmonized range are reported as lost rows. Details that grow with the number of files are
    written as JSON Lines next to the report, which holds only totals and per-year and per-field metrics.
    Each archive is decompressed once, and the harmonized table is scanned once.
    """
    spark, harmonized_df, archives_df = (
        processed.spark,
        processed.read(),
        select_archives(inputs.files, years),
    )
    if archives_df.select("path").isEmpty():
        raise FileNotFoundError(f"no archives to audit at {inputs.location}")
    if manifests_df.isEmpty():
        raise FileNotFoundError("no download manifests to audit")
    if years:
        harmonized_df = harmonized_df.filter(years.covers("year"))

    download_summary, (archive_summary, raw_totals, raw_profile), harmonized_profile = (
        run_concurrently(
            spark,
            lambda: _check_downloads(manifests_df, inputs.files, probes, report_dir),
            lambda: _check_archives(archives_df, report_dir),
            lambda: _profile_layer(
                harmonized_df.withColumnRenamed("year", "ano"), HARMONIZED_FIELDS
            ),
        )
    )
    yearly_counts = list(_reconcile_row_counts(raw_totals, harmonized_profile))
    missing_values = _summarize_layer(
        "raw", KEY_FIELDS, raw_profile
    ) + _summarize_layer("harmonized", HARMONIZED_FIELDS, harmonized_profile)
    raw_count, harmonized_count = (
        sum(counts[name] for counts in yearly_counts)
        for name in ("raw_rows", "harmonized_rows")
    )
    report = {
        "generated_at": datetime.now(UTC),
        "inputs": {
            "raw": inputs.location,
            "harmonized": processed.table,
            "years": str(years or "all"),
        },
        "downloads": download_summary,
        "archives": archive_summary,
        "row_counts": {
            "raw_rows_total": raw_count,
            "harmonized_rows_total": harmonized_count,
            "difference": harmonized_count - raw_count,
            "exact_match": harmonized_count == raw_count,
            "by_year": yearly_counts,
        },
        "missing_values": missing_values,
        "missing_before_after": list(_summarize_parsing_losses(harmonized_profile)),
        "conclusion": {
            "etl_lost_rows": harmonized_count != raw_count,
            "corrupted_archives": archive_summary["corrupted_archives"],
            "missing_local_files": download_summary["missing_local_files"],
            "zero_size_local_files": download_summary["zero_size_local_files"],
            "remote_size_mismatch_count": download_summary[
                "remote_size_mismatch_count"
            ],
        },
    }
    write_json(spark, f"{report_dir}/{REPORT_FILE}", report, indent=2)
    return report


def read_report_summary(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the totals of a saved report as a single flattened row."""
    report_df = spark.read.schema(_SUMMARY_SCHEMA).json(
        f"{report_dir}/{REPORT_FILE}", multiLine=True
    )
    return report_df.select(*[f"{section}.*" for section in report_df.columns])


def _check_downloads(
    manifests_df: DataFrame,
    files_df: DataFrame,
    probes: DataFrame | None,
    report_dir: str,
) -> dict:
    entries_path = f"{report_dir}/manifest_entries"
    unreadable_path = f"{report_dir}/unreadable_manifests"
    entries_df = _store(
        audit_downloads(explode_manifest_entries(manifests_df), files_df, probes),
        entries_path,
    )
    return {
        **summarize_downloads(entries_df).first().asDict(),
        "unreadable_manifests": _store(
            find_unreadable_manifests(manifests_df), unreadable_path
        ).count(),
        "details": [entries_path, unreadable_path],
    }


def _check_archives(
    archives_df: DataFrame, report_dir: str
) -> tuple[dict, list[Row], list[Row]]:
    """Return the checksum summary, yearly totals and raw data profile, decompressing each archive only once."""
    spark = archives_df.sparkSession
    path = f"{report_dir}/archive_checks"

    def check_integrity() -> dict:
        checks_df = _store(
            unpacked.layouts().select("path", "ano", "status", "bad_member"), path
        )
        checked_count, corrupted_count = checks_df.selectExpr(
            "count(*)", "count_if(status = 'corrupted')"
        ).first()
        return {
            "archives_checked": checked_count,
            "corrupted_archives": corrupted_count,
            "details": [path],
        }

    with Intermediates(spark) as intermediates:
        unpacked = Unpacked.of(archives_df, intermediates, check_all_members=True)
        summary, profile = run_concurrently(
            spark,
            check_integrity,
            lambda: _profile_layer(unpacked.records(KEY_FIELDS), KEY_FIELDS),
        )
        return summary, unpacked.years, profile


def _profile_layer(df: DataFrame, fields: Sequence[str]) -> list[Row]:
    """Collect a layer's counts per year and field. All of its report metrics derive from this single aggregation."""
    return count_missing(df, fields, by=["ano"]).collect()


def _sum_counter(profile: list[Row], field: str, counter: str) -> int:
    return sum(row[counter] for row in profile if row.field == field)


def _summarize_layer(
    layer: str, fields: Sequence[str], profile: list[Row]
) -> list[dict]:
    counters = ("rows_total", "empty_count", "missing_marker")
    return [
        {
            "layer": layer,
            "field": field,
            **{counter: _sum_counter(profile, field, counter) for counter in counters},
        }
        for field in fields
    ]


def _summarize_parsing_losses(profile: list[Row]) -> Iterator[dict]:
    for field, parsed_field in PARSED_FIELDS.items():
        nulls_before = _sum_counter(profile, field, "null_count")
        nulls_after = _sum_counter(profile, parsed_field, "null_count")
        counts = {
            "missing_before": nulls_before,
            "missing_after": nulls_after,
            "delta_after_minus_before": nulls_after - nulls_before,
        }
        yield {"field": field, "treated_field": parsed_field, **counts}


def _reconcile_row_counts(
    raw_totals: list[Row], harmonized_profile: list[Row]
) -> Iterator[dict]:
    raw_by_year = {
        row.ano: (row.archives, row.unusable, row.records) for row in raw_totals
    }
    harmonized_by_year = {row.ano: row.rows_total for row in harmonized_profile}
    for year in sorted(raw_by_year.keys() | harmonized_by_year.keys()):
        (archive_count, unusable_count, raw_count), harmonized_count = raw_by_year.get(
            year, (0, 0, 0)
        ), harmonized_by_year.get(year, 0)
        counts = {
            "archives": archive_count,
            "unusable_archives": unusable_count,
            "raw_rows": raw_count,
            "harmonized_rows": harmonized_count,
        }
        yield {
            "ano": year,
            **counts,
            "difference": harmonized_count - raw_count,
            "exact_match": harmonized_count == raw_count,
        }


def _store(details_df: DataFrame, path: str) -> DataFrame:
    return store_table(details_df, path, "json", ignoreNullFields=False)
