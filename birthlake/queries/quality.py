"""Audits and data quality reports. Issues are returned as rows, never raised as exceptions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthlake.operators import (
    constraints,
    duplicates,
    fact_profiles,
    raw_profiles,
    reconciliation,
)
from birthlake.operators.dimensions import build_category_dimension
from birthlake.operators.drift import compute_yearly_drift
from birthlake.operators.harmonize import KEY_FIELDS, clean_fields
from birthlake.operators.run_comparison import diff_latest_runs
from birthlake.plans.audit import audit, read_report_summary
from birthlake.plans.harmonize import HarmonizeJob, ProcessedFolder, RawInputs
from birthlake.plans.schema_check import find_constraint_violations
from birthlake.queries import inputs
from birthlake.registry import STUDY_YEARS
from birthlake.schemas import FACT_KEY
from birthlake.sources.archives import check_integrity, inspect_archives
from birthlake.sources.downloads import select_archives
from birthlake.sources.manifests import (
    explode_manifest_entries,
    find_unreadable_manifests,
)
from birthlake.sources.tables import read_table
from birthlake.storage import new_working_path

log = logging.getLogger(__name__)


def archive_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each archive's member checksums and report the first corrupt member, if any."""
    return check_integrity(select_archives(inputs.files(spark, data_dir)))


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file listed in a download manifest, skipping unreadable manifests with a warning."""
    manifests_df = read_table(spark, data_dir, "download_manifests")
    skipped_count, example_path = (
        find_unreadable_manifests(manifests_df)
        .agg(F.count("*"), F.min("manifest_path"))
        .first()
    )
    if skipped_count:
        log.warning(
            "skipping %d unreadable manifests, such as %s", skipped_count, example_path
        )
    return explode_manifest_entries(manifests_df)


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file listed in a manifest exists and matches the size reported by the publisher."""
    entries_df = explode_manifest_entries(
        read_table(spark, data_dir, "download_manifests")
    )
    remote_sizes_df = read_table(spark, data_dir, "remote_sizes")
    return reconciliation.audit_downloads(
        entries_df, inputs.read_file_sizes(spark, data_dir), remote_sizes_df
    )


def manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing files, empty files and size mismatches per download run."""
    return reconciliation.summarize_downloads(
        manifest_audit(spark, data_dir), by=["manifest_path"]
    )


def reconcile_rows_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonize the study years and reconcile source and output row counts by year. The total row has a null year."""
    raw_inputs, processed = _run_harmonization(spark, data_dir)
    layouts_df = inspect_archives(select_archives(raw_inputs.files))
    return reconciliation.reconcile_years(layouts_df, processed.read()).drop("is_total")


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonize the study years, write the full audit report, and return its totals as one row."""
    (raw_inputs, processed), report_dir = _run_harmonization(
        spark, data_dir
    ), new_working_path(spark, "audit")
    manifests_df, remote_sizes_df = (
        read_table(spark, data_dir, name)
        for name in ("download_manifests", "remote_sizes")
    )
    audit(raw_inputs, processed, manifests_df, report_dir, remote_sizes_df)
    return read_report_summary(spark, report_dir)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank values and missing-value markers in the key fields before and after harmonization."""
    raw_df = inputs.spread_records(spark, data_dir)
    return raw_profiles.count_missing_by_layer(
        raw_df, raw_profiles.with_parsed_fields(clean_fields(raw_df, KEY_FIELDS))
    )


def missing_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each field that become null during parsing."""
    cleaned_df = clean_fields(
        inputs.spread_records(spark, data_dir), list(raw_profiles.PARSED_FIELDS)
    )
    return raw_profiles.count_parsing_losses(
        raw_profiles.with_parsed_fields(cleaned_df)
    )


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that the cleaning rules reject or cannot map to a label, with their counts."""
    return raw_profiles.find_invalid_values(read_table(spark, data_dir, "raw_births"))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per raw field and year. A jump between years indicates a coding change."""
    return raw_profiles.estimate_distinct_counts(inputs.spread_records(spark, data_dir))


def field_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year distribution drift per raw field to detect changes that make years incomparable."""
    return compute_yearly_drift(inputs.spread_records(spark, data_dir))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values per raw field, such as defaults and sentinels: all above 1% of rows, none below 0.5%."""
    return raw_profiles.find_frequent_values(inputs.spread_records(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw records, comparing all cleaned fields except the row counter."""
    return duplicates.find_exact_duplicates(inputs.spread_records(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw records that describe the same birth, linking corrected resubmissions transitively."""
    return duplicates.cluster_linked_records(inputs.spread_records(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmodified staged rows violating each range, format, domain and length rule of the fact table."""
    return constraints.count_violations(
        read_table(spark, data_dir, "staged_births"), constraints.FACT_CHECKS
    )


def check_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List constraint violations in the municipality and facility dimensions, one row per record and failing column."""

    def list_dimension_violations(
        dimension: str, df: DataFrame, key: str, rules: tuple[constraints.Rule, ...]
    ) -> DataFrame:
        return constraints.list_violations(
            df, rules, F.lit(dimension).alias("dimension"), F.col(key).alias("code")
        )

    municipalities_df = inputs.municipalities(spark, data_dir)
    facilities_df = read_table(spark, data_dir, "facilities")
    return list_dimension_violations(
        "municipality",
        municipalities_df,
        "cod_municipio_ibge6",
        constraints.MUNICIPALITY_RULES,
    ).union(
        list_dimension_violations(
            "facility", facilities_df, "cod_estabelecimento", constraints.FACILITY_RULES
        )
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys duplicated in staging or already in the fact table, whose rows a load would skip."""
    staged_counts_df = (
        read_table(spark, data_dir, "staged_births")
        .groupBy(*FACT_KEY, "source_zip")
        .count()
    )
    existing_keys_df = read_table(spark, data_dir, "fact_births").select(*FACT_KEY)
    return constraints.find_key_violations(
        staged_counts_df.unionByName(existing_keys_df, allowMissingColumns=True),
        FACT_KEY,
        F.zeroifnull(F.sum("count")).alias("staged_rows"),
        F.count("count").alias("staged_archives"),
        F.count_if(F.col("count").isNull()).alias("fact_rows"),
        copies=F.coalesce("count", F.lit(1)),
    ).drop("row_count")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged municipality and facility codes that are missing from their dimension tables."""
    staged_df = read_table(spark, data_dir, "staged_births")
    return constraints.find_orphan_codes(
        staged_df, inputs.build_dimension_lookups(spark, data_dir)
    )


def check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key, foreign key and value constraint violations in the fact and dimension tables, with row counts."""
    births_df, facilities_df = (
        read_table(spark, data_dir, name) for name in ("fact_births", "facilities")
    )
    return find_constraint_violations(
        births_df,
        inputs.municipalities(spark, data_dir),
        facilities_df,
        build_category_dimension(spark),
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records that differ between the two latest runs over the same archive."""
    return diff_latest_runs(read_table(spark, data_dir, "staged_births"))


def completeness_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column completeness for the fact table by year and state of residence."""
    return fact_profiles.compute_completeness(
        read_table(spark, data_dir, "fact_births"), by=["ano", "codmunres_uf"]
    )


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that fail cross-column consistency checks, by year and rule."""
    return fact_profiles.count_inconsistencies(
        read_table(spark, data_dir, "fact_births")
    )


def _run_harmonization(
    spark: SparkSession, data_dir: str
) -> tuple[RawInputs, ProcessedFolder]:
    raw_inputs = inputs.read_raw_inputs(spark, data_dir)
    processed = ProcessedFolder(spark, new_working_path(spark, "processed"))
    HarmonizeJob(STUDY_YEARS).run(raw_inputs, processed)
    return raw_inputs, processed
