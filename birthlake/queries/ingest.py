"""Queries that ingest downloaded files into the harmonized table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthlake.operators.indicators import monthly_counts, with_rates
from birthlake.plans.end_to_end import run_all_stages
from birthlake.plans.harmonize import HarmonizeJob, ProcessedFolder
from birthlake.plans.warehouse import FACT, Warehouse
from birthlake.queries import inputs
from birthlake.registry import RAW_FIELDS, STUDY_YEARS, YearRange
from birthlake.schemas import DERIVED
from birthlake.sources.archives import inspect_archives, scan_records, union_headers
from birthlake.sources.downloads import list_archives, select_archives
from birthlake.sources.municipalities import flatten_payloads, update_snapshot
from birthlake.sources.tables import read_table
from birthlake.storage import new_working_path


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives for the study years with their sizes, numbered in processing order."""
    return list_archives(inputs.read_file_sizes(spark, data_dir), STUDY_YEARS)


def file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV member, delimiter and normalized header of each usable archive."""
    layouts_df = inspect_archives(
        select_archives(inputs.files(spark, data_dir))
    ).filter("problem IS NULL")
    column_count = F.size(F.array_distinct("header")).alias("column_count")
    return layouts_df.select(
        "path", "ano", "member_name", "delimiter", "header", column_count
    )


def unusable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives a run would skip and why, so they can be downloaded again."""
    layouts_df = inspect_archives(select_archives(inputs.files(spark, data_dir)))
    return layouts_df.filter("problem IS NOT NULL").select("path", "ano", "problem")


def union_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the schemas across the study years, reporting which files and years contain each column."""
    return union_headers(
        inspect_archives(select_archives(inputs.files(spark, data_dir), STUDY_YEARS))
    )


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from all usable archives, numbered per archive and aligned to the 68 known fields."""
    return scan_records(select_archives(inputs.files(spark, data_dir)), RAW_FIELDS)


def flatten_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each complete municipality API response into one row per municipality."""
    return flatten_payloads(read_table(spark, data_dir, "municipality_payloads"))


def refresh_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the municipality snapshot from the latest valid response, falling back to the flat file."""
    snapshot_path = new_working_path(spark, "municipalities")
    payloads_df = read_table(spark, data_dir, "municipality_payloads")
    return update_snapshot(
        spark,
        snapshot_path,
        payloads_df,
        initial=inputs.read_cached_municipalities(spark, data_dir),
    )


def harmonize_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonize the study years' archives into a stored table, and return its lineage and derived columns."""
    processed = ProcessedFolder(spark, new_working_path(spark, "processed"))
    HarmonizeJob(STUDY_YEARS).run(inputs.read_raw_inputs(spark, data_dir), processed)
    return processed.read().selectExpr(*DERIVED.names)


def harmonize_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonize 2013-2018, overwrite the table with all study years, and return the run history."""
    raw_inputs = inputs.read_raw_inputs(spark, data_dir)
    processed = ProcessedFolder(spark, new_working_path(spark, "processed"))
    HarmonizeJob(YearRange(2013, 2018)).run(raw_inputs, processed)
    HarmonizeJob(STUDY_YEARS, overwrite=True).run(raw_inputs, processed)
    return processed.log.history().select(
        "start_year",
        "end_year",
        "run_id",
        "etl_version",
        "started_at",
        "finished_at",
        "files_processed",
        "rows_read",
        "rows_written",
        "invalid_codestab",
        "total_columns",
        "is_latest",
    )


def archives_to_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the archives into an empty warehouse, and return both monthly rates."""
    folder = new_working_path(spark, "processed")
    warehouse = Warehouse.in_working_folder(spark)
    run_all_stages(
        inputs.read_raw_inputs(spark, data_dir),
        ProcessedFolder(spark, folder),
        warehouse,
        f"{folder}/series",
    )
    return with_rates(monthly_counts(warehouse.relation(FACT)))
