"""Helpers that read tables from a data directory and prepare them as job inputs."""

from pyspark.sql import DataFrame, SparkSession

from birthlake.operators.dimensions import build_municipality_dimension
from birthlake.operators.harmonize import build_municipality_lookup
from birthlake.operators.loading import build_foreign_key_lookups
from birthlake.operators.lookup import Lookup
from birthlake.plans.concurrency import run_concurrently
from birthlake.plans.harmonize import RawInputs
from birthlake.plans.load import FactLoad
from birthlake.schemas import RECORD_KEY
from birthlake.sources.downloads import from_file_table
from birthlake.sources.fact_table import FactTable
from birthlake.sources.municipalities import from_flat_file
from birthlake.sources.tables import read_table, table_path
from birthlake.storage import materialize, new_working_path


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded files, partitioned across all cores for parallel extraction."""
    return from_file_table(read_table(spark, data_dir, "raw_files", spread_by=["path"]))


def read_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the path and size of each downloaded file, without its content."""
    return from_file_table(read_table(spark, data_dir, "raw_files")).select(
        "path", "size_bytes"
    )


def read_raw_inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    """Read all inputs required by a harmonization run."""
    raw_files_path = table_path(data_dir, "raw_files")
    payloads_df = read_table(spark, data_dir, "municipality_payloads")
    return RawInputs(
        raw_files_path,
        files(spark, data_dir),
        payloads_df,
        read_cached_municipalities(spark, data_dir),
    )


def spread_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records, partitioned across all cores for steps that clean many fields."""
    return read_table(spark, data_dir, "raw_births", spread_by=RECORD_KEY)


def read_cached_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the municipality snapshot from the flat-file cache."""
    return from_flat_file(read_table(spark, data_dir, "municipality_cache"))


def municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the municipality dimension from the cached snapshot."""
    return build_municipality_dimension(read_cached_municipalities(spark, data_dir))


def places(spark: SparkSession, data_dir: str) -> Lookup:
    """Build a lookup from municipality code to state and name."""
    return build_municipality_lookup(municipalities(spark, data_dir))


def build_dimension_lookups(spark: SparkSession, data_dir: str) -> dict[str, Lookup]:
    """Build a lookup of valid codes for each foreign key of the fact table."""
    return build_foreign_key_lookups(
        municipalities(spark, data_dir), read_table(spark, data_dir, "facilities")
    )


def create_fact_load(spark: SparkSession, data_dir: str) -> FactLoad:
    """Create a load targeting a working copy of the fact table. The data directory is never modified."""
    folder = new_working_path(spark, "load")
    target = FactTable(spark, f"{folder}/fact")
    fact_df = read_table(spark, data_dir, "fact_births")

    def build_lookups() -> dict[str, Lookup]:
        return build_foreign_key_lookups(
            materialize(municipalities(spark, data_dir)),
            read_table(spark, data_dir, "facilities"),
        )

    _, dimension_lookups = run_concurrently(
        spark, lambda: target.create_from(fact_df), build_lookups
    )
    return FactLoad(target, dimension_lookups, f"{folder}/quarantine")
