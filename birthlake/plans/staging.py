"""CSV-based staging between harmonization and the warehouse, for teams that exchange data as text files.

Spark-only pipelines need no CSV files: `operators.staging` applies the same steps directly to the harmonized table.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from birthlake.operators.staging import (
    find_cast_failures,
    select_staging_columns,
    cast_to_staging_types,
)
from birthlake.plans.concurrency import run_concurrently
from birthlake.schemas import BIRTHS, build_string_schema
from birthlake.sources.csv_files import read_csv, read_csv_as_text, write_csv
from birthlake.storage import overwrite_output, store_table

log = logging.getLogger(__name__)


def write_harmonized_csv(
    harmonized_df: DataFrame, path: str, overwrite: bool = False
) -> None:
    """Write the harmonized table as CSV, with uppercase column names to match the registry's source files."""
    write_csv(
        harmonized_df.toDF(*[name.upper() for name in harmonized_df.columns]),
        path,
        overwrite,
    )


def write_staging_csv(spark: SparkSession, harmonized_csv: str, path: str) -> int:
    """Write the staging columns of a harmonized CSV, overwriting any existing output. Return the row count."""
    observation = Observation()
    staging_df = select_staging_columns(
        read_csv_as_text(spark, harmonized_csv)
    ).observe(observation, F.count("*").alias("rows"))
    write_csv(staging_df, path, overwrite=True)
    log.info("wrote %d staging rows to %s", observation.get["rows"], path)
    return observation.get["rows"]


def read_staging_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a staging CSV with all columns as strings and empty fields as null."""
    return read_csv(spark, path, build_string_schema(BIRTHS.names))


def load_staging_table(
    spark: SparkSession, staging_csv: str, path: str, failures_path: str
) -> DataFrame:
    """Load a staging CSV into a typed table and return it. Cast failures are written to `failures_path`."""
    raw_df = read_staging_csv(spark, staging_csv)
    typed_df, _ = run_concurrently(
        spark,
        lambda: store_table(cast_to_staging_types(raw_df), path),
        lambda: overwrite_output(find_cast_failures(raw_df), failures_path),
    )
    return typed_df
