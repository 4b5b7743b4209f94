"""Queries for the individual cleaning steps, full harmonization and staging of raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthlake.functions.dates import month_start, generate_run_id
from birthlake.operators.harmonize import (
    clean_fields,
    harmonize,
    map_category_labels,
    parsed_birth_date,
    parsed_measures,
    standardize_facility_code,
    standardize_municipality_codes,
    with_geography,
)
from birthlake.plans.staging import (
    load_staging_table,
    read_staging_csv,
    write_harmonized_csv,
    write_staging_csv,
)
from birthlake.queries import inputs
from birthlake.registry import LABELLED_FIELDS, MUNICIPALITY_FIELDS, RAW_FIELDS
from birthlake.schemas import RECORD_KEY
from birthlake.sources.tables import read_table
from birthlake.storage import new_working_path


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from all raw fields and replace missing-value markers with nulls."""
    return clean_fields(inputs.spread_records(spark, data_dir), RAW_FIELDS)


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize municipality codes to six digits and facility codes to seven, flagging valid facility codes."""
    code_columns = {**standardize_municipality_codes(), **standardize_facility_code()}
    return (
        read_table(spark, data_dir, "raw_births")
        .withColumns(code_columns)
        .select(*RECORD_KEY, *code_columns)
    )


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse maternal age, birth weight, Apgar scores and prenatal visits as range-checked integers."""
    measure_columns = parsed_measures()
    return (
        read_table(spark, data_dir, "raw_births")
        .withColumns(measure_columns)
        .select(*RECORD_KEY, *measure_columns)
    )


def parse_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse each record's birth date and derive its month and year."""
    parsed_df = read_table(spark, data_dir, "raw_births").withColumns(
        parsed_birth_date()
    )
    return parsed_df.select(
        *RECORD_KEY,
        "dtnasc_iso",
        month_start("dtnasc_iso").alias("mes_ref"),
        F.year("dtnasc_iso").alias("birth_year"),
        F.month("dtnasc_iso").alias("birth_month"),
    )


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cleaned sex, race/colour and delivery type codes with their labels."""
    labelled_df = clean_fields(
        read_table(spark, data_dir, "raw_births"), LABELLED_FIELDS
    ).withColumns(map_category_labels())
    return labelled_df.select(
        *RECORD_KEY,
        *[field + suffix for field in LABELLED_FIELDS for suffix in ("", "_desc")],
    )


def enrich_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code, state and name of each record's birth and residence municipalities."""
    raw_df = read_table(spark, data_dir, "raw_births")
    columns = [
        f"{field}_{suffix}"
        for field in MUNICIPALITY_FIELDS
        for suffix in ("std", "uf", "nome")
    ]
    return with_geography(raw_df, inputs.places(spark, data_dir)).select(
        *RECORD_KEY, *columns
    )


def harmonize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonize already extracted records into 68 cleaned fields and 23 derived columns."""
    return harmonize(
        inputs.spread_records(spark, data_dir),
        inputs.places(spark, data_dir),
        generate_run_id(),
    )


def build_staging_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the harmonized CSV, project it to the staging CSV, and return the staging rows with string columns."""
    return read_staging_csv(
        spark, _write_staging_csv(spark, data_dir, new_working_path(spark, "staging"))
    )


def cast_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging CSV into a typed table. `cast_failed` flags rows with a value that could not be cast."""
    folder = new_working_path(spark, "staging")
    staging_csv = _write_staging_csv(spark, data_dir, folder)
    return load_staging_table(
        spark, staging_csv, f"{folder}/table", f"{folder}/cast_failures"
    )


def _write_staging_csv(spark: SparkSession, data_dir: str, folder: str) -> str:
    harmonized_csv = f"{folder}/harmonized_csv"
    staging_csv = f"{folder}/staging_csv"
    write_harmonized_csv(harmonize_records(spark, data_dir), harmonized_csv)
    write_staging_csv(spark, harmonized_csv, staging_csv)
    return staging_csv
