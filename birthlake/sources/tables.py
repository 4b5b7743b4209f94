"""Helpers for reading plain Parquet tables."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from birthlake.schemas import DEFAULTS
from birthlake.storage import exists, get_size_bytes

# Default Parquet row group size, the smallest split of a large file that a task can read.
_ROW_GROUP_BYTES = 128 << 20

# Target on-disk bytes per partition when repartitioning. Shuffled rows are about ten times larger.
_SPREAD_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Read an input table, optionally repartitioning it for parallelism.

    For expensive per-row work, pass evenly distributed columns in `spread_by`. If the table has too few files and
    row groups to use half the cores, it is repartitioned by those columns into partitions of bounded size.
    Otherwise there is no shuffle.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if not spread_by:
        return df
    cores = spark.sparkContext.defaultParallelism
    size_bytes = get_size_bytes(spark, path)
    max_split_bytes = 2 * size_bytes / cores
    if (
        max_split_bytes >= _ROW_GROUP_BYTES
        or list_files(spark, path).where(F.col("length") > max_split_bytes).isEmpty()
    ):
        return df
    return df.repartition(
        cores * math.ceil(size_bytes / (cores * _SPREAD_BYTES)), *spread_by
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list files under `path`, skipping hidden and empty ones. `content` is read only if referenced."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Build a small local relation from literal rows. It is visible to the optimizer and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the given schema and column order, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def with_defaults(rows: DataFrame, schema: StructType) -> DataFrame:
    """Add the `schema` columns missing from `rows` with their default values. Existing nulls are preserved."""
    existing_columns = set(rows.columns)
    missing_columns = {
        field.name: F.lit(DEFAULTS.get(field.name)).cast(field.dataType)
        for field in schema
        if field.name not in existing_columns
    }
    return rows.withColumns(missing_columns) if missing_columns else rows
