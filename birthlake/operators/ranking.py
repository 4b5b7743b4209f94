"""Ordering and deduplication that avoid shuffling a whole table, or all rows of a skewed key, into one task."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from birthlake.storage import materialize


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the first row according to `order_by`.

    Spark applies the rank filter before and after the shuffle, so each task shuffles at most one row per key.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def get_new_rows(
    df: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the first row for each key not in `existing`, for use in idempotent inserts."""
    return (
        get_first_per_key(df, key, order_by)
        .join(existing.select(*key), list(key), "left_anti")
        .select(*df.columns)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by `order_by`.

    Rows are numbered within each range partition, and only the partition sizes go through a single task.
    The sorted rows are materialized because range boundaries are sampled and would differ between evaluations.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_sizes = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_id").alias("first_id")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = partition_sizes.select(
        "_range", (preceding_count - F.col("first_id") + 1).alias("_shift")
    )
    return sorted_df.join(offsets, "_range").select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_column)
    )


def build_range_predicates(df: DataFrame, column: str, num_ranges: int) -> list[Column]:
    """Build up to `num_ranges` predicates that split `df` about evenly and cover any non-null number in `column`."""
    value = F.col(column)
    quantiles = [index / num_ranges for index in range(1, num_ranges)]
    boundaries = (
        sorted(set(df.agg(F.percentile_approx(value, quantiles)).first()[0] or []))
        if quantiles
        else []
    )
    above_boundaries = [
        F.lit(True),
        *(value > boundary for boundary in boundaries),
        F.lit(False),
    ]
    return [
        above_lower & ~above_upper
        for above_lower, above_upper in pairwise(above_boundaries)
    ]
