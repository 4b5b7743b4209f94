"""Year-over-year distribution drift in raw fields."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from birthlake.functions.text import clean_text
from birthlake.registry import RAW_FIELDS
from birthlake.sources.tables import literal_table

_YEAR_COMPARISON_SCHEMA = "counted_year smallint, ano smallint, previous_ano smallint, records bigint, previous_records bigint"


def compute_yearly_drift(
    records: DataFrame, fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Compare each field's cleaned values in every year with those of the most recent earlier year that has records.

    `new_values` and `lost_values` count the non-null values found in only one of the two years, and `new_value_rows`
    counts the records with a new value. `distance` is the total variation distance between the two distributions,
    treating null as a value: 0 for identical distributions and 1 for disjoint ones.

    Raw values are aggregated first, so each is cleaned once and a skewed value shuffles only one row per task.
    """
    year_counts = sorted(records.groupBy("ano").count().collect())
    comparison_rows = [
        (counted_year, year, previous_year, total, previous_total)
        for (previous_year, previous_total), (year, total) in pairwise(year_counts)
        for counted_year in (previous_year, year)
    ]
    # Safe to broadcast: the year is a smallint, which bounds the table's size.
    comparisons = F.broadcast(
        literal_table(
            records.sparkSession,
            comparison_rows,
            StructType.fromDDL(_YEAR_COMPARISON_SCHEMA),
        )
    )
    values = records.unpivot(
        F.col("ano").alias("counted_year"), list(fields), "field", "value"
    )
    counts = (
        values.groupBy("counted_year", "field", "value")
        .count()
        .join(comparisons, "counted_year")
    )

    group_keys = ("field", "ano", "previous_ano", "records", "previous_records")
    by_value = counts.groupBy(
        *group_keys, clean_text(F.col("value")).alias("value")
    ).agg(
        F.expr("sum(if(counted_year = ano, count, 0))").alias("now"),
        F.expr("sum(if(counted_year = ano, 0, count))").alias("before"),
    )
    is_new = F.expr("value IS NOT NULL AND before = 0")
    is_lost = F.expr("value IS NOT NULL AND now = 0")
    # A common denominator keeps the sum exact, so identical and disjoint distributions give exactly 0 and 1.
    current_count, previous_count, total = (
        F.col(name).cast("decimal(18, 0)") for name in ("now", "before", "records")
    )
    abs_diff_sum = F.sum(
        F.abs(current_count * F.col("previous_records") - previous_count * total)
    )
    drift = by_value.groupBy(*group_keys).agg(
        F.count_if(is_new).alias("new_values"),
        F.count_if(is_lost).alias("lost_values"),
        F.sum(F.when(is_new, F.col("now")).otherwise(0)).alias("new_value_rows"),
        (
            abs_diff_sum.cast("double")
            / (total * F.col("previous_records")).cast("double")
            / 2
        ).alias("distance"),
    )
    return drift.drop("records", "previous_records")
