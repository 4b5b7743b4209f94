"""Data quality profiles of the births fact table: completeness, consistency and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from birthlake.functions.categories import category_label, gestation_band
from birthlake.functions.numbers import safe_percent
from birthlake.operators.tally import aggregate_to_rows
from birthlake.registry import CODEBOOK, MEASURES, UNKNOWN_CODES

NUMERIC_COLUMNS = (*(f"{name}_int" for name in MEASURES), "semagestac")
STUDY_VARIABLES = (
    "codmunnasc_std",
    "codestab_std",
    "dtnasc_iso",
    *CODEBOOK,
    *NUMERIC_COLUMNS,
)


def _get_known_codes(variable: str) -> list[str]:
    return [code for code in CODEBOOK[variable] if code not in UNKNOWN_CODES]


def compute_completeness(
    births: DataFrame, by: Sequence[str], fields: Sequence[str] = STUDY_VARIABLES
) -> DataFrame:
    """Compute the percentage of values that are neither null nor coded as "unknown", per group and field."""

    def build_field_aggs(name: str) -> dict[str, Column | str]:
        unknown_codes = [
            code for code in CODEBOOK.get(name, ()) if code in UNKNOWN_CODES
        ]
        return {
            "field": name,
            "nascidos": F.count("*"),
            "null_count": F.count_if(F.col(name).isNull()),
            "ignored_count": (
                F.count_if(F.col(name).isin(*unknown_codes))
                if unknown_codes
                else F.lit(0).cast("bigint")
            ),
        }

    complete_count = F.col("nascidos") - F.col("null_count") - F.col("ignored_count")
    return aggregate_to_rows(births, map(build_field_aggs, fields), by).withColumn(
        "complete_pct", safe_percent(complete_count, F.col("nascidos"))
    )


def count_inconsistencies(births: DataFrame) -> DataFrame:
    """Count the tested and failed records for each cross-column consistency rule, per year."""
    checks = {
        "birth_year": (
            F.col("dtnasc_iso").isNotNull(),
            F.year("dtnasc_iso") == F.col("ano"),
        ),
        "gestation_band": (
            F.col("semagestac").isNotNull()
            & F.col("gestacao").isin(*_get_known_codes("gestacao")),
            gestation_band(F.col("semagestac")) == F.col("gestacao"),
        ),
        "sex_label": (
            F.col("sexo").isin(*_get_known_codes("sexo")),
            category_label(F.col("sexo"), CODEBOOK["sexo"]).eqNullSafe(
                F.col("sexo_desc")
            ),
        ),
        "facility_flag": (
            F.lit(True),
            F.col("codestab_valid").eqNullSafe(1) == F.col("codestab_std").isNotNull(),
        ),
    }
    rule_aggs = [
        {
            "rule_name": name,
            "tested": F.count_if(is_applicable),
            "failed": F.count_if(is_applicable & ~is_consistent),
        }
        for name, (is_applicable, is_consistent) in checks.items()
    ]
    return aggregate_to_rows(births, rule_aggs, by=["ano"])


def describe_measures(
    births: DataFrame, fields: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute counts, min, max, mean, sample standard deviation and exact median per year and integer field.

    Records are aggregated into a histogram first, so the median only requires sorting the distinct values.
    """
    unpivoted = births.unpivot(
        "ano",
        [F.col(name).cast("int").alias(name) for name in fields],
        "field",
        "value",
    )
    histogram = unpivoted.groupBy("ano", "field", "value").agg(
        F.count("*").alias("rows"), F.count("value").alias("weight")
    )

    window = Window.partitionBy("ano", "field")
    value = F.col("value").cast("double")
    weight = F.col("weight")
    total_weight = F.col("size")
    ranked = histogram.withColumns(
        {
            "size": F.sum(weight).over(window),
            "mean": F.try_divide(
                F.sum(value * weight).over(window), F.sum(weight).over(window)
            ),
            "rank": F.sum(weight).over(window.orderBy("value")),
        }
    )
    # A value contributes to the median if at most half of the non-null values are below it and at most half above.
    is_median_value = (2 * (F.col("rank") - weight) <= total_weight) & (
        2 * F.col("rank") >= total_weight
    )
    sum_squared_deviations = F.sum(weight * F.pow(value - F.col("mean"), 2))
    return ranked.groupBy("ano", "field").agg(
        F.sum(weight).alias("value_count"),
        F.sum(F.col("rows") - weight).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.first("mean").alias("mean_value"),
        F.sqrt(F.try_divide(sum_squared_deviations, F.sum(weight) - 1)).alias(
            "stddev_value"
        ),
        F.avg(F.when(is_median_value, value)).alias("median_value"),
    )


def compute_weight_percentiles(
    births: DataFrame, percentiles: Sequence[int] = (10, 50, 90), accuracy: int = 1000
) -> DataFrame:
    """Estimate birth weight percentiles per gestational week and sex, within a rank error of `1 / accuracy`."""
    eligible_births = births.filter(
        F.col("semagestac").isNotNull() & F.col("peso_int").isNotNull()
    )
    quantiles = F.percentile_approx(
        "peso_int", [percentile / 100 for percentile in percentiles], accuracy
    )
    percentile_columns = [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return eligible_births.groupBy("semagestac", "sexo").agg(
        F.count("*").alias("nascidos"), *percentile_columns
    )
