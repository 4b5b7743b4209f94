"""Data quality profiles of raw records: missing values, parse failures and frequent values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthlake.functions.categories import restrict_domain
from birthlake.functions.parsing import (
    bounded_int,
    day_month_year,
    facility_code,
    municipality_code,
)
from birthlake.functions.text import clean_text, is_blank, quoted
from birthlake.operators.harmonize import (
    KEY_FIELDS,
    clean_fields,
    parsed_birth_date,
    parsed_measures,
)
from birthlake.operators.lookup import Lookup
from birthlake.operators.tally import aggregate_to_rows
from birthlake.registry import (
    CODEBOOK,
    LABELLED_FIELDS,
    MEASURES,
    MUNICIPALITY_FIELDS,
    RAW_FIELDS,
)

# Maps each parsed raw field to its typed column.
PARSED_FIELDS = {"dtnasc": "dtnasc_iso", **{name: f"{name}_int" for name in MEASURES}}

HARMONIZED_FIELDS = (*KEY_FIELDS, *PARSED_FIELDS.values())

# 2 ** 14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# A top-k sketch of this size keeps the count error below 0.1% of the total row count.
_MAX_TRACKED_VALUES = 3000

# Sketches are first merged in this many groups, so that no task receives a sketch from every input split.
_NUM_MERGE_GROUPS = 64


def with_parsed_fields(cleaned: DataFrame) -> DataFrame:
    """Add the typed column for each parsed field."""
    return cleaned.withColumns({**parsed_birth_date(), **parsed_measures()})


def count_missing(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count null, empty (null or blank) and missing (empty or a missing-value marker) values per group and field.

    A field absent from `df` is treated as null in every row.
    """
    dtypes = dict(df.dtypes)
    string_fields = [name for name in fields if dtypes.get(name) == "string"]

    def classify_value(value: Column) -> Column:
        return (
            F.when(clean_text(value).isNotNull(), "filled")
            .when(is_blank(value), "blank")
            .otherwise("marker")
        )

    categories = {
        name: F.col("_kinds")[index] for index, name in enumerate(string_fields)
    }
    total = F.count("*")

    def build_field_aggs(name: str) -> dict[str, Column | str]:
        empty_count = missing_count = null_count = (
            total - F.count(name) if name in dtypes else total
        )
        if name in categories:
            empty_count = F.count_if(categories[name] == "blank")
            missing_count = F.count_if(categories[name] != "filled")
        counts = {
            "null_count": null_count,
            "empty_count": empty_count,
            "missing_marker": missing_count,
        }
        return {"field": name, "rows_total": total, **counts}

    classified = df.withColumn(
        "_kinds",
        F.transform(F.array(*string_fields).cast("array<string>"), classify_value),
    )
    return aggregate_to_rows(classified, map(build_field_aggs, fields), by)


def count_missing_by_layer(raw: DataFrame, harmonized: DataFrame) -> DataFrame:
    """Count missing values in the key fields of both layers, and in the typed columns of the harmonized layer."""
    raw_counts = count_missing(raw, KEY_FIELDS).select(F.lit("raw").alias("layer"), "*")
    harmonized_counts = count_missing(harmonized, HARMONIZED_FIELDS)
    return raw_counts.unionByName(
        harmonized_counts.withColumn("layer", F.lit("harmonized"))
    ).drop("null_count")


def count_parsing_losses(harmonized: DataFrame) -> DataFrame:
    """Count missing values before and after parsing for each parsed field."""

    def count_nulls(name: str) -> Column:
        return (
            F.count_if(F.col(name).isNull())
            if name in harmonized.columns
            else F.count("*")
        )

    field_aggs = [
        {
            "field": name,
            "treated_field": parsed_name,
            "missing_before": count_nulls(name),
            "missing_after": count_nulls(parsed_name),
            "delta_after_minus_before": count_nulls(parsed_name) - count_nulls(name),
        }
        for name, parsed_name in PARSED_FIELDS.items()
    ]
    return aggregate_to_rows(harmonized, field_aggs)


def find_invalid_values(records: DataFrame) -> DataFrame:
    """Return cleaned values that fail to parse or have no label, with their row count and first and last year.

    Raw values are aggregated first, so each distinct value is cleaned and parsed only once.
    """
    unpivoted = records.unpivot("ano", list(KEY_FIELDS), "field", "raw_value")
    value_counts = unpivoted.groupBy("field", "raw_value").agg(
        F.count("*").alias("rows"),
        F.min("ano").alias("first"),
        F.max("ano").alias("last"),
    )
    value = F.col("raw_value")
    parse_exprs = {
        "dtnasc": day_month_year(value),
        "codestab": facility_code(value),
        **{name: municipality_code(value) for name in MUNICIPALITY_FIELDS},
        **{name: bounded_int(value, *measure) for name, measure in MEASURES.items()},
        **{name: restrict_domain(value, CODEBOOK[name]) for name in LABELLED_FIELDS},
    }
    is_invalid = F.coalesce(
        *[
            F.when(F.col("field") == name, expr.isNull())
            for name, expr in parse_exprs.items()
        ]
    )
    # Keep the check inside an aggregate, since predicate pushdown would evaluate a plain filter on every record.
    totals = (
        value_counts.withColumn("raw_value", clean_text(value))
        .groupBy("field", "raw_value")
        .agg(
            F.sum(F.when(is_invalid & value.isNotNull(), F.col("rows"))).alias(
                "row_count"
            ),
            F.min("first").alias("first_year"),
            F.max("last").alias("last_year"),
        )
    )
    return totals.filter(F.col("row_count").isNotNull())


def compute_archive_metrics(
    records: DataFrame, municipality_lookup: Lookup
) -> DataFrame:
    """Count each archive's records and those with an invalid facility, birth date or residence. Supports streaming."""
    enriched = municipality_lookup.attach(
        records,
        municipality_code(F.col("codmunres")),
        residence=municipality_lookup.key[0],
    )
    return enriched.groupBy("source_zip").agg(
        F.count("*").alias("rows_read"),
        F.count_if(facility_code(F.col("codestab")).isNull()).alias("invalid_codestab"),
        F.count_if(day_month_year(F.col("dtnasc")).isNull()).alias("invalid_dates"),
        F.count_if(F.col("residence").isNull()).alias("unknown_residence"),
    )


def estimate_distinct_counts(
    records: DataFrame, fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Compute the exact non-null count and a HyperLogLog distinct estimate of cleaned values per year and field.

    Sketches are aggregated as one column per field. Adding the field to the grouping key would exceed Spark's
    object hash aggregate threshold and fall back to sorting every value.
    """

    def build_field_aggs(name: str) -> dict[str, Column | str]:
        sketch = F.hll_sketch_agg(quoted(name), _DISTINCT_SKETCH_BITS)
        return {"field": name, "sketch": sketch, "filled": F.count(quoted(name))}

    sketches = aggregate_to_rows(
        _clean_with_merge_groups(records, fields),
        map(build_field_aggs, fields),
        by=["ano", "_group"],
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "distinct_estimate"
    )
    return sketches.groupBy("ano", "field").agg(
        F.sum("filled").alias("filled_count"), estimate
    )


def find_frequent_values(
    records: DataFrame, fields: Sequence[str] = RAW_FIELDS, min_support: float = 0.0075
) -> DataFrame:
    """Find cleaned values with an estimated row share of at least `min_support`, using single-pass top-k sketches."""

    def build_field_aggs(name: str) -> dict[str, Column | str]:
        sketch = F.expr(
            f"approx_top_k_accumulate({quoted(name)}, {_MAX_TRACKED_VALUES})"
        )
        return {"field": name, "sketch": sketch, "rows": F.count("*")}

    sketches = aggregate_to_rows(
        _clean_with_merge_groups(records, fields),
        map(build_field_aggs, fields),
        by=["_group"],
    )
    top_values = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES}), {_MAX_TRACKED_VALUES})"
    )
    return (
        sketches.groupBy("field")
        .agg(top_values.alias("leaders"), F.sum("rows").alias("rows"))
        .select(
            "field", "rows", F.inline("leaders").alias("raw_value", "count_estimate")
        )
        .filter(
            F.col("raw_value").isNotNull()
            & (F.col("count_estimate") >= F.col("rows") * min_support)
        )
        .drop("rows")
    )


def _clean_with_merge_groups(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Clean `fields` and add `_group`, derived from the partition ID, for the first stage of sketch merging."""
    return clean_fields(records, fields).withColumn(
        "_group", F.pmod(F.spark_partition_id(), F.lit(_NUM_MERGE_GROUPS))
    )
