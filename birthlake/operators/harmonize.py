"""Cleaning and enrichment of raw birth records. No step drops, merges or shuffles a record."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthlake.functions.categories import category_label
from birthlake.functions.parsing import (
    bounded_int,
    day_month_year,
    facility_code,
    municipality_code,
)
from birthlake.functions.text import clean_text, empty_to_null, quoted
from birthlake.operators.lookup import Lookup
from birthlake.registry import (
    CODEBOOK,
    LABELLED_FIELDS,
    MEASURES,
    MISSING_MARKERS,
    MUNICIPALITY_FIELDS,
    RAW_FIELDS,
    TRANSFORM_VERSION,
    Measure,
)
from birthlake.schemas import DERIVED, RECORD_KEY

# Raw source fields for the derived columns.
KEY_FIELDS = ("dtnasc", *MEASURES, *LABELLED_FIELDS, *MUNICIPALITY_FIELDS, "codestab")


@dataclass(frozen=True)
class CleaningRules:
    """Configurable harmonization rules. `measures` and `codebook` override the registry's entries by field."""

    markers: Sequence[str] = MISSING_MARKERS
    measures: Mapping[str, Measure] = field(default_factory=dict)
    codebook: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


STANDARD_RULES = CleaningRules()


def clean_values_as_array(
    fields: Sequence[str], markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Return `fields` as one array column, with values trimmed and missing-value markers replaced by null.

    Applying the expression once over an array keeps the query plan small. Repeating it for 68 columns generates
    more code than the JVM will compile and runs several times slower. Spark cannot prune unused array elements,
    so pass only the fields you need.
    """
    values = F.expr(f"CAST(array({', '.join(map(quoted, fields))}) AS array<string>)")
    return F.transform(values, lambda value: clean_text(value, markers))


def _cleaned_field_exprs(fields: Sequence[str]) -> dict[str, str]:
    """Map each field to a SQL expression that extracts it from the `_cleaned` array, aliased to the field name."""
    return {
        name: f"get(_cleaned, {index}) AS {quoted(name)}"
        for index, name in enumerate(fields)
    }


def clean_fields(
    records: DataFrame, fields: Sequence[str], markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace `fields` with their cleaned values, leaving other columns unchanged."""
    field_exprs = _cleaned_field_exprs(fields)
    cleaned = records.withColumn("_cleaned", clean_values_as_array(fields, markers))
    return cleaned.selectExpr(
        *[field_exprs.get(name, quoted(name)) for name in records.columns]
    )


def standardize_municipality_codes() -> dict[str, Column]:
    """Return expressions for the six-digit birthplace and residence municipality codes."""
    return {
        f"{name}_std": municipality_code(F.col(name)) for name in MUNICIPALITY_FIELDS
    }


def standardize_facility_code() -> dict[str, Column]:
    """Return expressions for the seven-digit facility code and a flag indicating whether it was well formed."""
    code = facility_code(F.col("codestab"))
    return {"codestab_std": code, "codestab_valid": code.isNotNull().cast("smallint")}


def parsed_birth_date() -> dict[str, Column]:
    """Return the expression that parses the raw birth date into a date column."""
    return {"dtnasc_iso": day_month_year(F.col("dtnasc"))}


def parsed_measures(rules: CleaningRules = STANDARD_RULES) -> dict[str, Column]:
    """Parse mother's age, birth weight, Apgar scores and prenatal visits as integers, nulling out-of-range values."""
    return {
        f"{name}_int": bounded_int(
            F.col(name), *rules.measures.get(name, MEASURES[name])
        )
        for name in MEASURES
    }


def map_category_labels(rules: CleaningRules = STANDARD_RULES) -> dict[str, Column]:
    """Map sex, race or colour, and delivery type codes to labels. The fields must already be cleaned."""
    codebook = {**CODEBOOK, **rules.codebook}
    return {
        f"{name}_desc": category_label(F.col(name), codebook[name])
        for name in LABELLED_FIELDS
    }


def build_municipality_lookup(municipalities: DataFrame) -> Lookup:
    """Build a lookup of state and name from the municipality dimension, keyed by six-digit code."""
    attributes = [
        empty_to_null(F.col(name)).alias(name) for name in ("uf", "municipio_nome")
    ]
    return Lookup.measured(
        municipalities.select("cod_municipio_ibge6", *attributes), "cod_municipio_ibge6"
    )


def with_geography(records: DataFrame, municipality_lookup: Lookup) -> DataFrame:
    """Add the code, state and name of the birthplace and residence. Unmatched codes get a null state and name."""
    records = records.withColumns(standardize_municipality_codes())
    for name in MUNICIPALITY_FIELDS:
        records = municipality_lookup.attach(
            records,
            f"{name}_std",
            **{f"{name}_uf": "uf", f"{name}_nome": "municipio_nome"},
        )
    return records


def harmonize(
    records: DataFrame,
    municipality_lookup: Lookup,
    run_id: str,
    fields: Sequence[str] = RAW_FIELDS,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Return the cleaned `fields` of each record, followed by the derived columns.

    `records` must contain `fields` as strings, plus `source_zip`, `source_row_number` and `ano`. Invalid values
    are nulled only in the derived column, so the original field retains the source value. `missing_count` covers
    all of `fields`, including those absent from the record's source file.
    """
    field_exprs = _cleaned_field_exprs(fields)
    # Keep the fields packed in an array through the joins. As separate columns, they would make the whole-stage
    # codegen output too large for the JVM to compile.
    packed = records.select(
        *RECORD_KEY,
        "ano",
        clean_values_as_array(fields, rules.markers).alias("_cleaned"),
    )
    with_key_fields = packed.selectExpr(
        "*", *[field_exprs.get(name, f"string(NULL) AS {name}") for name in KEY_FIELDS]
    )
    enriched = with_geography(with_key_fields, municipality_lookup).withColumns(
        {
            "transform_version": F.lit(TRANSFORM_VERSION),
            "run_id": F.lit(run_id),
            "year": F.col("ano"),
            **standardize_facility_code(),
            **parsed_birth_date(),
            **parsed_measures(rules),
            **map_category_labels(rules),
            "missing_count": F.size(F.filter("_cleaned", F.isnull)).cast("smallint"),
        }
    )
    return enriched.selectExpr(*field_exprs.values(), *DERIVED.names)
