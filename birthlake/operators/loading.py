"""Preparation and validation of staged rows for loading into the fact table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthlake.functions.categories import recode_sex, restrict_domain
from birthlake.operators.constraints import FACT_RULES, failed_rules
from birthlake.operators.lookup import Lookup
from birthlake.registry import CODEBOOK, STUDY_YEARS, YearRange
from birthlake.schemas import FACT_KEY, STAGED_KEY
from birthlake.storage import materialize


def build_foreign_key_lookups(
    municipalities: DataFrame, facilities: DataFrame
) -> dict[str, Lookup]:
    """Map each foreign key column of the fact table to a lookup of the referenced dimension's keys."""
    municipality_lookup = Lookup.measured(
        municipalities.select("cod_municipio_ibge6"), "cod_municipio_ibge6"
    )
    facility_lookup = Lookup.measured(
        facilities.select("cod_estabelecimento"), "cod_estabelecimento"
    )
    return {
        "codmunnasc_std": municipality_lookup,
        "codmunres_std": municipality_lookup,
        "codestab_std": facility_lookup,
    }


def nullify_orphan_codes(
    staged: DataFrame, dimensions: Mapping[str, Lookup]
) -> DataFrame:
    """Null foreign keys with no match in their dimension. Rows, state columns and the facility flag are preserved."""
    for column, dimension in dimensions.items():
        staged = dimension.attach(staged, column, **{column: dimension.key[0]})
    return staged


def recode(staged: DataFrame) -> DataFrame:
    """Restrict categorical variables to their codebook domains. Label columns still describe the source values."""
    restricted = {
        variable: restrict_domain(F.col(variable), codes)
        for variable, codes in CODEBOOK.items()
    }
    return staged.withColumns({**restricted, "sexo": recode_sex(F.col("sexo"))})


def prepare_for_load(staged: DataFrame, dimensions: Mapping[str, Lookup]) -> DataFrame:
    """Null orphan foreign keys and recode categories. Rows that still violate a rule are quarantined on load."""
    return recode(nullify_orphan_codes(staged, dimensions))


def explain_load(
    prepared: DataFrame,
    existing: DataFrame,
    years: YearRange = STUDY_YEARS,
    key: Sequence[str] = FACT_KEY,
) -> DataFrame:
    """Dry-run a load, returning each distinct prepared row's count (`copies`), `outcome` and `failed_rules`."""
    validated = prepared.withColumn("failed_rules", failed_rules(FACT_RULES))
    records = materialize(
        validated.groupBy(*STAGED_KEY, "ano", "failed_rules").agg(
            F.count("*").alias("copies")
        )
    )
    is_valid = F.size("failed_rules") == 0

    incoming_keys = records.select(
        *key, F.when(is_valid, F.col("source_zip")).alias("archive")
    )
    existing_keys = existing.filter(years.covers()).select(
        *key, F.lit(True).alias("is_stored")
    )
    key_conflicts = (
        incoming_keys.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.min("archive").alias("winner"),
            F.bool_or("is_stored").alias("is_stored"),
            F.count("*").alias("claims"),
        )
        .filter("claims > 1")
    )
    outcome = (
        F.when(~years.covers(), "out_of_range")
        .when(~is_valid, "quarantined")
        .when(F.col("is_stored"), "already_loaded")
        .when(F.col("winner") != F.col("source_zip"), "key_taken")
        .otherwise("inserted")
    )
    with_conflicts = Lookup.growing(key_conflicts, *key).attach(
        records, *key, winner="winner", is_stored="is_stored"
    )
    return with_conflicts.select(
        *STAGED_KEY, "ano", "copies", outcome.alias("outcome"), "failed_rules"
    )
