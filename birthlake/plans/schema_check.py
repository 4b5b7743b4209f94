"""Validate a stored star schema against the constraints that a database would enforce on write."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthlake.operators.constraints import (
    CATEGORY_RULES,
    FACILITY_RULES,
    FACT_RULES,
    MUNICIPALITY_RULES,
    Rule,
    find_key_violations,
    list_violations,
    find_orphan_codes,
)
from birthlake.operators.loading import build_foreign_key_lookups
from birthlake.plans.warehouse import CATEGORIES, FACILITIES, FACT, MUNICIPALITIES
from birthlake.schemas import FACT_KEY


def find_constraint_violations(
    births_df: DataFrame,
    municipalities_df: DataFrame,
    facilities_df: DataFrame,
    categories_df: DataFrame,
    key: Sequence[str] = FACT_KEY,
) -> DataFrame:
    """Count violating rows per table, column and `problem` type. The result is empty for a valid warehouse.

    Checks column-level rules, duplicate or null keys ('key') and referential integrity ('orphan').
    """
    municipality_codes_df = municipalities_df.select("cod_municipio_ibge6").distinct()
    orphans_df = find_orphan_codes(
        births_df,
        build_foreign_key_lookups(
            municipality_codes_df,
            facilities_df.select("cod_estabelecimento").distinct(),
        ),
    )
    violation_dfs = [
        _find_table_violations(FACT, births_df, key, FACT_RULES),
        _find_table_violations(
            MUNICIPALITIES,
            municipalities_df,
            ["cod_municipio_ibge6"],
            MUNICIPALITY_RULES,
        ),
        _find_table_violations(
            FACILITIES, facilities_df, ["cod_estabelecimento"], FACILITY_RULES
        ),
        _find_table_violations(
            CATEGORIES, categories_df, ["variavel", "codigo"], CATEGORY_RULES
        ),
        orphans_df.select(
            F.lit(FACT).alias("table_name"),
            "column_name",
            F.lit("orphan").alias("problem"),
            "row_count",
        ),
    ]
    by_constraint = reduce(DataFrame.unionByName, violation_dfs).groupBy(
        "table_name", "column_name", "problem"
    )
    return by_constraint.agg(F.sum("row_count").alias("row_count"))


def _find_table_violations(
    table_name: str, df: DataFrame, key: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    key_violations_df = find_key_violations(df, key).select(
        F.lit(", ".join(key)).alias("column_name"),
        F.lit("key").alias("problem"),
        "row_count",
    )
    rule_violations_df = list_violations(df, rules, F.lit(1).alias("row_count"))
    return key_violations_df.unionByName(rule_violations_df).withColumn(
        "table_name", F.lit(table_name)
    )
