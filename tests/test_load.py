"""Tests for fact table load restarts and warehouse constraint checks."""

from dataclasses import replace
from itertools import islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from birthlake.operators.constraints import (
    CATEGORY_RULES,
    count_violations,
    find_key_violations,
    find_orphan_codes,
)
from birthlake.operators.dimensions import build_category_dimension
from birthlake.plans.schema_check import find_constraint_violations
from birthlake.queries import inputs, warehouse_sql
from birthlake.schemas import DIM_FACILITY, DIM_MUNICIPALITY
from birthlake.sources.tables import read_table
from tests.support import assert_same_rows, birth, births


def list_parquet_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


@pytest.mark.parametrize("commits_before_stop", [1, 2])
def test_restarted_load_matches_uninterrupted_load(spark, awkward, commits_before_stop):
    load = inputs.create_fact_load(spark, awkward.path)
    staged_df = read_table(spark, awkward.path, "staged_births")
    initial_count = load.target.read().count()
    list(islice(load.commits(staged_df, slices=3), commits_before_stop))
    assert (
        initial_count
        < load.target.read().count()
        < len(awkward.sql(warehouse_sql.LOAD_FACT))
    )
    load.run(staged_df)
    awkward.assert_matches(load.target.read(), warehouse_sql.LOAD_FACT)


def test_key_check_accepts_valid_dimension_and_reports_duplicate_and_null_keys(spark):
    categories_df = build_category_dimension(spark)
    assert find_key_violations(categories_df, ["variavel", "codigo"]).count() == 0
    assert (
        count_violations(categories_df, CATEGORY_RULES).filter("violations > 0").count()
        == 0
    )
    codes_df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "code string")
    assert_same_rows(
        find_key_violations(codes_df, ["code"]).collect(), [("a", 2), (None, 1)]
    )


def test_schema_check_reports_duplicate_null_and_orphan_keys_across_tables(spark):
    municipalities_df = spark.createDataFrame(
        [("350950", None, "Campinas", "SP", None, None)] * 2, DIM_MUNICIPALITY
    )
    facilities_df = spark.createDataFrame([(None, 1)], DIM_FACILITY)
    fact_df = births(
        spark,
        [
            birth(1, codmunres_std="350950"),
            birth(1, codestab_std="0000123"),
            birth(None),
        ],
    )
    assert_same_rows(
        find_constraint_violations(
            fact_df, municipalities_df, facilities_df, build_category_dimension(spark)
        ).collect(),
        [
            ("dim_municipio_ibge", "cod_municipio_ibge6", "key", 2),
            ("dim_estabelecimento", "cod_estabelecimento", "key", 1),
            ("fato_nascimentos", "ano, run_id, source_row_number", "key", 3),
            ("fato_nascimentos", "source_row_number", "null", 1),
            ("fato_nascimentos", "codestab_std", "orphan", 1),
        ],
    )
