"""Tests comparing queries with their reference SQL on typical and edge-case datasets."""

import re

import pytest

from birthlake.queries import (
    analytics,
    cleaning,
    cleaning_sql,
)

ORDERED_QUERIES = (
    analytics.preterm_rate_monthly,
    analytics.low_weight_rate_monthly,
    analytics.births_by_state_year,
    analytics.top_facilities,
    analytics.mean_weight_by_state_year,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            cleaning.harmonize_records,
            cleaning_sql.HARMONIZED_ROWS,
            id="harmonize_records",
        ),
        pytest.param(
            cleaning.build_staging_file,
            cleaning_sql.STAGING_ROWS_AS_TEXT,
            id="build_staging_file",
        ),
        pytest.param(
            cleaning.cast_staging, cleaning_sql.TYPED_STAGING_ROWS, id="cast_staging"
        ),
    ],
)
def test_query_has_single_run_id_and_matches_reference_sql(
    spark, data, query, statement
):
    actual_df = query(spark, data.path)
    [(run_id,)] = actual_df.select("run_id").distinct().collect()
    assert re.fullmatch(r"\d{8}T\d{6}Z", run_id)
    data.assert_matches(actual_df.drop("run_id"), statement)
