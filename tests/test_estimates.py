"""Tests comparing approximate aggregates and samples with exact results."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from birthlake.operators.sampling import sample_strata
from birthlake.queries import analytics, quality, quality_sql
from birthlake.registry import RAW_FIELDS


@pytest.fixture(params=["large", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_within_five_percent(spark, data):
    exact_counts = {
        (year, field): counts
        for year, field, *counts in data.sql(quality_sql.EXACT_DISTINCT_VALUES)
    }
    rows = quality.approx_distinct_values(spark, data.path).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        {(year, field) for year, _ in exact_counts for field in RAW_FIELDS}
    )
    for year, field, populated_count, estimate in rows:
        exact_populated, exact_distinct = exact_counts.get((year, field), (0, 0))
        assert populated_count == exact_populated and (estimate == 0) == (
            populated_count == 0
        )
        assert abs(estimate - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(spark, data):
    [(total,)] = data.sql("SELECT count(*) FROM raw_births")
    exact_counts = {
        (field, value): count
        for field, value, count in data.sql(quality_sql.EXACT_VALUE_COUNTS)
    }
    estimates = {
        (field, value): count
        for field, value, count in quality.frequent_values(spark, data.path).collect()
    }
    assert {key for key, count in exact_counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    assert all(
        exact_counts[key] >= 0.005 * total >= abs(count - exact_counts[key])
        for key, count in estimates.items()
    )


def test_weight_percentile_rank_error_is_within_one_percent(spark, data):
    weights_sql = """SELECT semagestac, sexo, list(peso_int) FROM fact_births
                WHERE semagestac IS NOT NULL AND peso_int IS NOT NULL GROUP BY ALL"""
    weights = {(weeks, sex): values for weeks, sex, values in data.sql(weights_sql)}
    rows = analytics.approx_weight_percentiles(spark, data.path).collect()
    assert {(row.semagestac, row.sexo): row.nascidos for row in rows} == {
        key: len(v) for key, v in weights.items()
    }
    for weeks, sex, group_size, *estimates in rows:
        values = weights[weeks, sex]
        assert estimates == sorted(estimates) and set(estimates) <= set(values)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * group_size + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * group_size - 1
            )


def test_sample_returns_ten_percent_of_each_stratum_unmodified(spark, data):
    sample = analytics.stratified_sample(spark, data.path).collect()
    quotas = data.sql(
        "SELECT ano, codmunres_uf, (count(*) + 9) // 10 FROM fact_births GROUP BY ALL"
    )
    assert Counter((row.ano, row.codmunres_uf) for row in sample) == {
        (year, state): n for year, state, n in quotas
    }
    assert len(set(sample)) == len(sample) and set(map(tuple, sample)) <= set(
        data.sql("SELECT * FROM fact_births")
    )


@pytest.mark.parametrize("column", ["peso_int", "source_row_number"])
def test_sample_is_unbiased(spark, large, column):
    sample = [
        value
        for (value,) in analytics.stratified_sample(spark, large.path)
        .select(column)
        .dropna()
        .collect()
    ]
    [(mean, stddev)] = large.sql(
        f"SELECT avg({column}), stddev({column}) FROM fact_births"
    )
    assert abs(statistics.fmean(sample) - mean) < 4 * stddev / math.sqrt(len(sample))


def test_sample_matches_full_sort_by_hash_regardless_of_partitioning(spark):
    input_df = spark.range(30_000).withColumn(
        "stratum", F.when(F.col("id") >= 100, "large")
    )

    def sample_ids(df, fraction=0.07, seed=1):
        return {
            row.id
            for row in sample_strata(df, ["stratum"], ["id"], fraction, seed).collect()
        }

    sorted_ids = [
        row.id for row in input_df.orderBy(F.xxhash64(F.lit(1), "id")).collect()
    ]
    expected = {
        *[n for n in sorted_ids if n < 100][:7],
        *[n for n in sorted_ids if n >= 100][:2093],
    }
    assert (
        sample_ids(input_df)
        == sample_ids(input_df.repartition(5))
        == expected
        != sample_ids(input_df, seed=2)
    )
    assert len(sample_ids(input_df, fraction=1)) == 30_000
    with pytest.raises(ValueError):
        sample_ids(input_df, fraction=0)
