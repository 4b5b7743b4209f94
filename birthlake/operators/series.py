"""Preprocessing and evaluation of multiple monthly time series.

A series table has key columns, `mes_ref` and a value column. Rows are deduplicated by series and date before any
window function runs, so window partition size is bounded by the number of dates, regardless of input duplicates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from birthlake.functions.dates import month_calendar
from birthlake.functions.numbers import from_unit_range, to_unit_range

SERIES_KEY = ("area_id", "indicador")

# The months that a complete series covers.
FIRST_MONTH = date(2013, 1, 1)
LAST_MONTH = date(2023, 12, 1)

# Backtests train through the cutoff and are scored on the year after it.
CUTOFF = date(2022, 12, 1)
TEST_MONTHS = 12


def _is_expected_month(first_month: date, last_month: date) -> Column:
    return F.col("mes_ref").between(first_month, last_month) & (
        F.dayofmonth("mes_ref") == 1
    )


def compute_coverage(
    df: DataFrame,
    key: Sequence[str] = SERIES_KEY,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Compute each series' coverage of the month starts from `first_month` to `last_month`, ignoring values."""
    expected = F.size(month_calendar(F.lit(first_month), F.lit(last_month)))
    observed = F.count("mes_ref").cast("int")
    matched = F.count_if(_is_expected_month(first_month, last_month)).cast("int")
    date_counts_df = df.groupBy(*key, "mes_ref").count()
    return date_counts_df.groupBy(*key).agg(
        F.sum("count").alias("row_count"),
        F.min("mes_ref").alias("first_date"),
        F.max("mes_ref").alias("last_date"),
        expected.alias("expected_months"),
        observed.alias("observed_dates"),
        (expected - matched).alias("missing_months"),
        (observed - matched).alias("extra_dates"),
    )


def find_calendar_mismatches(
    df: DataFrame,
    key: Sequence[str] = SERIES_KEY,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Return each series' missing month starts ('missing') and unexpected dates ('extra')."""
    is_expected = _is_expected_month(first_month, last_month)
    observed_df = df.groupBy(*key).agg(
        F.collect_set(F.when(is_expected, F.col("mes_ref"))).alias("months")
    )
    missing_month = F.explode(
        F.array_except(month_calendar(F.lit(first_month), F.lit(last_month)), "months")
    ).alias("mes_ref")
    missing_df = observed_df.select(*key, missing_month, F.lit("missing").alias("kind"))
    extra_df = (
        df.filter(~is_expected)
        .select(*key, "mes_ref")
        .distinct()
        .withColumn("kind", F.lit("extra"))
    )
    return missing_df.unionByName(extra_df)


def _deduplicate_observations(
    df: DataFrame, value_col: str, key: Sequence[str]
) -> DataFrame:
    """Deduplicate finite values to one row per series and date, with the original row count in `copies`."""
    valid_df = df.filter(
        F.col("mes_ref").isNotNull() & (F.abs(value_col) < float("inf"))
    )
    return valid_df.groupBy(*key, "mes_ref").agg(
        F.count("*").alias("copies"), F.min(value_col).alias("valor")
    )


def find_duplicate_dates(
    df: DataFrame, value_col: str = "indice_pct", key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the dates with multiple values in a series. `regularize` drops these series rather than pick a value."""
    return (
        _deduplicate_observations(df, value_col, key)
        .filter("copies > 1")
        .select(*key, "mes_ref", "copies")
    )


def regularize(
    df: DataFrame,
    value_col: str = "indice_pct",
    key: Sequence[str] = SERIES_KEY,
    cutoff: date = CUTOFF,
    extend_to: date | None = None,
) -> DataFrame:
    """Reindex each series to a continuous monthly calendar, returning `(key, mes_ref, valor, split)`.

    A series runs from its first value to its last, or to `extend_to` if that is later. Gaps are null, and values
    dated mid-month are ignored. `split` is 'train' up to `cutoff`, 'test' for the next year, then 'later'.
    The result is partitioned by `key`, so downstream windows and aggregations need no further shuffle.
    """
    series_window = Window.partitionBy(*key)
    ref_date = F.col("mes_ref")
    span_end = F.coalesce(
        F.date_sub(F.lead(ref_date).over(series_window.orderBy(ref_date)), 1),
        F.greatest(ref_date, F.lit(extend_to)),
    )
    spans_df = _deduplicate_observations(df, value_col, key).withColumns(
        {"until": span_end, "most_copies": F.max("copies").over(series_window)}
    )
    months_df = spans_df.filter("most_copies = 1").select(
        "*", F.explode(month_calendar(ref_date, F.col("until"))).alias("month")
    )

    month = F.col("month")
    split = F.when(month <= cutoff, "train").when(
        month <= F.add_months(F.lit(cutoff), TEST_MONTHS), "test"
    )
    return months_df.select(
        *key,
        month.alias("mes_ref"),
        F.when(month == ref_date, F.col("valor")).alias("valor"),
        split.otherwise("later").alias("split"),
    )


def min_max_scale(series_df: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Min-max scale regularized series by both the training range (for backtests) and the full range (for forecasts)."""
    series_window = Window.partitionBy(*key)
    value = F.col("valor")
    train_value = F.when(F.col("split") == "train", value)
    train_min = F.min(train_value).over(series_window)
    train_max = F.max(train_value).over(series_window)
    scaled = to_unit_range(value, train_min, train_max)
    return series_df.select(
        *key,
        "mes_ref",
        value,
        train_min.alias("train_min"),
        train_max.alias("train_max"),
        scaled.alias("scaled_train"),
        to_unit_range(
            value, F.min(value).over(series_window), F.max(value).over(series_window)
        ).alias("scaled_full"),
        F.round(from_unit_range(scaled, train_min, train_max), 8).alias("restored"),
    )


def build_training_windows(
    series_df: DataFrame, lookback: int = 12, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Build gap-free sliding windows over regularized series: a `target` and its `lookback` preceding `inputs`."""
    lookback_window = (
        Window.partitionBy(*key).orderBy("mes_ref").rowsBetween(-lookback, -1)
    )
    inputs = F.collect_list("valor").over(lookback_window).alias("inputs")
    windows_df = series_df.select(
        *key, "mes_ref", inputs, F.col("valor").alias("target"), "split"
    )
    return windows_df.filter(
        (F.size("inputs") == lookback) & F.col("target").isNotNull()
    )


def backtest_baseline(
    series_df: DataFrame, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Backtest a seasonal ARIMA (0,1,0)(0,1,0,12) baseline, which needs no fitting, on regularized series.

    The prediction is the value 12 months earlier plus the year-on-year change at the last training month.
    """
    series_window = Window.partitionBy(*key)
    lagged_df = series_df.withColumn(
        "year_before", F.lag("valor", 12).over(series_window.orderBy("mes_ref"))
    )
    train_month = F.when(F.col("split") == "train", F.col("mes_ref"))
    last_train_value, last_train_lag = (
        F.max_by(name, train_month).over(series_window)
        for name in ("valor", "year_before")
    )
    test_df = lagged_df.withColumn(
        "predicted", F.col("year_before") + last_train_value - last_train_lag
    ).filter("split = 'test'")
    return test_df.select(
        *key,
        "mes_ref",
        F.col("valor").alias("actual"),
        F.round("predicted", 8).alias("predicted"),
        F.round(F.col("valor") - F.col("predicted"), 8).alias("erro"),
    )


def compute_error_metrics(
    residuals_df: DataFrame, by: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute MAE, RMSE and MAPE from `erro` per group. MAPE skips months whose `actual` is zero."""
    error = F.col("erro")
    mae = F.avg(F.abs(error))
    return residuals_df.groupBy(*by).agg(
        F.count(error).cast("int").alias("months_scored"),
        mae.alias("mae"),
        # For errors of equal magnitude, floating-point rounding could otherwise put RMSE slightly below MAE.
        F.greatest(F.sqrt(F.avg(error * error)), mae).alias("rmse"),
        (100 * F.avg(F.abs(F.try_divide(error, F.col("actual"))))).alias("mape"),
    )
