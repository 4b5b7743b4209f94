"""Queries that validate, prepare, backtest and forecast the monthly series submitted by reporting areas."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthlake.models import forecasting
from birthlake.models.lstm import Lstm
from birthlake.models.sarima import Sarima, search_orders, summarize_fits
from birthlake.operators import series
from birthlake.plans.study import forecast_areas, run_comparison
from birthlake.sources.tables import read_table
from birthlake.storage import store_table, new_working_path

log = logging.getLogger(__name__)


def _read_indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_series")


def _read_regularized_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.regularize(_read_indicator_series(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' coverage of the 132 months in 2013-2023."""
    return series.compute_coverage(_read_indicator_series(spark, data_dir))


def calendar_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing months and unexpected dates for each series."""
    return series.find_calendar_mismatches(_read_indicator_series(spark, data_dir))


def rejected_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series rejected for duplicate dates, with one row per series and duplicated date."""
    return series.find_duplicate_dates(_read_indicator_series(spark, data_dir))


def regularize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each valid series to a continuous monthly calendar and assign the train/test split.

    Series with duplicate dates are dropped with a warning; `rejected_series` lists them all.
    """
    agg_exprs = [
        F.count_distinct(*series.SERIES_KEY),
        F.min(F.struct(*series.SERIES_KEY, "mes_ref")),
    ]
    rejected_count, example = rejected_series(spark, data_dir).agg(*agg_exprs).first()
    if rejected_count:
        log.warning(
            "rejecting %d series with repeated dates, such as area %s, %s, on %s",
            rejected_count,
            *example
        )
    return _read_regularized_series(spark, data_dir)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each series by its training range and its full range, and include the inverse transform."""
    return series.min_max_scale(_read_regularized_series(spark, data_dir))


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build LSTM training examples by pairing each month's value with the previous twelve."""
    return series.build_training_windows(_read_regularized_series(spark, data_dir))


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly actuals, predictions and residuals for 2023 using the parameter-free seasonal baseline."""
    return series.backtest_baseline(_read_regularized_series(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's MAE, RMSE and MAPE per series as a benchmark for fitted models."""
    return series.compute_error_metrics(forecast_residuals(spark, data_dir))


def sarima_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit SARIMA to each series through 2022 and backtest it on 2023."""
    return forecasting.backtest(_read_regularized_series(spark, data_dir), Sarima())


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit SARIMA to each full series and forecast over 1-, 3- and 6-month horizons."""
    return forecasting.forecast(_read_regularized_series(spark, data_dir), Sarima())


def sarima_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each series' SARIMA coefficients, error variance, likelihood and convergence status."""
    return store_table(
        summarize_fits(_read_regularized_series(spark, data_dir), Sarima()),
        new_working_path(spark, "fits"),
    )


def sarima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2023 backtest errors of candidate ARIMA orders, flagging the best order for each series."""
    return search_orders(_read_regularized_series(spark, data_dir))


def lstm_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an LSTM on each series through 2022 and backtest it on 2023."""
    return forecasting.backtest(_read_regularized_series(spark, data_dir), Lstm())


def lstm_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an LSTM on each full series and forecast over 1-, 3- and 6-month horizons."""
    return forecasting.forecast(_read_regularized_series(spark, data_dir), Lstm())


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 2023 backtest errors of SARIMA and the LSTM for each series."""
    return run_comparison(
        _read_indicator_series(spark, data_dir), new_working_path(spark, "study")
    )


def fact_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast both indicators from the fact table for the first half of 2024, nationally and per state."""
    return forecast_areas(read_table(spark, data_dir, "fact_births"))
