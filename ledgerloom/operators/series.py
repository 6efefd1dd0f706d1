"""Trend statistics, linear forecasts and percentage shares, computed across multiple monthly time series.

A series DataFrame has the `keys` columns, `periodo` (first day of the month) and `value_usd`, with one row per
series and month. Missing months are not filled in: observed months are treated as consecutive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from ledgerloom.functions.money import round_half_even

MONTHS_AHEAD = 3
MIN_TREND_MONTHS = 2
MIN_FORECAST_HISTORY_MONTHS = 3

# Forecasts below this threshold are either negative or floating-point noise around zero.
_EPSILON_USD = 1e-6


def floor_at_zero(forecast: Column) -> Column:
    """Clamp a forecast at zero, since revenue and spend cannot be negative."""
    return when(forecast < _EPSILON_USD, 0.0).otherwise(forecast)


def linear_forecast(
    series_df: DataFrame, keys: Sequence[str], months_ahead: int = MONTHS_AHEAD
) -> DataFrame:
    """Extrapolate each series' least-squares fit for `months_ahead` months past its last observation.

    Returns `periodo`, `n_periodos` and the unrounded `forecast_usd`. Series with too little history are omitted.
    """
    regression_df = (
        _with_position(series_df, keys)
        .groupBy(*keys)
        .agg(
            regr_slope("value_usd", "position").alias("slope"),
            regr_intercept("value_usd", "position").alias("intercept"),
            F.max("position").alias("position"),
            F.max("periodo").alias("periodo"),
        )
    )
    return _extrapolate_trends(regression_df, months_ahead).select(
        *keys,
        col("target").alias("periodo"),
        (col("position") + 1).alias("n_periodos"),
        "forecast_usd"
    )


def backtest_forecasts(
    series_df: DataFrame, keys: Sequence[str], months_ahead: int = MONTHS_AHEAD
) -> DataFrame:
    """Backtest `linear_forecast` over an expanding window, using only the data available as of each month.

    Returns the input rows with `horizon`, the `target` month and `forecast_usd` added.
    """
    expanding_window = _series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    regression_df = _with_position(series_df, keys).withColumns(
        {
            "slope": regr_slope("value_usd", "position").over(expanding_window),
            "intercept": regr_intercept("value_usd", "position").over(expanding_window),
        }
    )
    return _extrapolate_trends(regression_df, months_ahead).select(
        *series_df.columns, "horizon", "target", "forecast_usd"
    )


def trend(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each series' mean, min, max, first-to-last percent change and volatility.

    Volatility is the sample standard deviation of month-over-month percent changes. Zero-to-zero
    steps are ignored. A change from zero to a nonzero value is undefined and makes the volatility null.
    """
    value = col("value_usd")
    prev_value = col("before")
    first = min_by(value, "periodo")
    last = max_by(value, "periodo")
    volatility = stddev_samp(try_divide(value, prev_value) - 1) * 100
    undefined_change_count = count_if((prev_value == 0) & (value != 0))
    return (
        series_df.withColumn("before", lag(value).over(_series_window(keys)))
        .groupBy(*keys)
        .agg(
            round_half_even(avg(value), 2).alias("media_mensual"),
            round_half_even(F.max(value), 2).alias("max_mensual"),
            round_half_even(F.min(value), 2).alias("min_mensual"),
            round_half_even(percent(last - first, first, if_zero=0.0), 1).alias(
                "cambio_total_pct"
            ),
            when(undefined_change_count == 0, round_half_even(volatility, 1)).alias(
                "volatilidad_pct"
            ),
            count("*").alias("n_periodos"),
        )
        .filter(col("n_periodos") >= MIN_TREND_MONTHS)
    )


def percent(
    numerator: Column, denominator: Column, if_zero: float | None = None
) -> Column:
    """Return `numerator` as a percentage of `denominator`, or `if_zero` when the denominator is 0."""
    return when(denominator == 0, lit(if_zero)).otherwise(numerator / denominator * 100)


def with_share(totals_df: DataFrame, amount_col: str) -> DataFrame:
    """Add `pct`, each row's percentage of the sum of `amount_col`; null if that sum is 0."""
    grand_total = totals_df.select(F.sum(amount_col)).scalar()
    return totals_df.withColumn(
        "pct", round_half_even(try_divide(amount_col, grand_total) * 100, 2)
    )


def _series_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("periodo")


def _with_position(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return series_df.withColumn("position", row_number().over(_series_window(keys)) - 1)


def _extrapolate_trends(regression_df: DataFrame, months_ahead: int) -> DataFrame:
    if months_ahead < 1:
        raise ValueError("A forecast must reach at least one month ahead")
    prediction = col("intercept") + col("slope") * (col("position") + col("horizon"))
    return (
        regression_df.filter(col("position") + 1 >= MIN_FORECAST_HISTORY_MONTHS)
        .withColumn("horizon", explode(sequence(lit(1), lit(months_ahead))))
        .withColumns(
            {
                "target": add_months("periodo", "horizon"),
                "forecast_usd": floor_at_zero(prediction),
            }
        )
    )
