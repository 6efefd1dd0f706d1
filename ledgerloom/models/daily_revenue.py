"""Daily revenue model per country: a linear trend with day-of-week fixed effects.

Days without sales count as 0.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    regr_slope,
    row_number,
    sequence,
    sqrt,
    unix_date,
    weekday,
    when,
)

from ledgerloom.functions.period import Period
from ledgerloom.operators.series import floor_at_zero

DAYS_AHEAD = 31

# A day is anomalous if its absolute residual exceeds this multiple of the RMSE.
ANOMALY_RMSE_THRESHOLD = 3.0


def forecast_daily_revenue(
    sales: DataFrame, period: Period, days_ahead: int = DAYS_AHEAD
) -> DataFrame:
    """Return the least-squares forecast for the days after the period, with the fit's root mean squared error."""
    return (
        _with_fitted_values(_build_daily_series(sales, period, days_ahead))
        .filter(col("revenue").isNull())
        .select(
            "country",
            "date_day",
            floor_at_zero(col("fitted")).alias("forecast_usd"),
            "rmse_usd",
        )
    )


def find_anomalous_days(
    sales: DataFrame, period: Period, threshold: float = ANOMALY_RMSE_THRESHOLD
) -> DataFrame:
    """Return the days in the period whose absolute residual exceeds `threshold` times the fit's RMSE."""
    residual = col("revenue") - col("fitted")
    return (
        _with_fitted_values(_build_daily_series(sales, period, days_ahead=0))
        # Require a residual above one cent so that rounding noise from a perfect fit is not flagged.
        .filter(
            F.abs(residual) > greatest(col("rmse_usd") * threshold, lit(0.01))
        ).select(
            "country",
            "date_day",
            col("revenue").alias("revenue_usd"),
            col("fitted").alias("expected_usd"),
            (residual / col("rmse_usd")).alias("z_score"),
        )
    )


def _with_fitted_values(daily_df: DataFrame) -> DataFrame:
    """Fit on the days with non-null `revenue`, and add each day's `fitted` value and the country's `rmse_usd`.

    Centring time and revenue on their weekday means removes the seven fixed effects from the regression.
    Only the slope remains, so window functions can fit all countries at once, each over one row per day.
    """
    weekday_window = Window.partitionBy("country", weekday("date_day"))
    country_window = Window.partitionBy("country")
    epoch_day = unix_date("date_day")
    revenue = col("revenue")
    mean_epoch_day = avg(when(revenue.isNotNull(), epoch_day)).over(weekday_window)
    return (
        daily_df.withColumns(
            {
                "level": avg(revenue).over(weekday_window),
                "offset": epoch_day - mean_epoch_day,
            }
        )
        .withColumn(
            "slope", regr_slope(revenue - col("level"), "offset").over(country_window)
        )
        .withColumn("fitted", col("level") + col("slope") * col("offset"))
        .withColumn(
            "rmse_usd", sqrt(avg((revenue - col("fitted")) ** 2).over(country_window))
        )
    )


def _build_daily_series(sales: DataFrame, period: Period, days_ahead: int) -> DataFrame:
    """Build a gap-filled daily `revenue` series per non-null country, followed by nulls for the forecast horizon."""
    date_window = Window.partitionBy("country").orderBy("transaction_date")
    date_range = sequence(
        when(row_number().over(date_window) == 1, lit(period.first_day)).otherwise(
            col("transaction_date")
        ),
        coalesce(
            lead("transaction_date").over(date_window) - 1,
            lit(period.last_day + timedelta(days_ahead)),
        ),
    )
    revenue = when(col("date_day") == col("transaction_date"), col("sold")).when(
        period.holds("date_day"), 0.0
    )
    return (
        sales.filter(period.holds("transaction_date") & col("country").isNotNull())
        .groupBy("country", "transaction_date")
        .agg(F.sum("total_usd").alias("sold"))
        .withColumn("days", date_range)
        .withColumn("date_day", explode("days"))
        .select("country", "date_day", revenue.alias("revenue"))
    )
