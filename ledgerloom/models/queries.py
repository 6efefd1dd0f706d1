"""Entry points that train and apply each model directly from a directory of feed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import Books
from ledgerloom.functions.period import REPORTING_PERIOD, REPORTING_YEAR, Period
from ledgerloom.models import categories, clusters, daily_revenue, risk


def expense_category_model(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Predict a category for new and uncategorised expenses.

    Trains on categorised expenses dated before the year's last quarter, using provider, size and country. Returns
    one row per expense outside the training set.
    """
    return categories.classify_new_expenses(
        Books(spark, data_dir).expenses(), date(year, 10, 1)
    )


def subscription_cancellation_model(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Predict the cancellation probability of each recent subscription.

    Trains on subscriptions started before July of the year, using plan, price, channel and segment. Returns one
    row per later subscription, with its actual outcome to date.
    """
    feeds = Books(spark, data_dir)
    return risk.score_cancellation_risk(
        feeds.subscriptions(), feeds.customers(), date(year, 7, 1)
    )


def late_payment_model(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Predict the probability that each recent sale is not paid in full within 30 days.

    Trains on the year's sales through August, whose payment terms have all ended by October. Returns one row per
    transaction in the last quarter, with its actual outcome.
    """
    feeds = Books(spark, data_dir)
    settlements_df = risk.settlements(*feeds.sales_and_their_payments()).filter(
        Period.of(year).holds("sale_date")
    )
    return risk.score_late_payment_risk(
        settlements_df, feeds.customers(), date(year, 10, 1)
    )


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Forecast each country's daily revenue for the 31 days after the period.

    Returns one row per non-null country and day, from a least-squares trend with day-of-week effects, along with
    the fit's RMSE.
    """
    return daily_revenue.forecast_daily_revenue(
        Books(spark, data_dir).sales(period), period
    )


def unusual_revenue_days(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Find days on which a country's revenue is an outlier for its trend and weekday.

    Returns one row per anomalous country and day. These can indicate a missing feed delivery or a mistyped amount.
    """
    return daily_revenue.find_anomalous_days(
        Books(spark, data_dir).sales(period), period
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Segment customers into five clusters by purchasing behaviour, for targeting.

    Returns one row per customer with sales, with recency, number of sales, revenue and a k-means cluster, numbered
    in ascending order of spend.
    """
    return clusters.with_cluster(
        clusters.buying_habits(Books(spark, data_dir).sales(period), period)
    )
