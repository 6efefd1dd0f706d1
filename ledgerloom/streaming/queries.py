"""Entry points that run each streaming job from scratch by replaying a directory of feed tables as streams."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import Books
from ledgerloom.functions.period import REPORTING_PERIOD, Period
from ledgerloom.sources.feeds import SUBSCRIPTIONS
from ledgerloom.streaming.ingest import ExpenseIngest
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.matching import PaymentMatching
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.totals import (
    MRR_DAY,
    CurrentMrr,
    DailyCashFlow,
    FeedMonitor,
    MonthlyRevenue,
)


def stream_expense_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest expenses as they arrive instead of once a day.

    Returns one row per distinct feed row, from the fact table or quarantine, with the outcome that routed it there.
    """
    return _run_replay(ExpenseIngest(Books(spark, data_dir).warehouse()), data_dir)


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute monthly revenue per country, updating it with each batch of sales.

    Returns the same rows as `monthly_revenue`. A late-arriving sale counts in the month of its transaction date.
    """
    return _run_replay(
        MonthlyRevenue(Books(spark, data_dir).warehouse(), period), data_dir
    )


def stream_daily_cash_flow(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute daily revenue, spend and year-to-date balance, updating them with each batch of sales or expenses.

    Returns one row per day with a sale or an expense, rounded to cents.
    """
    return _run_replay(
        DailyCashFlow(Books(spark, data_dir).warehouse(), period), data_dir
    )


def stream_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to sales as both arrive, and report sales that remain unpaid.

    Returns one row per sale and payment received from 7 days before to 60 days after it. An unmatched sale gets
    one row with null payment columns.
    """
    return _run_replay(PaymentMatching(Books(spark, data_dir).warehouse()), data_dir)


def stream_current_mrr(
    spark: SparkSession, data_dir: str, as_of: date = MRR_DAY
) -> DataFrame:
    """Compute MRR per plan on `as_of`, updating it with each batch of subscription changes.

    Returns one row per plan with an active subscription covering that date.
    """
    job = CurrentMrr(Books(spark, data_dir).warehouse(), as_of)
    job.subscriptions.start_from(Books(spark, data_dir).delivered(SUBSCRIPTIONS))
    return _run_replay(job, data_dir)


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly data quality metrics for the sales feed, to catch a broken export before the daily run.

    Returns one row per arrival hour, counting rows, duplicates, missing IDs, negative amounts, invalid dates and
    late rows.
    """
    return _run_replay(FeedMonitor(Books(spark, data_dir).warehouse()), data_dir)


def _run_replay(job: StreamJob, data_dir: str) -> DataFrame:
    replay(job, Books(job.spark, data_dir))
    return job.result()
