"""Entry points that run the batch jobs on a directory of feed tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.analysis.narrative import LanguageModel
from ledgerloom.books import Books
from ledgerloom.concurrency import parallel_map
from ledgerloom.functions.period import REPORTING_PERIOD, Period
from ledgerloom.mart.queries import monthly_expenses, monthly_mrr, monthly_revenue
from ledgerloom.mart.star import CALENDAR_TABLE
from ledgerloom.plans import analysis, transform
from ledgerloom.plans.daily import DailyRun
from ledgerloom.plans.extract import extract, load_feeds
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.feeds import FEEDS
from ledgerloom.sources.scratch import scratch_folder
from ledgerloom.sources.warehouse import Warehouse


def extract_load_raw(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the extract job on the feeds, exported unchanged as a CSV delivery.

    Overwrites the six raw tables and returns the load report: one row per feed, with counts of rows read,
    dropped and loaded.
    """
    with _export_csv_delivery(spark, data_dir) as delivery:
        return extract(delivery, Warehouse(spark, warehouse_dir))


def daily_full_run(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run extract, transform and analysis on the feeds, exported unchanged as a CSV delivery.

    Overwrites every warehouse table and returns the outlook: one row per series and month, actual or
    forecast.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with _export_csv_delivery(spark, data_dir) as delivery:
        DailyRun(warehouse, delivery, period).run()
    return warehouse.read(analysis.OUTLOOK)


def build_finance_mart(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the raw tables and run the transform job with non-blocking data quality checks.

    Overwrites staging, the star schema, views and check report. Returns one row per dimension and fact table,
    with control totals: row count, distinct key count and USD amount.
    """
    warehouse = _load_raw_warehouse(spark, data_dir, warehouse_dir)
    return transform.summarise_tables(transform.transform(warehouse, period))


def gated_mart_build(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the raw tables and run the transform job, skipping models downstream of a table that fails its checks.

    Returns one row per raw table, dimension, fact and view: passed, failed or skipped. Dashboards keep the last
    good version of skipped models.
    """
    warehouse = _load_raw_warehouse(spark, data_dir, warehouse_dir)
    transform.transform(warehouse, period, gate=True)
    return warehouse.read(transform.BUILD_STATUS).filter(col("model") != CALENDAR_TABLE)


def financial_analysis_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the three monthly views and rebuild the financial report from them.

    Returns one row per section, item and metric, so that row counts, shares, trends and forecasts fit one table.
    """
    return _write_report(data_dir, period, Warehouse(spark, warehouse_dir))


def analysis_narrative(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    warehouse_dir: str | None = None,
    language_model: LanguageModel | None = None,
) -> DataFrame:
    """Rebuild the financial report and generate its narrative.

    Returns one row per conclusion, risk or recommendation. Falls back to fixed rules if `language_model` is unset
    or does not respond. The full report is also saved as text, with the narrative, period and run timestamp.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return analysis.write_narrative(
        _write_report(data_dir, period, warehouse), warehouse, language_model, period
    )


@contextmanager
def _export_csv_delivery(spark: SparkSession, data_dir: str) -> Iterator[Delivery]:
    with scratch_folder(spark, "delivery") as temp_dir:
        feeds = Books(spark, data_dir)
        delivery = Delivery(temp_dir)
        parallel_map(
            spark,
            FEEDS,
            lambda feed: delivery.write(feeds.delivered(feed), feed, compressed=True),
        )
        yield delivery


def _load_raw_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    load_feeds(Books(spark, data_dir).delivered, warehouse)
    return warehouse


def _write_report(data_dir: str, period: Period, warehouse: Warehouse) -> DataFrame:
    parallel_map(
        warehouse.spark,
        (monthly_revenue, monthly_expenses, monthly_mrr),
        lambda view_fn: warehouse.publish(
            view_fn.__name__, view_fn(warehouse.spark, data_dir, period)
        ),
    )
    return analysis.write_report(analysis.read_views(warehouse), warehouse)
