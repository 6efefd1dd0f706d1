"""Customer reports, each computed directly from a directory of feed tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import Books
from ledgerloom.customers import acquisition, estimates, revenue
from ledgerloom.functions.period import REPORTING_PERIOD, REPORTING_YEAR, Period
from ledgerloom.mart.queries import cac_by_channel
from ledgerloom.operators.cleaning import clean_table
from ledgerloom.sources.feeds import CUSTOMER_UPDATES


def revenue_cube(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Pre-aggregate a year's sales, buyers and revenue into a cube for dashboards.

    One row per group in every grouping set of quarter, country and segment. `totalled` distinguishes subtotals from
    real nulls. Distinct buyer counts are exact; they cannot be summed from finer-grained rows.
    """
    feeds = Books(spark, data_dir)
    return revenue.cube(feeds.sales(Period.of(year)), feeds.customers())


def revenue_concentration(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Measure how concentrated revenue is among the largest customers.

    One row per buying customer, ranked by revenue, with the cumulative share and a tier: A up to 80% of
    revenue, B up to 95%, and C for the rest.
    """
    return revenue.compute_revenue_concentration(Books(spark, data_dir).sales(period))


def revenue_by_segment_at_sale(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Aggregate monthly revenue by the customer's segment at the time of sale.

    One row per month and segment. When a customer changes segment, earlier revenue stays in the previous segment.
    """
    feeds = Books(spark, data_dir)
    updates = clean_table(feeds.delivered(CUSTOMER_UPDATES), CUSTOMER_UPDATES)
    return revenue.aggregate_by_segment_at_sale(
        feeds.sales(period), feeds.customers(), updates, period
    )


def channel_payback(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Track payback of marketing spend for each acquisition channel.

    One row per channel and month, with its equal share of marketing spend, the cumulative revenue from its new
    customers, and the ratio of revenue to spend.
    """
    feeds = Books(spark, data_dir)
    return acquisition.channel_payback(
        feeds.sales(period), feeds.expenses(period), feeds.customers(), period
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute customer retention by monthly registration cohort.

    One row per cohort and month since registration, with the cohort size, buyer count, retention rate and
    revenue.
    """
    feeds = Books(spark, data_dir)
    return acquisition.cohort_retention(feeds.sales(period), feeds.customers(), period)


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compare subscriber lifetime value with acquisition cost for each channel.

    One row per channel with subscribers in the year: their mean MRR and monthly churn, the resulting lifetime
    value, and its ratio to the channel's acquisition cost.
    """
    feeds = Books(spark, data_dir)
    period = Period.of(year)
    channel_costs = cac_by_channel(spark, data_dir, period)
    return acquisition.compute_lifetime_value(
        feeds.subscriptions(), feeds.customers(), channel_costs, period
    )


def approx_buyers(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Estimate distinct buyers by month and country.

    One row per group at four levels: month and country, each alone, and the year. Sale counts are exact; buyer
    counts come from a HyperLogLog sketch with a standard error below 1%.
    """
    return estimates.estimate_distinct_buyers(
        Books(spark, data_dir).sales(Period.of(year))
    )


def approx_sale_quantiles(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Estimate sale amount percentiles by month and country.

    One row per month and country, with the approximate 50th, 90th and 99th percentiles, each with a rank error of
    at most 0.1%.
    """
    return estimates.estimate_sale_quantiles(Books(spark, data_dir).sales(period))
