"""Spend reports computed directly from a directory of feed tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import Books
from ledgerloom.functions.period import REPORTING_PERIOD, REPORTING_YEAR, Period
from ledgerloom.spend import audit, outliers, payroll, providers


def payroll_by_month(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return monthly payroll cost by country and area.

    One row per month, country and area with at least one employee: headcount, new hires and total
    salaries.
    """
    return payroll.monthly_payroll(Books(spark, data_dir).employees(), period)


def top_providers(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the top ten providers by spend in each category and quarter, as candidates for negotiation.

    One row per quarter, category and rank, with the raw provider name, its spend and its share of category spend.
    """
    return providers.top_providers_per_category(
        Books(spark, data_dir).expenses(Period.of(year))
    )


def approx_frequent_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers that appear in at least 0.5% of expenses.

    One row per provider. Counts come from a fixed-size sketch and are accurate to 0.1% of the total expense count.
    """
    return providers.find_frequent_providers(Books(spark, data_dir).expenses())


def provider_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per provider, using fuzzy matching to group misspelled names.

    One row per cleaned name, with its group's most frequent name, size and spend. A group is a connected
    component of names linked by a single-character insertion, deletion or substitution.
    """
    return providers.cluster_provider_names(Books(spark, data_dir).expenses())


def double_booked_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices that may have been paid twice.

    One row per expense that follows another with the same provider and amount within a week, with the
    previous expense's id.
    """
    return audit.find_double_bookings(Books(spark, data_dir).expenses(keep_copies=True))


def expense_audit_sample(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return an audit sample of expenses, selected in proportion to their amount.

    One row per expense at which cumulative spend crosses a multiple of 25,000 dollars. Sampling is
    deterministic, so the result is reproducible.
    """
    return audit.monetary_unit_sample(Books(spark, data_dir).expenses(period))


def expense_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expenses that are unusually large or small for their category.

    One row per expense more than three standard deviations from its category's mean log amount. Clipping is
    repeated on the remaining rows, so that extreme outliers don't mask milder ones.
    """
    return outliers.find_expense_outliers(Books(spark, data_dir).expenses())


def expense_leading_digits(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare the leading digits of each category's amounts with Benford's law.

    Nine rows per category. A digit far above its expected share suggests fabricated amounts or invoices kept
    just under an approval limit.
    """
    return audit.leading_digit_distribution(Books(spark, data_dir).expenses(period))
