"""Subscription reports, each computed directly from a directory of feed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import Books
from ledgerloom.functions.period import REPORTING_PERIOD, Period
from ledgerloom.subscriptions import continuity, plan_mix, recurring, survival


def mrr_movements(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Break down each month's change in recurring revenue.

    Returns one row per month, bridging opening to closing MRR through new, expansion, contraction and churned MRR.
    """
    return recurring.compute_mrr_bridge(Books(spark, data_dir).subscriptions(), period)


def net_revenue_retention(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute net and gross revenue retention, showing whether MRR would grow without new customers.

    Returns one row per month, comparing year-ago and current MRR for the cohort of customers who had MRR a year
    earlier.
    """
    return recurring.revenue_retention(Books(spark, data_dir).subscriptions(), period)


def daily_mrr(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute daily MRR per plan.

    Returns one row per day and plan with an active subscription covering that day. Unlike `monthly_mrr`, it
    includes open-ended terms and unknown customers.
    """
    return recurring.daily_mrr(Books(spark, data_dir).subscriptions(), period)


def prorated_subscription_revenue(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the subscription revenue to recognise in each month.

    Returns one row per month and plan. Each term, regardless of status, earns its price prorated by the fraction
    of the month it covers.
    """
    return recurring.prorated_revenue(Books(spark, data_dir).subscriptions(), period)


def subscription_backlog(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_PERIOD.last_day
) -> DataFrame:
    """Compute the contracted revenue remaining on active subscriptions after `as_of`.

    Returns one row per plan, split into the next twelve months and later. Open-ended terms carry no commitment
    and are excluded.
    """
    return recurring.compute_backlog(Books(spark, data_dir).subscriptions(), as_of)


def subscription_survival(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_PERIOD.last_day
) -> DataFrame:
    """Estimate how long subscriptions on each plan last before cancellation.

    Returns one row per plan and tenure in days with at least one cancellation, with the estimated probability of
    surviving beyond that tenure.
    """
    return survival.survival_curves(Books(spark, data_dir).subscriptions(), as_of)


def subscription_coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's spans of continuous coverage.

    Returns one row per customer and span, with its subscription count and the peak number of concurrent
    subscriptions, which reveals double billing.
    """
    return continuity.coverage_spans(Books(spark, data_dir).subscriptions())


def subscription_renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscriptions into renewal chains, each representing one continuing agreement.

    Returns one row per subscription ID, with its chain's minimum ID, size and start date. A renewal is a term
    that starts on the day another term of the same customer ends.
    """
    return continuity.renewal_chains(
        Books(spark, data_dir).subscriptions(keep_copies=True)
    )


def plan_mix_projection(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Project the distribution of customers across plans from historical transition rates.

    Returns one row per plan for each of the twelve months after the period. The null plan represents customers
    without a subscription. No new customers are added.
    """
    return plan_mix.project_plan_mix(
        Books(spark, data_dir).subscriptions(keep_copies=True), period
    )
