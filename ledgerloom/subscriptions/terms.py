"""Subscription terms as half-open date intervals: [start_date, end_date).

A term with a null start covers no days, and one with a null end is open-ended. In this respect the subscription
reports differ from the mart's MRR view, which excludes open-ended terms by default.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, expr, greatest, least, lit, when

from ledgerloom.functions.period import Period

ACTIVE, CANCELLED = "ACTIVE", "CANCELLED"


def swap_reversed_dates(subscriptions: DataFrame) -> DataFrame:
    """Swap the start and end dates where the end precedes the start. Null dates stay null."""
    start = col("start_date")
    end = col("end_date")
    return subscriptions.withColumns(
        {
            "start_date": when(start > end, end).otherwise(start),
            "end_date": when(start > end, start).otherwise(end),
        }
    )


def non_empty_terms(subscriptions: DataFrame) -> DataFrame:
    """Return the subscriptions that cover at least one day, with reversed dates swapped."""
    start = col("start_date")
    return swap_reversed_dates(
        subscriptions.filter(start.isNotNull() & ~start.eqNullSafe(col("end_date")))
    )


def terms_within(subscriptions: DataFrame, period: Period) -> DataFrame:
    """Return the subscriptions that overlap the period, with the overlap's inclusive `first_day` and `last_day`."""
    overlap_bounds = {
        "first_day": greatest("start_date", lit(period.first_day)),
        "last_day": least(date_sub("end_date", 1), lit(period.last_day)),
    }
    return (
        non_empty_terms(subscriptions)
        .withColumns(overlap_bounds)
        .filter(col("first_day") <= col("last_day"))
    )


def covers_day(day: date) -> Column:
    """Return a predicate for whether a term from `non_empty_terms` covers `day`."""
    return expr(
        f"start_date <= DATE '{day}' AND (end_date IS NULL OR end_date > DATE '{day}')"
    )
