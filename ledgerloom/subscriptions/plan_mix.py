"""Markov projection of customer counts per plan, based on historical plan transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    sequence,
    struct,
    when,
)

from ledgerloom.functions.period import Period
from ledgerloom.operators.markov import project_states
from ledgerloom.subscriptions.terms import covers_day, terms_within

MONTHS_AHEAD = 12


def count_plan_transitions(subscriptions: DataFrame, period: Period) -> DataFrame:
    """Count month-to-month customer transitions from a `source` plan to a `target` plan.

    A customer's plan is that of their highest-priced subscription on the first day of the month, with ties
    broken by plan name, or null if they have none. `seen` counts all transitions and `arrived` counts those
    into the last month. Customers who are never on a plan are excluded.
    """
    sort_key = struct(-col("monthly_price_usd"), "plan")
    customer_plans = (
        terms_within(subscriptions.dropna(subset=["customer_id", "plan"]), period)
        .groupBy("customer_id")
        .agg(
            array(
                [
                    F.min(when(covers_day(month), sort_key))["plan"]
                    for month in period.months
                ]
            ).alias("plans")
        )
        .filter(array_max("plans").isNotNull())
    )
    month_index = col("month")
    last_month_index = len(period.months) - 1
    return (
        customer_plans.withColumn(
            "month", explode(sequence(lit(1), lit(last_month_index)))
        )
        .groupBy(
            get("plans", month_index - 1).alias("source"),
            get("plans", month_index).alias("target"),
        )
        .agg(
            count("*").alias("seen"),
            count_if(month_index == last_month_index).alias("arrived"),
        )
    )


def project_plan_mix(
    subscriptions: DataFrame, period: Period, months_ahead: int = MONTHS_AHEAD
) -> DataFrame:
    """Project monthly customer counts per plan (or no plan) after the period, assuming constant transition rates."""
    projected = project_states(
        count_plan_transitions(subscriptions, period), months_ahead
    )
    return projected.withColumnsRenamed(
        {"state": "plan", "expected": "expected_customers"}
    )
