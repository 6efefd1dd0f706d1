"""Survival analysis of subscription time to cancellation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    least,
    lit,
    product,
)

from ledgerloom.subscriptions.terms import CANCELLED, non_empty_terms


def survival_curves(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute a Kaplan-Meier curve per plan: the estimated share of subscriptions not cancelled after `days` days.

    Returns one row per tenure with at least one cancellation. Terms that expired or were still ongoing on
    `as_of` are right-censored: at risk while observed, but not counted as cancellations. Terms are pre-aggregated,
    so a plan's window partition has one row per tenure, regardless of how many subscriptions it has.
    """
    was_cancelled = (col("status") == CANCELLED) & (col("end_date") <= as_of)
    tenure_counts = (
        non_empty_terms(subscriptions)
        .filter(col("start_date") < as_of)
        .groupBy(
            "plan", datediff(least("end_date", lit(as_of)), "start_date").alias("days")
        )
        .agg(count("*").alias("last_seen"), count_if(was_cancelled).alias("cancelled"))
    )
    plan_window = Window.partitionBy("plan")
    survival = product(1 - col("cancelled") / col("at_risk")).over(
        plan_window.orderBy("days")
    )
    return (
        tenure_counts.withColumn(
            "at_risk", F.sum("last_seen").over(plan_window.orderBy(desc("days")))
        )
        .filter(col("cancelled") > 0)
        .select("plan", "days", "at_risk", "cancelled", survival.alias("survival"))
    )
