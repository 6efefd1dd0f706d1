"""Grouping of subscription terms into continuous coverage spans and renewal chains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from ledgerloom.operators.components import with_component
from ledgerloom.operators.joins import join_skewed, with_group_totals
from ledgerloom.subscriptions.terms import non_empty_terms, swap_reversed_dates


def coverage_spans(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's continuous coverage spans, with the peak number of concurrent subscriptions.

    `span_end` is the first day without service, or null for an open-ended span. Start and end events are
    pre-aggregated by day, so a customer's window partition has at most one row per day, regardless of how
    many subscriptions they have.
    """
    daily_changes = (
        _term_events(non_empty_terms(subscriptions))
        .groupBy("customer_id", "day")
        .agg(count_if(col("step") > 0).alias("starts"), F.sum("step").alias("change"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    running_count = col("running")
    return (
        daily_changes.withColumn("running", F.sum("change").over(customer_window))
        .withColumn(
            "span_start",
            F.max(when(running_count == col("change"), col("day"))).over(
                customer_window
            ),
        )
        .groupBy("customer_id", "span_start")
        .agg(
            F.max(when(running_count == 0, col("day"))).alias("span_end"),
            F.sum("starts").alias("subscriptions"),
            F.max(running_count).alias("peak"),
        )
    )


def renewal_chains(subscriptions: DataFrame) -> DataFrame:
    """Assign each subscription ID to a renewal chain, identified by the chain's minimum ID.

    A renewal starts on the day another term of the same customer ends. All of the customer's terms that start
    or end on that day are connected, so each is linked to their minimum ID instead of generating every pair.
    """
    terms = swap_reversed_dates(subscriptions)
    join_keys = ["customer_id", "day"]
    events = _term_events(terms)
    renewals = (
        events.groupBy(*join_keys)
        .agg(
            F.min("subscription_id").alias("a"),
            (F.min("step") < F.max("step")).alias("has_both"),
        )
        .filter("has_both")
    )
    edges = join_skewed(events, renewals, join_keys).select(
        "a", col("subscription_id").alias("b"), "customer_id"
    )

    nodes = terms.groupBy("subscription_id").agg(
        F.min("start_date").alias("start_date")
    )
    return with_group_totals(
        with_component(
            nodes,
            "subscription_id",
            edges.filter(col("a") != col("b")),
            near="customer_id",
        ),
        ["component"],
        F.min("subscription_id").alias("chain_id"),
        count("*").alias("chain_size"),
        F.min("start_date").alias("chain_start"),
    ).select("subscription_id", "chain_id", "chain_size", "chain_start")


def _term_events(terms: DataFrame) -> DataFrame:
    """Unpivot terms into start (`step` = 1) and end (`step` = -1) events, dropping those with a null ID or `day`."""
    unpivot_expr = "stack(2, start_date, 1, end_date, -1) AS (day, step)"
    return terms.selectExpr("subscription_id", "customer_id", unpivot_expr).dropna()
