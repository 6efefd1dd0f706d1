"""Backfill jobs that merge an entire stored feed or change log into its target table in batches."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import Books
from ledgerloom.incremental.customers import CustomerHistory
from ledgerloom.incremental.sales import CurrentSales
from ledgerloom.incremental.subscriptions import CurrentSubscriptions
from ledgerloom.sources.batches import NUM_BATCHES, split_into_batches
from ledgerloom.sources.feeds import (
    CUSTOMER_UPDATES,
    SUBSCRIPTION_UPDATES,
    SUBSCRIPTIONS,
    TRANSACTIONS,
)


def upsert_fact_transactions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Upsert the sales feed into the current sales table in batches.

    Returns the latest version of each transaction. A correction with invalid amounts voids the sale.
    Merges are idempotent, so replaying a batch has no effect.
    """
    feeds = Books(spark, data_dir)
    sales = CurrentSales(feeds.warehouse(warehouse_dir))
    for batch in split_into_batches(
        feeds.delivered(TRANSACTIONS), "received_at", batches
    ):
        sales.merge(batch)
    return sales.read()


def merge_subscriptions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Load the subscriptions snapshot and apply the change log to it.

    Returns the latest state of each subscription, excluding deleted ones. Subscriptions without updates keep
    their snapshot rows.
    """
    feeds = Books(spark, data_dir)
    subscriptions = CurrentSubscriptions(feeds.warehouse(warehouse_dir))
    subscriptions.start_from(feeds.delivered(SUBSCRIPTIONS))
    for updates in split_into_batches(
        feeds.delivered(SUBSCRIPTION_UPDATES), "update_id", batches
    ):
        subscriptions.merge(updates)
    return subscriptions.read()


def customer_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Build and store the SCD Type 2 history of each customer's country and segment.

    Returns one row per customer and version, with its validity interval. A late-arriving update corrects
    subsequent versions.
    """
    feeds = Books(spark, data_dir)
    history = CustomerHistory(feeds.warehouse(warehouse_dir))
    history.start_from(feeds.customers())
    for updates in split_into_batches(
        feeds.delivered(CUSTOMER_UPDATES), "update_id", batches
    ):
        history.merge(updates)
    return history.read()
