"""Risk scoring for subscription cancellations and late payments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.cash.receivables import join_daily_payments
from ledgerloom.functions.money import round_cents, size_band, sum_if
from ledgerloom.models.odds import OddsModel
from ledgerloom.operators.joins import join_skewed
from ledgerloom.sources.scratch import materialize
from ledgerloom.subscriptions.terms import ACTIVE, CANCELLED

PAYMENT_TERM_DAYS = 30


def score_cancellation_risk(
    subscriptions: DataFrame, customers: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on subscriptions started before `cutoff_date`, and score those started on or after it.

    Only active and cancelled subscriptions are included. Status and end date are excluded from the
    features to avoid target leakage.
    """
    eligible = subscriptions.filter(
        col("status").isin(ACTIVE, CANCELLED) & col("start_date").isNotNull()
    )
    features_df = join_skewed(eligible, customers, ["customer_id"], "left").withColumns(
        {
            "cancelled": col("status") == CANCELLED,
            "price_band": size_band("monthly_price_usd"),
        }
    )
    is_new = col("start_date") >= cutoff_date
    feature_groups = [
        ["plan"],
        ["acquisition_channel"],
        ["plan", "acquisition_channel"],
        ["segment"],
        ["price_band"],
    ]
    scored = OddsModel.fit(
        features_df.filter(~is_new), feature_groups, "cancelled"
    ).with_probability(features_df.filter(is_new))
    return scored.select("subscription_id", "customer_id", "cancelled", "probability")


def settlements(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per transaction, flagged `late` unless payments within the payment term cover its total."""
    paid_on_time = sum_if(col("days_after_sale") <= PAYMENT_TERM_DAYS, "paid")
    return (
        join_daily_payments(sales, payments)
        .groupBy("transaction_id", "customer_id", "sale_date", "billed")
        .agg((round_cents(paid_on_time) < round_cents("billed")).alias("late"))
    )


def score_late_payment_risk(
    settlements_df: DataFrame, customers: DataFrame, cutoff_date: date
) -> DataFrame:
    """Score `settlements` dated on or after `cutoff_date`, training only on those whose term had ended by then.

    The model estimates risk from customer segment and sale size, then adjusts it towards the customer's
    own late payment rate, giving more weight to longer payment histories.
    """
    segments = customers.select("customer_id", "segment")
    features_df = join_skewed(
        settlements_df, segments, ["customer_id"], "left"
    ).withColumn("size_band", size_band("billed"))
    features_df = materialize(features_df.drop("billed"), "settlements")
    train_df = features_df.filter(
        col("sale_date") < cutoff_date - timedelta(PAYMENT_TERM_DAYS)
    )
    model = OddsModel.fit(
        train_df, [["segment"], ["size_band"], ["customer_id"]], "late"
    )
    scored = model.with_probability(features_df.filter(col("sale_date") >= cutoff_date))
    return scored.select("transaction_id", "late", "probability")
