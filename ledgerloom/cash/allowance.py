"""Allowance for doubtful accounts, estimated from historical loss rates by aging bucket."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
)

from ledgerloom.cash.receivables import AGE_BRACKETS, join_daily_payments
from ledgerloom.functions.money import round_cents, sum_if

# A balance still outstanding this many days after the sale is treated as a loss.
LOSS_THRESHOLD_DAYS = 180


def compute_loss_allowance(
    sales_df: DataFrame,
    payments_df: DataFrame,
    as_of: date,
    loss_threshold_days: int = LOSS_THRESHOLD_DAYS,
) -> DataFrame:
    """Compute the open balance, expected loss rate and allowance per aging bucket at the end of `as_of`.

    The loss rate is estimated from sales at least `loss_threshold_days` old: their balance at that age divided by
    their balance on entering the bucket. It is null if there are no such sales. Sales that have reached the
    threshold go in a separate `lost` bucket, which is fully reserved.
    """
    capped_buckets = {
        name: (age_range[0], min(age_range[1], loss_threshold_days - 1))
        for name, age_range in AGE_BRACKETS.items()
    }

    def outstanding_balance(payment_filter: Column) -> Column:
        return greatest(
            round_cents(col("billed") - sum_if(payment_filter, "paid")), lit(0.0)
        )

    payment_delay = col("days_after_sale")
    balances_df = (
        join_daily_payments(
            sales_df.filter(col("transaction_date") <= as_of),
            payments_df.filter(col("payment_date") <= as_of),
        )
        .groupBy(
            "transaction_id", "billed", datediff(lit(as_of), "sale_date").alias("age")
        )
        .agg(
            outstanding_balance(lit(True)).alias("open"),
            outstanding_balance(payment_delay <= loss_threshold_days).alias("lost"),
            *[
                outstanding_balance(payment_delay < min_age).alias(name)
                for name, (min_age, _) in AGE_BRACKETS.items()
            ],
        )
    )

    is_matured = col("age") >= loss_threshold_days
    aging_buckets = [
        struct(
            lit(name).alias("bracket"),
            round_cents(sum_if(col("age").between(*age_range), "open")).alias(
                "open_usd"
            ),
            try_divide(sum_if(is_matured, "lost"), sum_if(is_matured, name)).alias(
                "loss_rate"
            ),
        )
        for name, age_range in capped_buckets.items()
    ]
    lost_bucket = struct(
        lit("lost").alias("bracket"),
        round_cents(sum_if(is_matured, "open")).alias("open_usd"),
        lit(1.0).alias("loss_rate"),
    )
    return (
        balances_df.agg(array(*aging_buckets, lost_bucket).alias("brackets"))
        .select(inline("brackets"))
        .withColumn("allowance_usd", col("open_usd") * col("loss_rate"))
    )
