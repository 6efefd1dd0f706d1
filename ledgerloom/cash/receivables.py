"""Accounts receivable: reconciliation, aging, rollforward and collections.

Sales and payments are aggregated per transaction before any join, so duplicate ids on either side never fan out,
and a skewed id is reduced to a few rows before the shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dayofmonth,
    explode,
    greatest,
    isnull,
    lag,
    last_day,
    lit,
    try_divide,
    when,
)

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.money import round_cents, total, sum_if
from ledgerloom.functions.period import Period
from ledgerloom.operators.joins import union_all
from ledgerloom.sources.tables import create_small_df

# Minimum and maximum sale age for each bracket, in days (inclusive).
AGE_BRACKETS = {
    "days_0_30": (0, 30),
    "days_31_60": (31, 60),
    "days_61_90": (61, 90),
    "over_90": (91, (date.max - date.min).days),
}


def aggregate_by_transaction(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per transaction id in either input, including null, with unrounded `billed` and `paid` in USD.

    When several sales share an id, the earliest date and the minimum customer id are used.
    """
    entries = union_all(
        [
            sales.select(
                "transaction_id", "customer_id", "transaction_date", "total_usd"
            ),
            payments.select("transaction_id", "payment_date", "amount_usd"),
        ]
    )
    return entries.groupBy("transaction_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("transaction_date").alias("sale_date"),
        count("total_usd").alias("sales"),
        total("total_usd").alias("billed"),
        count("amount_usd").alias("payments"),
        total("amount_usd").alias("paid"),
        F.max("payment_date").alias("last_payment_date"),
    )


def join_daily_payments(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each transaction's `billed` total to its daily `paid` totals, giving one row per payment date.

    `days_after_sale` identifies the date. A transaction without payments has one row, with that and `paid` null.
    """
    billed_totals = sales.groupBy("transaction_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("transaction_date").alias("sale_date"),
        F.sum("total_usd").alias("billed"),
    )
    daily_payments = payments.groupBy("transaction_id", "payment_date").agg(
        F.sum("amount_usd").alias("paid")
    )
    return billed_totals.join(daily_payments, "transaction_id", "left").select(
        *billed_totals.columns,
        datediff("payment_date", "sale_date").alias("days_after_sale"),
        "paid",
    )


def open_sales(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Return transactions with an outstanding `balance_usd` of at least one cent."""
    balance = round_cents(col("billed") - col("paid"))
    return (
        aggregate_by_transaction(sales, payments)
        .select(
            "transaction_id", "customer_id", "sale_date", balance.alias("balance_usd")
        )
        .filter(col("balance_usd") > 0)
    )


def reconcile(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each transaction's billed and paid amounts and its status: orphan, unpaid, short, overpaid or paid."""
    status = (
        when(col("sales") == 0, "orphan")
        .when(col("payments") == 0, "unpaid")
        .when(col("paid_usd") < col("billed_usd"), "short")
        .when(col("paid_usd") > col("billed_usd"), "overpaid")
        .otherwise("paid")
    )
    return (
        aggregate_by_transaction(
            sales, payments.filter(col("transaction_id").isNotNull())
        )
        .withColumns(
            {"billed_usd": round_cents("billed"), "paid_usd": round_cents("paid")}
        )
        .select(
            "transaction_id",
            "billed_usd",
            "paid_usd",
            "payments",
            "last_payment_date",
            status.alias("status"),
        )
    )


def compute_aging(sales: DataFrame, payments: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's balance by age bracket at the end of `as_of`. Overpayments do not offset other sales."""
    open_balances = open_sales(
        sales.filter(col("transaction_date") <= as_of),
        payments.filter(col("payment_date") <= as_of),
    )
    age_days = datediff(lit(as_of), "sale_date")
    bracket_totals = [
        round_cents(sum_if(age_days.between(*bounds), "balance_usd")).alias(
            f"{name}_usd"
        )
        for name, bounds in AGE_BRACKETS.items()
    ]
    return open_balances.groupBy("customer_id").agg(
        count("*").alias("open_sales"), *bracket_totals
    )


def compute_rollforward(
    sales: DataFrame, payments: DataFrame, period: Period
) -> DataFrame:
    """Compute the monthly receivables rollforward: opening balance plus billings minus collections.

    Cash counts as collected only to the extent that it settles a billed sale, so each closing balance equals the
    `compute_aging` total for that day. The remainder stays in `unapplied_usd`: advances until their sale is billed,
    overpayments, and payments without a valid, dated sale. `days_sales_outstanding` is the closing balance divided
    by the month's average daily billings.
    """
    entries = union_all(
        [
            sales.selectExpr(
                "transaction_id", "transaction_date AS day", "total_usd AS billed"
            ),
            payments.selectExpr(
                "transaction_id", "payment_date AS day", "amount_usd AS received"
            ),
            create_small_df(sales.sparkSession, [(period.first_day,)], "day date"),
        ]
    )
    # Collapse all earlier months into one, limiting each window partition to one row per period month plus one.
    monthly_entries = (
        entries.filter(col("day") <= period.last_day)
        .groupBy(
            "transaction_id",
            greatest(period.month_of("day"), lit(-1)).alias("booked_in"),
        )
        .agg(total("billed").alias("billed"), total("received").alias("received"))
    )
    txn_window = Window.partitionBy("transaction_id").orderBy("booked_in")
    balances = monthly_entries.withColumn(
        "balance", round_cents(F.sum(col("billed") - col("received")).over(txn_window))
    )
    deltas = {}
    for name, sign in (("owed", 1), ("unapplied", -1)):
        clamped_balance = greatest(sign * col("balance"), lit(0.0))
        deltas[name] = clamped_balance - lag(clamped_balance, 1, 0.0).over(txn_window)
    sum_exprs = [F.sum(name).alias(name) for name in ("billed", *deltas)]
    monthly_totals = balances.withColumns(deltas).groupBy("booked_in").agg(*sum_exprs)

    is_current_month = col("booked_in") == col("month")
    amounts = {
        "opening_usd": sum_if(~is_current_month, "owed"),
        "billed_usd": sum_if(is_current_month, "billed"),
        "collected_usd": sum_if(is_current_month, col("billed") - col("owed")),
        "closing_usd": total("owed"),
        "unapplied_usd": total("unapplied"),
    }
    days_outstanding = try_divide("closing_usd", "billed_usd") * dayofmonth(
        last_day("month_start")
    )
    return (
        monthly_totals.withColumn(
            "month", explode(period.month_numbers_from(col("booked_in")))
        )
        .groupBy(period.month_start("month").alias("month_start"))
        .agg(*[round_cents(amount).alias(name) for name, amount in amounts.items()])
        .withColumn("days_sales_outstanding", days_outstanding)
    )


def summarize_collections(payments: DataFrame, sales: DataFrame) -> DataFrame:
    """Sum cash collected per month and method, with the exact median and 90th percentile of days since the sale.

    Delays are whole days, so the quantiles are computed from a histogram without sorting individual payments.
    Payments are pre-aggregated by transaction, day and method to avoid hot keys in the join.
    """
    sale_dates = sales.groupBy("transaction_id").agg(
        F.min("transaction_date").alias("sale_date")
    )
    daily_payments = payments.groupBy(
        "transaction_id", "payment_date", "payment_method"
    ).agg(count("*").alias("payments"), F.sum("amount_usd").alias("collected_usd"))
    sum_exprs = [F.sum(name).alias(name) for name in ("payments", "collected_usd")]
    delay = datediff("payment_date", "sale_date").alias("delay")
    histogram = (
        daily_payments.join(sale_dates, "transaction_id", "left")
        .groupBy(
            month_start("payment_date").alias("month_start"), "payment_method", delay
        )
        .agg(*sum_exprs)
    )

    window = Window.partitionBy("month_start", "payment_method")
    matched_count = F.sum(when(isnull("delay"), 0).otherwise(col("payments")))
    return (
        histogram.withColumns(
            {
                "matched": matched_count.over(window),
                "so_far": matched_count.over(window.orderBy("delay")),
            }
        )
        .groupBy("month_start", "payment_method")
        .agg(
            *sum_exprs,
            F.max("matched").alias("matched"),
            _delay_percentile(50).alias("median_days"),
            _delay_percentile(90).alias("p90_days"),
        )
    )


def _delay_percentile(percentile: int) -> Column:
    return F.min(when(col("so_far") * 100 >= col("matched") * percentile, col("delay")))
