"""Expense audit checks: double-booking detection, Benford's law analysis and monetary unit sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    datediff,
    element_at,
    explode,
    isnotnull,
    lit,
    log10,
    regexp_substr,
    sequence,
    sqrt,
    when,
)

from ledgerloom.functions.money import round_cents, to_integer_cents
from ledgerloom.functions.text import clean_label
from ledgerloom.operators.ordered import prepare_ordered_scan

DOUBLE_BOOKING_WINDOW_DAYS = 7
SAMPLING_INTERVAL_USD = 25_000


def find_double_bookings(
    expenses: DataFrame, within_days: int = DOUBLE_BOOKING_WINDOW_DAYS
) -> DataFrame:
    """Return expenses within `within_days` of the previous one with the same provider and amount, if the ids differ."""
    bookings = expenses.select(
        "expense_id",
        "expense_date",
        clean_label("provider").alias("provider"),
        "amount_usd",
    ).dropna()
    scan = prepare_ordered_scan(
        bookings.distinct(),
        ["expense_date", "expense_id"],
        ["provider", "amount_usd"],
        bookings,
    )
    return (
        scan.with_previous(
            previous_expense_id=col("expense_id"), previous_date=col("expense_date")
        )
        .rows()
        .withColumn("days_apart", datediff("expense_date", "previous_date"))
        .filter(
            (col("previous_expense_id") != col("expense_id"))
            & (col("days_apart") <= within_days)
        )
        .drop("previous_date")
    )


def monetary_unit_sample(
    expenses: DataFrame, interval_usd: int = SAMPLING_INTERVAL_USD
) -> DataFrame:
    """Return expenses at which cumulative spend crosses a multiple of the interval. `hits` counts the crossings.

    Expenses are ordered by date, id and amount, so the sample is deterministic. It includes every
    expense at least as large as the interval.
    """
    # Tied expenses are interchangeable; the hash only lets a long run of ties span several slices.
    amounts = expenses.select(
        "expense_date",
        "expense_id",
        to_integer_cents("amount_usd").alias("amount_cents"),
        F.hash("*").alias("tie"),
    )
    scan = prepare_ordered_scan(amounts, amounts.columns).with_running_totals(
        running_cents=col("amount_cents")
    )

    def count_intervals(cents: Column) -> Column:
        return call_function("div", cents, lit(interval_usd * 100))

    running_cents = col("running_cents")
    hits = count_intervals(running_cents) - count_intervals(
        running_cents - col("amount_cents")
    )
    return (
        scan.rows()
        .select(
            "running_cents",
            "expense_id",
            "expense_date",
            "amount_cents",
            hits.alias("hits"),
        )
        .filter(col("hits") > 0)
    )


def leading_digit_distribution(expenses: DataFrame) -> DataFrame:
    """Compare each category's distribution of leading digits (1 to 9) with Benford's law.

    `z_score` is the difference between `share` and `expected_share` in standard errors. Amounts that are
    infinite or round to zero cents have no leading digit and are excluded.
    """
    # Skip rounding for large amounts: they have no cent precision, and their cents could overflow a bigint.
    amount = when(col("amount_usd") < 1e15, round_cents("amount_usd")).otherwise(
        col("amount_usd")
    )
    digit_counts = (
        expenses.select(
            "category",
            regexp_substr(amount.cast("string"), lit("[1-9]")).alias("first"),
        )
        .filter(isnotnull("first"))
        .groupBy("category")
        .agg(
            count("*").alias("all_expenses"),
            array([count_if(col("first") == digit) for digit in "123456789"]).alias(
                "by_digit"
            ),
        )
    )
    share = col("expenses") / col("all_expenses")
    expected_share = log10(1 + 1 / col("digit"))
    z_score = (share - expected_share) / sqrt(
        expected_share * (1 - expected_share) / col("all_expenses")
    )
    return (
        digit_counts.withColumn("digit", explode(sequence(lit(1), lit(9))))
        .withColumn("expenses", element_at("by_digit", col("digit")))
        .withColumns(
            {"share": share, "expected_share": expected_share, "z_score": z_score}
        )
        .drop("all_expenses", "by_digit")
    )
