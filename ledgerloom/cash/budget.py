"""Budget vs. actuals for revenue and spend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, when

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.money import round_cents, total
from ledgerloom.functions.period import Period
from ledgerloom.operators.cleaning import clean_table
from ledgerloom.operators.joins import union_all
from ledgerloom.sources.feeds import BUDGET_LINES, EXPENSES

REVENUE, SPEND = "REVENUE", "SPEND"


def get_valid_budget_lines(budget_df: DataFrame, period: Period) -> DataFrame:
    """Return the period's distinct revenue and spend budget lines with a non-null ID and a non-negative amount."""
    valid_df = budget_df.filter("budget_line_id IS NOT NULL AND planned_usd >= 0")
    cleaned_df = clean_table(
        valid_df.filter(period.may_hold_text("budget_month")).distinct(), BUDGET_LINES
    )
    return cleaned_df.filter(
        period.holds("budget_month") & col("kind").isin(REVENUE, SPEND)
    )


def compute_budget_variance(
    sales_df: DataFrame, expenses_df: DataFrame, budget_df: DataFrame
) -> DataFrame:
    """Compare actual and budgeted USD by kind, month, country and category. Category is null for revenue.

    The three inputs are unioned and aggregated together, so groups missing from one input need no outer join.
    """
    entries_df = union_all(
        [
            sales_df.selectExpr(
                f"'{REVENUE}' AS kind",
                "transaction_date AS day",
                "country",
                "total_usd AS actual",
            ),
            expenses_df.selectExpr(
                f"'{SPEND}' AS kind",
                "expense_date AS day",
                *EXPENSES.labels,
                "amount_usd AS actual",
            ),
            budget_df.selectExpr(
                "kind", "budget_month AS day", "country", "category", "planned_usd"
            ),
        ]
    )
    category = when(col("kind") == SPEND, col("category")).alias("category")
    return (
        entries_df.groupBy(
            "kind", month_start("day").alias("month_start"), "country", category
        )
        .agg(
            round_cents(total("actual")).alias("actual_usd"),
            round_cents(total("planned_usd")).alias("budget_usd"),
        )
        .withColumn("variance_usd", round_cents(col("actual_usd") - col("budget_usd")))
        .withColumn("variance_pct", try_divide(col("variance_usd") * 100, "budget_usd"))
    )
