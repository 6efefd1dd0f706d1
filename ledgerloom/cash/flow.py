"""Cash flow by country, and restatements of revenue and spend after month-end close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, last_day, lit, year

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.money import round_cents, sum_if
from ledgerloom.operators.joins import union_all

REVENUE, SPEND = "revenue", "spend"

# Month-end close occurs at the start of this day of the following month.
CLOSING_DAY = 6


def build_ledger(sales_df: DataFrame, expenses_df: DataFrame) -> DataFrame:
    """Union sales and expenses into ledger entries, each with a `kind`, month and `amount_usd`."""
    sources = (
        (sales_df, REVENUE, "transaction_date", "total_usd"),
        (expenses_df, SPEND, "expense_date", "amount_usd"),
    )
    return union_all(
        df.select(
            lit(kind).alias("kind"),
            month_start(date_col).alias("month_start"),
            "country",
            col(amount_col).alias("amount_usd"),
            "received_at",
        )
        for df, kind, date_col, amount_col in sources
    )


def compute_cash_flow_by_country(ledger_df: DataFrame) -> DataFrame:
    """Compute monthly revenue, spend, free cash flow and year-to-date free cash flow per country."""
    monthly_df = ledger_df.groupBy("country", "month_start").agg(
        sum_if(col("kind") == REVENUE, "amount_usd").alias("revenue_usd"),
        sum_if(col("kind") == SPEND, "amount_usd").alias("spend_usd"),
    )
    ytd_window = Window.partitionBy("country", year("month_start")).orderBy(
        "month_start"
    )
    return (
        monthly_df.withColumn("fcf_usd", col("revenue_usd") - col("spend_usd"))
        .withColumn("ytd_fcf_usd", F.sum("fcf_usd").over(ytd_window))
        .withColumns(
            {
                name: round_cents(name)
                for name in ("revenue_usd", "spend_usd", "fcf_usd", "ytd_fcf_usd")
            }
        )
    )


def compute_restatements(
    ledger_df: DataFrame, closing_day: int = CLOSING_DAY
) -> DataFrame:
    """Split each month's revenue and spend into amounts known at month-end close and late-arriving amounts."""
    close_date = date_add(last_day("month_start"), closing_day)
    is_late = col("received_at").cast("date") >= close_date
    return ledger_df.groupBy("kind", "month_start").agg(
        sum_if(~is_late, "amount_usd").alias("at_close_usd"),
        sum_if(is_late, "amount_usd").alias("late_usd"),
        count_if(is_late).alias("late_rows"),
        F.sum("amount_usd").alias("final_usd"),
        F.max("received_at").alias("last_received_at"),
    )
