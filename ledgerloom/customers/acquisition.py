"""Acquisition metrics: payback, retention and lifetime value. `customers` must have one row per id throughout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnotnull, lit, try_divide

from ledgerloom.functions.money import total
from ledgerloom.functions.period import Period
from ledgerloom.mart.views import MARKETING
from ledgerloom.operators.joins import union_all
from ledgerloom.subscriptions.recurring import customer_months


def channel_payback(
    sales: DataFrame,
    expenses: DataFrame,
    customers: DataFrame,
    period: Period,
    category: str = MARKETING,
) -> DataFrame:
    """Compare each channel's cumulative new-customer revenue with its equal share of marketing spend, by month."""
    channel_col = "acquisition_channel"
    new_customers = customers.filter(
        period.holds("registration_date") & col(channel_col).isNotNull()
    ).select("customer_id", channel_col)
    channels = new_customers.select(channel_col).distinct()
    month_spine = channels.withColumn(
        "month", explode(period.month_numbers_from(lit(0)))
    )
    monthly_revenue = (
        union_all(
            [
                _aggregate_monthly_purchases(sales, period).join(
                    new_customers, "customer_id"
                ),
                month_spine,
            ]
        )
        .groupBy(channel_col, "month")
        .agg(total("revenue_usd").alias("revenue_usd"))
    )

    spend = expenses.filter(
        period.holds("expense_date") & (col("category") == category)
    ).select(total("amount_usd"))
    return monthly_revenue.select(
        channel_col,
        period.month_start("month").alias("month_start"),
        try_divide(spend.scalar(), channels.select(count("*")).scalar()).alias(
            "cost_usd"
        ),
        F.sum("revenue_usd")
        .over(Window.partitionBy(channel_col).orderBy("month"))
        .alias("cumulative_revenue_usd"),
    ).withColumn("recovered", try_divide("cumulative_revenue_usd", "cost_usd"))


def cohort_retention(
    sales: DataFrame, customers: DataFrame, period: Period
) -> DataFrame:
    """Compute buyers, revenue and retention for each cohort in its registration month and every later month."""
    cohort_members = customers.filter(period.holds("registration_date")).select(
        "customer_id", period.month_of("registration_date").alias("cohort")
    )
    month_spine = (
        cohort_members.groupBy("cohort")
        .agg(count("*").alias("cohort_size"))
        .withColumn("month", explode(period.month_numbers_from(col("cohort"))))
    )
    purchases = _aggregate_monthly_purchases(sales, period).join(
        cohort_members, "customer_id"
    )
    return (
        union_all([purchases.filter(col("month") >= col("cohort")), month_spine])
        .groupBy(
            period.month_start("cohort").alias("cohort_month"),
            (col("month") - col("cohort")).alias("months_since"),
        )
        .agg(
            F.max("cohort_size").alias("cohort_size"),
            count("customer_id").alias("buyers"),
            total("revenue_usd").alias("revenue_usd"),
        )
        .withColumn("retention", col("buyers") / col("cohort_size"))
    )


def compute_lifetime_value(
    subscriptions: DataFrame,
    customers: DataFrame,
    channel_costs: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute subscriber lifetime value (LTV) per channel and its ratio to `cac_usd` in `channel_costs`.

    A customer is at risk of churn in each month that follows one with MRR, and has churned if MRR is then zero.
    LTV, the expected total revenue per customer, is mean MRR divided by the monthly churn rate.
    """
    channel_col = "acquisition_channel"
    exposures = (
        customer_months(subscriptions, period, months_back=1)
        .filter("before > 0")
        .groupBy("customer_id")
        .agg(
            count("*").alias("months"),
            expr("count_if(after = 0) AS losses"),
            F.sum("before").alias("mrr"),
        )
    )
    channel_ltv = (
        exposures.join(customers.filter(isnotnull(channel_col)), "customer_id")
        .groupBy(channel_col)
        .agg(
            F.sum("months").alias("customer_months"),
            F.sum("losses").alias("churned"),
            (F.sum("mrr") / F.sum("months")).alias("average_mrr_usd"),
            (F.sum("losses") / F.sum("months")).alias("churn_rate"),
        )
        .withColumn("lifetime_value_usd", try_divide("average_mrr_usd", "churn_rate"))
    )
    ltv_with_cac = channel_ltv.join(
        channel_costs.select(channel_col, "cac_usd"), channel_col, "left"
    )
    return ltv_with_cac.withColumn(
        "ltv_to_cac", try_divide("lifetime_value_usd", "cac_usd")
    )


def _aggregate_monthly_purchases(sales: DataFrame, period: Period) -> DataFrame:
    return (
        sales.filter(period.holds("transaction_date"))
        .groupBy("customer_id", period.month_of("transaction_date").alias("month"))
        .agg(F.sum("total_usd").alias("revenue_usd"))
    )
