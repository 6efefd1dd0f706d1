"""The six reporting views. Column names match those used by the finance team's dashboards.

Each view covers the dates in the calendar dimension. Because those dates are contiguous, a range filter on the
date key replaces the calendar join and is pushed down to the fact table scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, try_divide

from ledgerloom.functions.dates import (
    month_from_key,
    date_to_key,
    year_from_key,
    quarter_label,
)
from ledgerloom.functions.money import round_cents, total
from ledgerloom.functions.period import Days, Period
from ledgerloom.operators.joins import union_all, with_group_totals
from ledgerloom.subscriptions.terms import ACTIVE

MARKETING = "MARKETING"


def monthly_revenue(fact_transactions: DataFrame, period: Period) -> DataFrame:
    """Aggregate sales count and revenue by month and country."""
    return (
        fact_transactions.filter(period.holds_key("date_key"))
        .groupBy(*_month_and_country("date_key"))
        .agg(
            count("*").alias("total_transacciones"),
            F.sum("total_usd").alias("ingresos_usd"),
        )
    )


def monthly_expenses(fact_expenses: DataFrame, period: Period) -> DataFrame:
    """Aggregate spend by month, country and category."""
    return (
        fact_expenses.filter(period.holds_key("date_key"))
        .groupBy(*_month_and_country("date_key"), "category")
        .agg(F.sum("amount_usd").alias("gastos_usd"))
    )


def new_customers_by_channel(
    dim_customers: DataFrame, period: Period, per_quarter: bool = False
) -> DataFrame:
    """Count registrations by month, country and channel, labelling each row by quarter instead of month.

    Up to three rows can share the same labels. Set `per_quarter` to aggregate them into one.
    """
    year, month, country = _month_and_country("registration_date_key")
    quarter = quarter_label(month_from_key("registration_date_key")).alias("trimestre")
    return (
        dim_customers.filter(period.holds_key("registration_date_key"))
        .groupBy(
            year,
            quarter,
            country,
            "acquisition_channel",
            *([] if per_quarter else [month]),
        )
        .agg(count("customer_key").alias("nuevos_clientes"))
        .drop("mes")
    )


def monthly_mrr(
    fact_subscriptions: DataFrame, dim_customers: DataFrame, period: Days
) -> DataFrame:
    """Compute active subscriptions and MRR as of the first day of each month, by customer country and plan.

    Start dates are inclusive and end dates exclusive. A subscription's price is counted once per matching
    customer row, so subscriptions with no customer are excluded. Months stay pivoted as columns until the end,
    which avoids a range join to the calendar and lets the distinct count shuffle each subscription once rather
    than once per month.
    """
    month_keys = [date_to_key(month) for month in period.months]
    active_terms = fact_subscriptions.filter(col("status") == ACTIVE).filter(
        _active_between(month_keys[0], month_keys[-1])
    )
    customer_countries = dim_customers.groupBy("customer_key", "country").agg(
        count("*").alias("customer_rows")
    )
    mrr_aggs = [
        expr(
            f"sum(if({_active_between(month, month)}, monthly_price_usd * customer_rows, NULL)) AS usd_{month}"
        )
        for month in month_keys
    ]
    totals_sql = ", ".join(
        f"struct({month} AS month_key, count(usd_{month}) AS total_suscripciones, sum(usd_{month}) AS mrr_usd)"
        for month in month_keys
    )
    return (
        active_terms.join(customer_countries, "customer_key")
        .groupBy("country", "plan", "subscription_key")
        .agg(*mrr_aggs)
        .groupBy("country", "plan")
        .agg(expr(f"array({totals_sql}) AS months"))
        .select("country", "plan", inline("months"))
        .filter("total_suscripciones > 0")
        .select(
            *_month_and_country("month_key"), "plan", "total_suscripciones", "mrr_usd"
        )
    )


def monthly_free_cash_flow(
    revenue_view: DataFrame, expense_view: DataFrame
) -> DataFrame:
    """Compute revenue, spend and free cash flow for each month with sales or expenses."""
    return (
        union_all([revenue_view, expense_view])
        .groupBy("anio", "mes")
        .agg(
            total("ingresos_usd").alias("ingresos_usd"),
            total("gastos_usd").alias("gastos_usd"),
        )
        .withColumn("fcf_usd", col("ingresos_usd") - col("gastos_usd"))
    )


def cac_by_channel(
    expense_view: DataFrame, new_customer_view: DataFrame, category: str = MARKETING
) -> DataFrame:
    """Compute customer acquisition cost (CAC) by year and channel, splitting marketing spend equally across channels.

    The null channel is also allocated a share, but is excluded from the channel count.
    """
    spend = (
        expense_view.filter(col("category") == category)
        .groupBy("anio")
        .agg(F.sum("gastos_usd").alias("spend"))
    )
    customers_by_channel = new_customer_view.groupBy("anio", "acquisition_channel").agg(
        F.sum("nuevos_clientes").alias("nuevos_clientes")
    )
    cac = try_divide(try_divide("spend", "channels"), "nuevos_clientes")
    return (
        with_group_totals(
            customers_by_channel,
            ["anio"],
            count("acquisition_channel").alias("channels"),
        )
        .join(spend, "anio")
        .select(*customers_by_channel.columns, round_cents(cac).alias("cac_usd"))
    )


def _active_between(first_key: int, last_key: int) -> str:
    return f"start_date_key <= {last_key} AND (end_date_key IS NULL OR end_date_key > {first_key})"


def _month_and_country(date_key_col: str) -> tuple[Column, Column, Column]:
    return (
        year_from_key(date_key_col).alias("anio"),
        month_from_key(date_key_col).alias("mes"),
        col("country").alias("pais"),
    )
