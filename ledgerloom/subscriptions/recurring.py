"""Recurring revenue metrics: daily MRR, prorated revenue, backlog, MRR movements and retention."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    get,
    greatest,
    inline,
    isnull,
    last_day,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    year,
)

from ledgerloom.functions.money import round_cents, total, sum_if
from ledgerloom.functions.period import Period
from ledgerloom.operators.joins import union_all
from ledgerloom.sources.tables import create_small_df
from ledgerloom.subscriptions.terms import (
    ACTIVE,
    non_empty_terms,
    covers_day,
    terms_within,
)

# Prices are summed as decimals wherever some are subtracted later, to avoid floating-point drift.
PRICE_DECIMAL_TYPE = "decimal(38, 12)"


def active_on(subscriptions: DataFrame, day: date) -> DataFrame:
    """Return the active subscriptions whose term covers `day`."""
    return non_empty_terms(subscriptions).filter(
        (col("status") == ACTIVE) & covers_day(day)
    )


def daily_mrr(subscriptions: DataFrame, period: Period) -> DataFrame:
    """Compute the active subscription count and MRR per day and plan.

    Each subscription becomes two deltas, positive at its start and negative at its end, instead of a row per day.
    Prices are summed as decimals so that the deltas cancel exactly.
    """

    def build_delta(day: Column, sign: int) -> Column:
        return struct(
            day.alias("day"),
            lit(sign).alias("subscriptions"),
            (isnull("end_date").cast("int") * sign).alias("open_ended"),
            (col("price") if sign > 0 else -col("price")).alias("mrr"),
        )

    metric_cols = ("subscriptions", "open_ended", "mrr")
    deltas = (
        terms_within(subscriptions.filter(col("status") == ACTIVE), period)
        .withColumn("price", col("monthly_price_usd").cast(PRICE_DECIMAL_TYPE))
        .select(
            "plan",
            inline(
                array(
                    build_delta(col("first_day"), 1),
                    build_delta(date_add("last_day", 1), -1),
                )
            ),
        )
        .groupBy("plan", "day")
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
    )
    plan_window = Window.partitionBy("plan").orderBy("day")
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(plan_window) for name in metric_cols}
    ).withColumn("last_day", date_sub(lead("day").over(plan_window), 1))
    return running_totals.filter(col("subscriptions") > 0).select(
        explode(sequence("day", "last_day")).alias("date_day"),
        "plan",
        "subscriptions",
        "open_ended",
        F.round("mrr", 2).cast("double").alias("mrr_usd"),
    )


def prorated_revenue(subscriptions: DataFrame, period: Period) -> DataFrame:
    """Compute revenue per month and plan for subscriptions of any status, prorated by the days each one covers."""
    months = sequence(period.month_of("first_day"), period.month_of("last_day"))
    month_end = last_day("month_start")
    covered_days = (
        datediff(least("last_day", month_end), greatest("first_day", "month_start")) + 1
    )
    return (
        terms_within(subscriptions, period)
        .withColumn("month", explode(months))
        .withColumn("month_start", period.month_start("month"))
        .groupBy("month_start", "plan")
        .agg(
            count("*").alias("subscriptions"),
            F.sum(covered_days).alias("running_days"),
            F.sum(
                col("monthly_price_usd") * (covered_days / dayofmonth(month_end))
            ).alias("earned_usd"),
        )
    )


def compute_mrr_bridge(subscriptions: DataFrame, period: Period) -> DataFrame:
    """Bridge each month's opening to closing MRR through customer-level new, expansion, contraction and churned MRR.

    Subscriptions of any status are included. A customer who reactivates after a month without MRR counts as new.
    """
    prior_mrr = col("before")
    current_mrr = col("after")
    has_churned = (prior_mrr > 0) & (current_mrr == 0)
    amounts = {
        "opening_usd": total(prior_mrr),
        "new_usd": sum_if(prior_mrr == 0, current_mrr),
        "expansion_usd": sum_if(
            (prior_mrr > 0) & (current_mrr > prior_mrr), current_mrr - prior_mrr
        ),
        "contraction_usd": sum_if(
            (current_mrr > 0) & (current_mrr < prior_mrr), prior_mrr - current_mrr
        ),
        "churn_usd": sum_if(has_churned, prior_mrr),
        "closing_usd": total(current_mrr),
    }
    month_spine = create_small_df(
        subscriptions.sparkSession, zip(period.months), "month_start date"
    )
    return (
        union_all([customer_months(subscriptions, period, months_back=1), month_spine])
        .groupBy("month_start")
        .agg(
            *[F.round(amount, 2).alias(name) for name, amount in amounts.items()],
            count_if(has_churned).alias("churned_customers"),
        )
    )


def revenue_retention(subscriptions: DataFrame, period: Period) -> DataFrame:
    """Compute each month's revenue retention for customers who had MRR a year earlier, excluding newer customers.

    Net retention lets expansion offset contraction and churn. Gross retention caps each customer at their
    year-ago MRR, so it cannot exceed 1.
    """
    prior_mrr = col("before")
    current_mrr = col("after")
    return (
        customer_months(subscriptions, period, months_back=12)
        .filter(prior_mrr > 0)
        .groupBy("month_start")
        .agg(
            count("*").alias("customers"),
            count_if(current_mrr > 0).alias("retained_customers"),
            F.round(F.sum(prior_mrr), 2).alias("year_ago_usd"),
            F.round(F.sum(current_mrr), 2).alias("now_usd"),
            (F.sum(current_mrr) / F.sum(prior_mrr)).alias("net_retention"),
            (F.sum(least(prior_mrr, current_mrr)) / F.sum(prior_mrr)).alias(
                "gross_retention"
            ),
        )
    )


def compute_backlog(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute the revenue remaining on active subscriptions after `as_of`, per plan: within twelve months and later.

    Months are prorated as in `prorated_revenue`. Open-ended terms carry no commitment and are excluded.
    """
    first_day = lit(as_of + timedelta(days=1))
    start = _to_fractional_months(greatest("start_date", first_day))
    end = _to_fractional_months(col("end_date"))
    year_cutoff = least(greatest(start, _to_fractional_months(first_day) + 12), end)
    price = col("monthly_price_usd")
    return (
        non_empty_terms(subscriptions.filter(col("status") == ACTIVE))
        .filter(col("end_date") > first_day)
        .groupBy("plan")
        .agg(
            count("*").alias("subscriptions"),
            F.sum(price * (year_cutoff - start)).alias("within_year_usd"),
            F.sum(price * (end - year_cutoff)).alias("later_usd"),
            F.max("end_date").alias("last_end_date"),
        )
    )


def _to_fractional_months(day: Column) -> Column:
    """Convert the start of `day` to a fractional month index, where every calendar month has length 1."""
    return (
        year(day) * 12
        + F.month(day)
        + (dayofmonth(day) - 1) / dayofmonth(last_day(day))
    )


def customer_months(
    subscriptions: DataFrame, period: Period, months_back: int
) -> DataFrame:
    """Return each customer's MRR on each `month_start` (`after`) and `months_back` months earlier (`before`).

    A single aggregation computes all months in wide format, so comparing them needs no window or join.
    """
    months = [*period.months_before(months_back), *period.months]
    customer_mrr = (
        non_empty_terms(subscriptions.filter(col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(
            array(
                [sum_if(covers_day(month), "monthly_price_usd") for month in months]
            ).alias("mrr")
        )
    )
    return customer_mrr.select(
        "*", posexplode(lit(period.months)).alias("at", "month_start")
    ).select(
        "customer_id",
        "month_start",
        round_cents(get("mrr", col("at"))).alias("before"),
        round_cents(get("mrr", col("at") + months_back)).alias("after"),
    )
