"""Revenue reports by customer and customer segment.

Sales are pre-aggregated per customer before joining to customer attributes, so a reseller that accounts for a
large share of all sales does not skew any join.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    greatest,
    grouping_id,
    lit,
    month,
    try_divide,
    when,
)

from ledgerloom.functions.dates import month_start, quarter_label
from ledgerloom.functions.money import to_decimal_amount
from ledgerloom.functions.period import Period
from ledgerloom.operators.asof import join_asof
from ledgerloom.operators.joins import greatest_per_key, union_all
from ledgerloom.operators.ordered import prepare_ordered_scan

# A customer qualifies for a tier if higher-ranked customers account for less than this percentage of revenue.
TIER_A_PERCENT, TIER_B_PERCENT = 80, 95


def cube(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales, exact distinct buyers and revenue for every grouping set of quarter, country and segment.

    `totalled` is a bitmask of the rolled-up dimensions: 4 for quarter, 2 for country and 1 for segment. Each
    customer has one segment, so buyer counts are additive across segments and only four of the eight grouping
    sets need a distinct count.
    """
    quarter = quarter_label(month("transaction_date")).alias("quarter")
    customer_sales = sales.groupBy("customer_id", quarter, "country").agg(
        count("*").alias("sales"), F.sum("total_usd").alias("revenue_usd")
    )
    grouping_sets = [
        [*time_cols, *geo_cols, "segment"]
        for time_cols, geo_cols in product((["quarter"], []), (["country"], []))
    ]
    by_segment = (
        customer_sales.join(
            customers.select("customer_id", "segment"), "customer_id", "left"
        )
        .groupingSets(grouping_sets, "quarter", "country", "segment")
        .agg(
            grouping_id().cast("int").alias("totalled"),
            F.sum("sales").alias("sales"),
            count_distinct("customer_id").alias("buyers"),
            F.sum("revenue_usd").alias("revenue_usd"),
        )
    )
    all_segments = col("all_segments")
    return (
        by_segment.withColumn("all_segments", explode(array(lit(0), lit(1))))
        .groupBy(
            (col("totalled") + all_segments).alias("totalled"),
            "quarter",
            "country",
            when(all_segments == 0, col("segment")).alias("segment"),
        )
        .agg(*[F.sum(name).alias(name) for name in ("sales", "buyers", "revenue_usd")])
    )


def compute_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank all customers by revenue and add their cumulative revenue share and ABC tier."""
    customer_revenue = (
        sales.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg((-to_decimal_amount(F.sum("total_usd"))).alias("descending"))
    )
    scan = prepare_ordered_scan(customer_revenue, ["descending", "customer_id"])
    revenue = -col("descending")
    ranked = scan.with_running_totals(position=lit(1), so_far=revenue).rows()

    scaled_prior_revenue = (col("so_far") - revenue) * 100
    total_revenue = col("whole")
    tier = (
        when(scaled_prior_revenue < total_revenue * TIER_A_PERCENT, "A")
        .when(scaled_prior_revenue < total_revenue * TIER_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.withColumn(
        "whole", scan.rows().select(F.sum(revenue)).scalar()
    ).select(
        "customer_id",
        revenue.cast("double").alias("revenue_usd"),
        "position",
        try_divide(col("so_far").cast("double"), total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        tier.alias("tier"),
    )


def aggregate_by_segment_at_sale(
    sales: DataFrame, customers: DataFrame, updates: DataFrame, period: Period
) -> DataFrame:
    """Aggregate monthly sales and revenue by each customer's segment as of the start of the sale date."""
    first_full_day = date_add(
        (col("updated_at") - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1
    )
    states = union_all([customers, updates]).select(
        "customer_id", "segment", "updated_at", "update_id"
    )
    # Clamp the registration and all pre-period updates to the period's first day, where the latest one applies.
    states = states.withColumn(
        "day", greatest(first_full_day, lit(period.first_day))
    ).filter(period.holds("day"))
    changes = greatest_per_key(
        states, ["customer_id", "day"], ["updated_at", "update_id"]
    )

    daily_sales = (
        sales.filter(period.holds("transaction_date"))
        .groupBy("customer_id", col("transaction_date").alias("day"))
        .agg(count("*").alias("sales"), F.sum("total_usd").alias("revenue_usd"))
    )
    return (
        join_asof(
            daily_sales,
            changes.select("customer_id", "day", "segment"),
            "customer_id",
            "day",
        )
        .groupBy(month_start("day").alias("month_start"), "segment")
        .agg(F.sum("sales").alias("sales"), F.sum("revenue_usd").alias("revenue_usd"))
    )
