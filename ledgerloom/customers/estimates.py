"""Estimate distinct buyers and sale quantiles with mergeable sketches, whose size does not grow with the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
)

from ledgerloom.functions.dates import month_start

# A HyperLogLog sketch with 2^14 registers estimates a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}

# Indexed by grouping id.
_GROUPING_LEVELS = ("month_country", "month", "country", "year")


def estimate_distinct_buyers(sales: DataFrame) -> DataFrame:
    """Return exact sale counts and approximate distinct buyers by month and country, by each alone, and overall.

    Sketches are built once at the finest grain, then merged to produce the totals.
    """
    sketches = (
        sales.filter(col("customer_id").isNotNull())
        .groupBy(month_start("transaction_date").alias("month_start"), "country")
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        sketches.cube("month_start", "country")
        .agg(
            get(lit(list(_GROUPING_LEVELS)), grouping_id().cast("int")).alias("level"),
            F.sum("sales").alias("sales"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .select(
            "level",
            "month_start",
            "country",
            "sales",
            least("buyers", "sales").alias("buyers"),
        )
    )


def estimate_sale_quantiles(sales: DataFrame) -> DataFrame:
    """Return the sale count and approximate `QUANTILES` of the sale amount per month and country."""
    quantiles = percentile_approx(
        "total_usd", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sales.groupBy(month_start("transaction_date").alias("month_start"), "country")
        .agg(count("*").alias("sales"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )
