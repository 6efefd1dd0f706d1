"""Per-category expense outlier detection using iterative sigma clipping of log amounts.

The values retained after any iteration form a contiguous range, so no row-level flags are needed:
each iteration reads the distinct amounts with their counts and tightens the bounds of each category.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, log, sqrt, try_divide

from ledgerloom.operators.joins import join_null_safe, union_all
from ledgerloom.sources.scratch import materialize, materialize_summary

Z_SCORE_THRESHOLD = 3.0


def find_expense_outliers(
    expenses: DataFrame, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return expenses whose log amount is more than `z_threshold` standard deviations from the category mean.

    Extreme values inflate the standard deviation and mask milder outliers, so clipping repeats on the remaining rows
    until none is flagged. `flagged_in` is the 1-based iteration, and `z_score` uses that iteration's statistics.
    """
    amounts = materialize(
        expenses.select("expense_id", "category", "amount_usd"), "expense-amounts"
    )
    log_amounts = amounts.withColumn("size", log("amount_usd"))
    value_counts = materialize(
        log_amounts.groupBy("category", "size").count(), "expense-sizes"
    )
    bounds = value_counts.groupBy("category").agg(
        avg("size").alias("mean"),
        F.min("size").alias("low"),
        F.max("size").alias("high"),
    )
    iterations = []
    while not iterations or not bounds.isEmpty():
        bounds = materialize_summary(
            _tighten_bounds(bounds, value_counts, z_threshold), "fences"
        )
        iterations.append(bounds.withColumn("flagged_in", lit(len(iterations) + 1)))

    log_amount = col("size")
    z_score = (log_amount - col("mean")) / col("deviation")
    return (
        join_null_safe(log_amounts, union_all(iterations), ["category"])
        .filter(
            log_amount.between(col("least"), col("greatest"))
            & ~log_amount.between(col("low"), col("high"))
        )
        .select(
            "expense_id",
            "category",
            "amount_usd",
            "flagged_in",
            z_score.alias("z_score"),
        )
    )


def _tighten_bounds(
    bounds: DataFrame, value_counts: DataFrame, z_threshold: float
) -> DataFrame:
    """Run one iteration and return the categories whose range shrinks from `least`..`greatest` to `low`..`high`."""
    # Compute moments about the previous mean to avoid precision loss in low-variance categories.
    offset = col("size") - col("mean")
    weight = col("count")
    n = F.sum(weight)
    first_moment = F.sum(weight * offset)
    second_moment = F.sum(weight * offset * offset)
    stats = (
        join_null_safe(value_counts, bounds, ["category"])
        .filter(col("size").between(col("low"), col("high")))
        .groupBy("category")
        .agg(
            (F.min("mean") + first_moment / n).alias("mean"),
            sqrt(try_divide(F.abs(second_moment - first_moment**2 / n), n - 1)).alias(
                "deviation"
            ),
            F.min("size").alias("least"),
            F.max("size").alias("greatest"),
        )
    )
    min_value = col("least")
    max_value = col("greatest")
    margin = col("deviation") * z_threshold
    return (
        stats.filter((min_value < max_value) & (margin > 0))
        .withColumn("low", greatest(min_value, col("mean") - margin))
        .withColumn("high", least(max_value, col("mean") + margin))
        .filter((min_value < col("low")) | (col("high") < max_value))
    )
