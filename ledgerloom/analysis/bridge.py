"""Revenue bridge: attributes month-over-month change to volume, price, and new or dropped products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, try_divide, when

from ledgerloom.functions.money import total, sum_if
from ledgerloom.functions.period import Period


def compute_price_volume_bridge(sales_df: DataFrame, period: Period) -> DataFrame:
    """Decompose each month's revenue change into components that reconcile `previous_usd` to `revenue_usd`.

    For a product sold in both months, `volume_usd` is the quantity change at the prior month's average price
    and `price_usd` is the remainder. A product sold in only one of the months is new or dropped. Sales with
    no product or zero quantity have no comparable price and go to `unassigned_usd`. `sales_df` should
    include the month before the period.
    """
    product_id = when(col("quantity") > 0, col("product_id")).alias("product_id")
    monthly_df = sales_df.groupBy(
        product_id, period.month_of("transaction_date").alias("sold_in")
    ).agg(F.sum("quantity").alias("quantity"), F.sum("total_usd").alias("total_usd"))
    is_current = col("month") == col("sold_in")
    comparison_df = (
        monthly_df.withColumn("month", explode(array("sold_in", col("sold_in") + 1)))
        .filter(col("month").between(0, len(period.months) - 1))
        .groupBy("product_id", "month")
        .agg(
            sum_if(~is_current, "quantity").alias("units_before"),
            sum_if(~is_current, "total_usd").alias("before"),
            sum_if(is_current, "quantity").alias("units"),
            sum_if(is_current, "total_usd").alias("after"),
        )
    )

    prior_usd = col("before")
    current_usd = col("after")
    has_product = isnotnull("product_id")
    sold_in_both_months = has_product & (prior_usd > 0) & (current_usd > 0)
    revenue_at_prior_price = col("units") * try_divide(prior_usd, "units_before")
    return comparison_df.groupBy(period.month_start("month").alias("month_start")).agg(
        total(prior_usd).alias("previous_usd"),
        sum_if(sold_in_both_months, revenue_at_prior_price - prior_usd).alias(
            "volume_usd"
        ),
        sum_if(sold_in_both_months, current_usd - revenue_at_prior_price).alias(
            "price_usd"
        ),
        sum_if(has_product & (prior_usd == 0), current_usd).alias("new_products_usd"),
        sum_if(has_product & (current_usd == 0), -prior_usd).alias(
            "dropped_products_usd"
        ),
        sum_if(~has_product, current_usd - prior_usd).alias("unassigned_usd"),
        total(current_usd).alias("revenue_usd"),
    )
