"""Spend analysis by provider. Provider names are free text with unbounded cardinality."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    floor,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    month,
    row_number,
    spark_partition_id,
    struct,
)

from ledgerloom.functions.dates import quarter_label
from ledgerloom.functions.money import round_cents
from ledgerloom.functions.text import clean_label
from ledgerloom.operators.components import with_component
from ledgerloom.operators.joins import join_null_safe, with_group_totals
from ledgerloom.operators.similarity import one_edit_links
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import create_small_df

TOP_PROVIDERS = 10

FREQUENT_SHARE = 0.005
FREQUENCY_ERROR = 0.001

# Merge sketches in two stages, so that no single task receives one from every partition.
_SKETCHES_PER_TASK = 256


def top_providers_per_category(
    expenses: DataFrame, top_n: int = TOP_PROVIDERS
) -> DataFrame:
    """Return the `top_n` raw provider names by spend in each quarter and category, with their share of spend.

    Spark applies the rank limit in every task before the shuffle, so a category's task sorts only the
    top rows from each upstream task.
    """
    group_cols = ["quarter", "category"]
    provider_spend = (
        expenses.filter(col("provider").isNotNull())
        .groupBy(
            quarter_label(month("expense_date")).alias("quarter"),
            "category",
            "provider",
        )
        .agg(count("*").alias("expenses"), F.sum("amount_usd").alias("spend_usd"))
    )
    group_totals = provider_spend.groupBy(*group_cols).agg(
        F.sum("spend_usd").alias("whole")
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("spend_usd"), "provider")
    top_providers = (
        provider_spend.withColumn("spend_usd", round_cents("spend_usd"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
    )
    share = (col("spend_usd") / col("whole")).alias("share")
    ranked_df = join_null_safe(top_providers, group_totals, group_cols)
    return ranked_df.select(
        *group_cols, "position", "provider", "expenses", "spend_usd", share
    )


def find_frequent_providers(
    expenses: DataFrame, share: float = FREQUENT_SHARE, error: float = FREQUENCY_ERROR
) -> DataFrame:
    """Find providers that appear in at least `share` of all expenses, using a fixed-size frequent-items sketch.

    There are no false negatives, no provider below `share - error` is returned, and counts are off by less than
    `error` times the total expense count. Only sketches are shuffled, regardless of provider cardinality.
    """
    if not 0 < error < share:
        raise ValueError("The error must be positive and smaller than the share")
    # A sketch of n items has a count error of at most 3.5 / n of the total, here less than `error / 2`.
    sketch_size = lit(math.ceil(8 / error))
    k = lit(math.ceil(1 / (share - error)))
    sketch = call_function(
        "approx_top_k_accumulate", clean_label("provider"), sketch_size
    )
    top_k = call_function(
        "approx_top_k_estimate",
        call_function("approx_top_k_combine", "sketch", sketch_size),
        k,
    )
    # Spark cannot combine zero sketches, so add a null-provider row to guarantee at least one.
    placeholder_df = create_small_df(
        expenses.sparkSession, [(None,)], "provider string"
    )
    return (
        expenses.select("provider")
        .dropna()
        .union(placeholder_df)
        .groupBy(floor(spark_partition_id() / _SKETCHES_PER_TASK))
        .agg(sketch.alias("sketch"), count("provider").alias("expenses"))
        .agg(top_k.alias("leaders"), F.sum("expenses").alias("total_expenses"))
        .select(inline("leaders").alias("provider", "expenses"), "total_expenses")
        .filter(
            isnotnull("provider")
            & (col("expenses") >= col("total_expenses") * (share - error / 2))
        )
    )


def cluster_provider_names(expenses: DataFrame) -> DataFrame:
    """Group cleaned provider names into connected components, linking names at edit distance 1.

    A group's canonical name is its most frequent spelling; `group_spend_usd` is the total across all its spellings.
    """
    name_totals = (
        expenses.groupBy(clean_label("provider").alias("name"))
        .agg(count("*").alias("expenses"), F.sum("amount_usd").alias("spend_usd"))
        .filter(col("name") != "")
    )
    names = materialize(
        name_totals.withColumn("id", monotonically_increasing_id()), "provider-names"
    )
    canonical_name = F.min(struct(-col("expenses"), "name"))["name"]
    return with_group_totals(
        with_component(names, "id", one_edit_links(names)),
        ["component"],
        canonical_name.alias("group_name"),
        count("*").alias("group_names"),
        F.sum("spend_usd").alias("group_spend_usd"),
    ).select("name", "expenses", "group_name", "group_names", "group_spend_usd")
