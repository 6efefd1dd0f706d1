"""Null-safe joins and aggregations that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns.

    A skewed key on the left, including null, is split across tasks as in `join_skewed`.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `df`, whose keys may be skewed, to a `lookup` that was grouped by `keys`.

    Spark would reuse the aggregation's shuffle for the join, and adaptive query execution (AQE) cannot split
    skewed partitions in such a plan. A null-safe comparison forces a separate shuffle, which AQE can split. A
    lookup that turns out to be small is broadcast either way.
    """
    return join_null_safe(
        df, lookup.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)), keys, how
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, avoiding a window that would put a whole group in one task."""
    return join_null_safe(df, df.groupBy(*keys).agg(*aggregates), keys)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by `order_cols`. Nulls sort lowest, and the remaining columns break ties.

    Map-side aggregation keeps only the top row per key, so a skewed key shuffles just one row per input task.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    top_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_best")
    )
    return top_rows.select(
        [
            name if name in keys else col("_best")[name].alias(name)
            for name in df.columns
        ]
    )
