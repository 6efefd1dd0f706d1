"""As-of joins for looking up the values in effect on a given date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct


def join_asof(df: DataFrame, changes: DataFrame, key: str, date_col: str) -> DataFrame:
    """Join each row of `df` to the latest change for its key on or before its date.

    Nulls in a change are preserved, and rows before the first change also get nulls. Both inputs must
    have at most one row per key and date, and changes must have a non-null key and date. A task then
    processes at most two rows per key and date, regardless of the size of the underlying fact table.
    """
    value_cols = [name for name in changes.columns if name not in (key, date_col)]
    timeline = df.unionByName(
        changes.select(key, date_col, struct(*value_cols).alias("_change")),
        allowMissingColumns=True,
    )
    is_left_row = col("_change").isNull()
    asof_window = (
        Window.partitionBy(key)
        .orderBy(date_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_in_force", last("_change", ignorenulls=True).over(asof_window)
        )
        .filter(is_left_row)
        .select(*df.columns, "_in_force.*")
    )
