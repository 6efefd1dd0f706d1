"""Running totals and lag/lead values over groups of any size, including the whole table.

A window function sorts each group in a single task. When a group is too large for that, the rows are
range-partitioned into slices. Windows run within each slice, and one aggregate per slice is carried
over to the slices that follow.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgerloom.operators.joins import join_null_safe
from ledgerloom.sources.scratch import materialize

# Maximum group size to process in a single task.
ROWS_PER_TASK = 100_000

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending `order` within each `group`. Build one with `prepare_ordered_scan`."""

    frame: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    is_sliced: bool

    def with_running_totals(self, **amounts: Column) -> "OrderedRows":
        """Add a running total column per keyword, including the current row. Amounts must be non-null."""
        preceding_totals = self._scan(
            amounts, fold=F.sum, summarise=F.sum, combine=_add_null_safe
        )
        totals = {
            name: _add_null_safe(col(name), amount) for name, amount in amounts.items()
        }
        return replace(self, frame=preceding_totals.withColumns(totals))

    def with_previous(self, **values: Column) -> "OrderedRows":
        """Add a column per keyword with the last non-null value before the current row in its group."""
        return self._with_nearest(values, max_by, asc)

    def with_next(self, **values: Column) -> "OrderedRows":
        """Add a column per keyword with the first non-null value after the current row in its group."""
        return self._with_nearest(values, min_by, desc)

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns."""
        return self.frame.drop(_SLICE)

    def _with_nearest(
        self, values: Mapping[str, Column], boundary_agg: Callable, direction: Callable
    ) -> "OrderedRows":
        def get_boundary_value(value: Column) -> Column:
            return boundary_agg(value, when(value.isNotNull(), struct(*self.order)))

        last_non_null = partial(last, ignorenulls=True)
        return replace(
            self,
            frame=self._scan(
                values, last_non_null, get_boundary_value, coalesce, direction
            ),
        )

    def _scan(
        self,
        values: Mapping[str, Column],
        fold: Callable[[Column], Column],
        summarise: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column] = asc,
    ) -> DataFrame:
        """Run an exclusive prefix scan, applying `fold` to each value over the preceding rows in `direction`.

        `summarise` computes the same aggregate for a whole slice without sorting it, and `combine` merges the
        result within a row's own slice with that of the preceding slices.
        """

        def preceding_window(
            partition_cols: Sequence[str], order: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        partition_keys = [_SLICE, *self.group] if self.is_sliced else self.group
        row_window = preceding_window(partition_keys, self.order)
        scanned = self.frame.withColumns(
            {name: fold(value).over(row_window) for name, value in values.items()}
        )
        if not self.is_sliced:
            return scanned

        # Without group columns Spark warns that this window is unpartitioned, but it only holds one row per slice.
        slice_window = preceding_window(self.group, [_SLICE])
        carry_cols = {name: f"_carried_{name}" for name in values}
        carry_df = (
            self.frame.groupBy(*partition_keys)
            .agg(*[summarise(value).alias(name) for name, value in values.items()])
            .select(
                *partition_keys,
                *[
                    fold(col(name)).over(slice_window).alias(carry_cols[name])
                    for name in values
                ],
            )
            .dropna(how="all", subset=list(carry_cols.values()))
        )
        # At most one group spans each slice boundary, so `carry_df` has fewer rows than there are
        # shuffle partitions and is safe to broadcast.
        return (
            join_null_safe(scanned, broadcast(carry_df), partition_keys, "left")
            .withColumns(
                {name: combine(col(name), col(carry_cols[name])) for name in values}
            )
            .drop(*carry_cols.values())
        )


def prepare_ordered_scan(
    rows: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    census: DataFrame | None = None,
) -> OrderedRows:
    """Prepare `rows` for ordered scans, range-partitioning them into slices if a group exceeds `ROWS_PER_TASK` rows.

    Without `group` the whole table is one group and is always sliced. Rows that tie on `order` stay in one
    slice, so the sort key should be nearly unique. Group sizes are taken from `census`, if given: a DataFrame
    that is cheaper to count and has at least as many rows per group, such as `rows` before deduplication.
    """
    needs_slices = not group or _has_large_group(
        rows if census is None else census, group
    )
    return prepare_ordered_scan_with_hint(rows, order, group, needs_slices)


def prepare_ordered_scan_with_hint(
    rows: DataFrame, order: Sequence[str], group: Sequence[str], needs_slices: bool
) -> OrderedRows:
    """Like `prepare_ordered_scan`, for callers that already know whether any group satisfies `is_large_group`."""
    if not needs_slices:
        return OrderedRows(rows, group, order, is_sliced=False)
    # Range boundaries come from a random sample. Materializing the slices keeps them stable for every later
    # read, including retries after an executor is lost.
    sliced = rows.repartitionByRange(*group, *order).withColumn(
        _SLICE, spark_partition_id()
    )
    return OrderedRows(materialize(sliced, "slices"), group, order, is_sliced=True)


def is_large_group(row_count: Column) -> Column:
    """Check whether a group of `row_count` rows is too large for a single task."""
    return row_count > ROWS_PER_TASK


def _has_large_group(rows: DataFrame, group: Sequence[str]) -> bool:
    # Only hashes are shuffled. A collision can make a group look larger, never smaller.
    return (
        not rows.groupBy(xxhash64(*group))
        .count()
        .filter(is_large_group(col("count")))
        .isEmpty()
    )


def _add_null_safe(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
