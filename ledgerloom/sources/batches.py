"""Split a stored feed or change log into consecutive batches, e.g. for a backfill."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, order_by: str, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split `df` into consecutive `order_by` ranges of roughly equal size, with nulls in the first batch.

    Each batch is a range filter that is pushed down to the scan. Rows with the same `order_by` value stay
    together, so a batch may be empty.
    """
    if num_batches < 1:
        raise ValueError("There must be at least one batch")
    if num_batches == 1:
        return [df]
    quantiles = percentile_approx(
        order_by, [i / num_batches for i in range(1, num_batches)], 10 * num_batches
    )
    # Collect as strings so that timestamps round-trip through Python without time zone conversion.
    boundaries = df.select(quantiles.cast("array<string>")).first()[0]
    if boundaries is None:
        return [df, *[df.filter(lit(False))] * (num_batches - 1)]
    order_col = col(order_by)
    data_type = df.schema[order_by].dataType
    bounds = [lit(boundary).cast(data_type) for boundary in boundaries]
    inner_ranges = [
        (order_col > low) & (order_col <= high) for low, high in pairwise(bounds)
    ]
    return [
        df.filter(condition)
        for condition in (
            order_col.isNull() | (order_col <= bounds[0]),
            *inner_ranges,
            order_col > bounds[-1],
        )
    ]
