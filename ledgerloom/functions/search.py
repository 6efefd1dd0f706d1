"""Binary search over sorted boundaries as a column expression."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when
from pyspark.sql.types import ArrayType, DataType


def search_sorted(
    value: Column, boundaries: Sequence[str], data_type: DataType
) -> Column:
    """Count the boundaries less than or equal to `value` using binary search.

    `boundaries` must hold string-encoded values of `data_type` in ascending order.
    """
    if not boundaries:
        return lit(0)
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<string>").cast(
        ArrayType(data_type)
    )
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance_rank(rank: Column, step: Column) -> Column:
        return when(
            get(boundary_array, rank + step - 1) <= value, rank + step
        ).otherwise(rank)

    return aggregate(steps, lit(0), advance_rank)
