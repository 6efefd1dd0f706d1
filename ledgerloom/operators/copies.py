"""Exact deduplication that avoids shuffling rows known to be unique.

Duplicate rows share an id, so ids are counted first. Duplicate ids are flagged in a bounded-size bitmap that is
broadcast to every task, and only flagged rows are compared on all columns. A hash collision only causes an extra
comparison: the result is exact for any input, and in the worst case every row is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    when,
    zeroifnull,
)

from ledgerloom.functions.text import quoted
from ledgerloom.sources.scratch import materialize

DUPLICATE_COUNT = "_copies"

# Maximum bitmap size in 64-bit words. A million duplicate ids give a false positive rate of 1.5%.
BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class DuplicateIndex:
    """Materialized result of `find_duplicates`: the `bitmap`, and the distinct flagged rows with counts (`compared`).

    `ids` is the number of distinct non-null ids across all rows, and `least_id` is the minimum id as a string.
    """

    bitmap: DataFrame
    compared: DataFrame
    ids: int
    least_id: str | None


def find_duplicates(rows: DataFrame, key: str) -> DuplicateIndex:
    """Build a reusable duplicate index in two passes, for jobs that read the distinct rows several times."""
    # Unlike a count, an observed minimum stays correct if Spark retries a task.
    min_id_observation = Observation()
    counts = _id_counts(rows, key).observe(
        min_id_observation, F.min(quoted(key)).cast("string").alias("id")
    )
    bitmap_with_counts = _build_bitmap(counts, key, count(quoted(key)).alias("_ids"))
    (num_ids,) = bitmap_with_counts.select(zeroifnull(F.sum("_ids"))).first()
    bitmap = bitmap_with_counts.drop("_ids")
    _, candidates_df = _split_by_bitmap(rows, key, bitmap)
    candidate_counts = materialize(
        _counted(candidates_df), "repeated-rows", compact=True
    )
    return DuplicateIndex(
        bitmap,
        candidate_counts,
        num_ids,
        min_id_observation.get["id"] if num_ids else None,
    )


def deduplicate(
    rows: DataFrame, key: str, index: DuplicateIndex | None = None
) -> DataFrame:
    """Drop exact duplicate rows, given a `key` that is expected to be unique. See `count_duplicates`."""
    return count_duplicates(rows, key, index).drop(DUPLICATE_COUNT)


def count_duplicates(
    rows: DataFrame, key: str, index: DuplicateIndex | None = None
) -> DataFrame:
    """Return each distinct row with its number of occurrences in `DUPLICATE_COUNT`, treating nulls as equal.

    `key` may be duplicated, null or missing from the schema. `rows` is scanned three times, so it should come directly
    from files. Given an `index` built from the same rows and key, it is scanned once with no shuffle.
    """
    if key not in rows.columns:
        return _counted(rows)
    bitmap = (
        index.bitmap
        if index
        else _build_bitmap(_id_counts(rows, key).filter(col(DUPLICATE_COUNT) > 1), key)
    )
    unique_df, candidates_df = _split_by_bitmap(rows, key, bitmap)
    # Adding zero normalises -0.0 to 0.0, matching groupBy.
    normalised_floats = {
        name: col(quoted(name)) + 0
        for name, dtype in rows.dtypes
        if dtype in ("float", "double")
    }
    return unique_df.withColumns({**normalised_floats, DUPLICATE_COUNT: lit(1)}).union(
        index.compared if index else _counted(candidates_df)
    )


def _id_counts(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(quoted(key)).agg(count("*").alias(DUPLICATE_COUNT))


def _word_and_bit(key: str) -> tuple[Column, Column]:
    hash_expr = f"xxhash64({quoted(key)})"
    return expr(f"pmod(shiftright({hash_expr}, 6), {BITMAP_WORDS})"), expr(
        f"shiftleft(1L, int({hash_expr} & 63))"
    )


def _build_bitmap(id_counts: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Build the bitmap of duplicate ids, with optional `aggregates` per word. Unique ids share a null word index."""
    word_index, bit_mask = _word_and_bit(key)
    grouped = id_counts.groupBy(
        when(col(DUPLICATE_COUNT) > 1, word_index).alias("_word")
    )
    # Both sides of the split use the bitmap. Building it in its own job raises an unreadable id's error once, unwrapped.
    return materialize(
        grouped.agg(bit_or(bit_mask).alias("_bits"), *aggregates), "repeated-ids"
    )


def _split_by_bitmap(rows: DataFrame, key: str, bitmap: DataFrame) -> list[DataFrame]:
    """Split `rows` into those whose id is known to be unique and the duplicate candidates."""
    word_index, bit_mask = _word_and_bit(key)
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_candidate = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return [
        joined.filter(condition).drop("_word", "_bits")
        for condition in (~is_candidate, is_candidate)
    ]


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*map(quoted, rows.columns)).agg(
        count("*").alias(DUPLICATE_COUNT)
    )
