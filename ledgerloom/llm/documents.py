"""Shared helpers for corpus operators: processing text in size-bounded batches and joining findings to documents."""

from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerloom.sources.scratch import materialize

# Composite key that identifies a document. `doc_id` alone may be null or shared by different texts.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Target bytes of text that a task converts to Python objects at once. Longer texts are never split.
BATCH_BYTES = 1 << 20

# Maximum number of entries in a broadcast table, assuming a few numeric values per entry.
BROADCAST_ENTRIES = 500_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty and replacing invalid sequences."""
    return make_valid_utf8(coalesce(text, lit(""))).cast("binary")


def key_columns() -> list[Column]:
    """Return the expressions that compute `DOCUMENT_KEY` from a document row."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"{prefix}_{uuid4().hex}"


def iter_batch_slices(sizes: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices whose total size, excluding the last row, is below `limit`."""
    sizes = sizes.fill_null(0).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
    return map(slice, starts, [*starts[1:], len(sizes)])


def map_text_batches(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int,
) -> Column:
    """Apply `func` to Arrow batches of about `batch_bytes` of UTF-8 text, producing one value per row.

    Null text is treated as empty.
    """

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(pc.binary_length(texts), batch_bytes):
                yield func(texts[batch_slice].cast(pa.binary()))
                # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
                pa.default_memory_pool().release_unused()

    return process_batches(encode_utf8(text))


def map_texts(
    text: Column, func: Callable[[list[bytes]], Sequence], result_type: str
) -> Column:
    """Like `map_text_batches`, but `func` takes and returns Python values instead of Arrow arrays."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    return map_text_batches(
        text,
        lambda texts: pa.array(func(texts.to_pylist()), arrow_type),
        result_type,
        BATCH_BYTES,
    )


def broadcast_if_small(
    df: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame with at most `BROADCAST_ENTRIES` entries.

    The entry count is the sum of `entries_per_row` if given, otherwise the row count. Larger tables use a shuffle
    join, where adaptive query execution handles skewed keys.
    """
    num_entries = (
        df.count()
        if entries_per_row is None
        else df.select(zeroifnull(F.sum(entries_per_row))).first()[0]
    )
    return broadcast(df) if num_entries <= BROADCAST_ENTRIES else df


def join_on_key(docs: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Join `docs` to `keyed_df` on `DOCUMENT_KEY`. Non-key columns of `keyed_df` overwrite those of the same name."""
    struct_col = temp_column_name("keyed")
    hash_col = temp_column_name("text_hash")
    # Hash before the join so the text is only shuffled if it is needed downstream.
    hashed = docs.withColumn(hash_col, xxhash64("text"))
    condition = col("doc_id").eqNullSafe(col(struct_col).doc_id) & (
        col(hash_col) == col(struct_col).text_hash
    )
    joined = hashed.join(keyed_df.select(struct("*").alias(struct_col)), condition, how)
    value_columns = {
        name: col(struct_col)[name]
        for name in keyed_df.columns
        if name not in DOCUMENT_KEY
    }
    return joined.withColumns(value_columns).drop(struct_col, hash_col)


def with_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Add an array column `name` with the distinct `findings` for each `DOCUMENT_KEY`, sorted ascending."""
    finding = struct(
        *[column for column in findings.columns if column not in DOCUMENT_KEY]
    )
    grouped = (
        findings.distinct()
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(finding)).alias(name))
    )
    materialized = broadcast_if_small(materialize(grouped, name), size(name))
    return join_on_key(docs, materialized, "left").withColumn(
        name, coalesce(name, array())
    )
