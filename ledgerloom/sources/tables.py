"""Helpers for reading Parquet input tables and building small DataFrames from local values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.feeds import Table, with_text_ids

# Writer options for large tables. The Parquet v2 writer delta-encodes ids and timestamps.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    predicate: Column | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Read the raw rows of `<data_dir>/<table>.parquet`, converting NaN to null.

    `predicate` is applied before any transformation, so it can be pushed down to the scan.
    """
    schema = with_text_ids(table.schema) if text_ids else table.schema
    df = spark.read.schema(schema).parquet(f"{data_dir}/{table.name}.parquet")
    return nan_as_null(df if predicate is None else df.where(predicate), table)


def add_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add any declared columns missing from `df` as typed nulls, since exports may omit columns."""
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in table.columns.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols) if missing_cols else df


def nan_as_null(df: DataFrame, table: Table) -> DataFrame:
    """Replace NaN with null. Exports use NaN for missing amounts, but Spark orders it above every number."""
    double_cols = [
        name
        for name, dtype in table.columns.items()
        if dtype == "double" and name in df.columns
    ]
    return (
        df.withColumns({name: expr(f"nanvl({name}, NULL)") for name in double_cols})
        if double_cols
        else df
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
