"""Parsing of branch office expense CSV files, which have inconsistent headers and may contain malformed lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, array_size, col, min_by, when

from ledgerloom.concurrency import run_in_parallel
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.text import parse_csv_fields, null_if_marker
from ledgerloom.operators.cleaning import with_pushdown_barrier
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Warehouse

OK = "ok"

_HEADER_NAMES = ("expense_id", "date", "provider", "category", "amount_usd", "country")
_ID_PATTERN = r"\A\d{1,18}\z"
_AMOUNT_PATTERN = r"\A-?\d+(\.\d+)?\z"

EXPENSE_COLUMNS = (
    "expense_id",
    "expense_date",
    "provider",
    "category",
    "amount_usd",
    "country",
)


def load_expense_lines(lines_df: DataFrame, warehouse: Warehouse) -> list[DataFrame]:
    """Overwrite `branch_expenses` with the valid lines and `quarantine_expense_lines` with the invalid ones."""
    is_valid = col("outcome") == OK
    parsed_df = parse_expense_lines(lines_df).withColumn(
        "line_text", when(~is_valid, col("line_text"))
    )
    parsed_df = materialize(parsed_df, "parsed-lines")
    valid_df = parsed_df.filter(is_valid).select(
        "line_id", "file_name", *EXPENSE_COLUMNS
    )
    invalid_df = parsed_df.filter(~is_valid).select(*lines_df.columns, "outcome")
    return run_in_parallel(
        warehouse.spark,
        lambda: warehouse.write("branch_expenses", valid_df),
        lambda: warehouse.write("quarantine_expense_lines", invalid_df),
    )


def parse_expense_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line, adding an `outcome` and, if that is `ok`, its typed values.

    A line is `malformed` if its quoting is invalid, its file has no parseable header, or it has more
    fields than the header. It is a `bad_number` if its id or amount is not a plain number. Missing
    fields, missing columns and unparseable dates become null.
    """
    data_df = lines_df.filter((col("line_no") != 1) & (col("line_text") != ""))
    split_df = data_df.join(_parse_headers(lines_df), "file_name", "left").withColumn(
        "fields", parse_csv_fields(col("line_text"))
    )
    fields_df = with_pushdown_barrier(split_df, "fields").select(
        *lines_df.columns,
        (array_size("fields") <= col("width")).alias("fits"),
        *[
            null_if_marker(f"get(fields, {name}_at)").alias(name)
            for name in _HEADER_NAMES
        ],
    )

    is_malformed = ~col("fits").eqNullSafe(True)
    has_bad_number = ~col("expense_id").rlike(_ID_PATTERN) | ~col("amount_usd").rlike(
        _AMOUNT_PATTERN
    )
    classified_df = with_pushdown_barrier(fields_df, *_HEADER_NAMES).withColumn(
        "outcome",
        when(is_malformed, "malformed")
        .when(has_bad_number, "bad_number")
        .otherwise(OK),
    )
    casts = {
        "expense_id": col("expense_id").try_cast("bigint"),
        "expense_date": parse_date("date"),
        "amount_usd": col("amount_usd").try_cast("double"),
    }
    output_cols = [
        when(col("outcome") == OK, casts.get(name, col(name))).alias(name)
        for name in EXPENSE_COLUMNS
    ]
    return classified_df.select(*lines_df.columns, "outcome", *output_cols)


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header field count (`width`) and the index of each expected column."""
    headers_df = (
        lines_df.filter((col("line_no") == 1) & (col("line_text") != ""))
        .groupBy("file_name")
        .agg(min_by("line_text", "line_id").alias("header"))
        .select("file_name", parse_csv_fields(col("header")).alias("names"))
    )
    index_cols = [
        _column_index("names", name).alias(f"{name}_at") for name in _HEADER_NAMES
    ]
    return materialize(
        headers_df.select("file_name", array_size("names").alias("width"), *index_cols),
        "layouts",
    )


def _column_index(header_col: str, name: str) -> Column:
    """Return the zero-based index of the first `name` in the header, or -1 if absent, so lookups return null."""
    return (array_position(header_col, name) - 1).cast("int")
