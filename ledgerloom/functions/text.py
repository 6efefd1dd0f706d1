"""Helpers for normalizing labels and parsing CSV text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Placeholder strings that exports use for missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# A strict CSV field is either fully quoted, with inner quotes doubled, or contains no quotes. A lenient field may
# also contain quotes after its first character. The quantifiers are possessive so that fields of any length match
# without backtracking or recursion.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'{_QUOTED_PREFIX_PATTERN}"|[^",]*+'
_LENIENT_FIELD_PATTERN = rf'{_QUOTED_PREFIX_PATTERN}"|(?!")[^,\r\n]*+'


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, since CSV headers may contain dots or any other character."""
    return "`" + name.replace("`", "``") + "`"


def clean_label(label_col: str) -> Column:
    """Trim surrounding spaces from a label and convert it to uppercase. Accents and tabs are preserved."""
    return expr(f"upper(trim({label_col}))")


def null_if_marker(sql_expr: str) -> Column:
    """Return the value of `sql_expr`, or null if it is one of `NULL_MARKERS`."""
    return expr(f"CASE WHEN {sql_expr} NOT IN {NULL_MARKERS} THEN {sql_expr} END")


def parse_csv_fields(line: Column, loose: bool = False) -> Column:
    """Split a CSV record into unquoted fields, returning null if its quoting is malformed.

    Spark's CSV parser repairs malformed quoting heuristically, which would shift values between columns.
    """
    fields = regexp_extract_all(
        concat(line, lit(",")),
        lit(rf"\G({_LENIENT_FIELD_PATTERN if loose else _FIELD_PATTERN}),"),
        1,
    )
    is_plain = ~line.contains('"') & ~line.contains("\r")
    return when(is_plain, split(line, ",")).when(
        is_csv_record(line, loose), transform(fields, _unquote)
    )


def is_csv_record(line: Column, loose: bool = False) -> Column:
    """Check whether `line` consists entirely of complete CSV fields."""
    return concat(line, lit(",")).rlike(
        rf"\A(?:(?:{_LENIENT_FIELD_PATTERN if loose else _FIELD_PATTERN}),)*+\z"
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether `line` is a sequence of lenient CSV fields that ends in an unterminated quoted field."""
    return line.rlike(
        rf"\A(?:(?:{_LENIENT_FIELD_PATTERN}),)*+{_QUOTED_PREFIX_PATTERN}\z"
    )


def _unquote(field: Column) -> Column:
    content = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
