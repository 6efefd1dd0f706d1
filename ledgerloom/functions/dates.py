"""Helpers for parsing date strings and deriving calendar attributes."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    expr,
    lit,
    trunc,
    try_to_date,
    when,
    year,
)

# The date format that feeds use unless another is specified.
DEFAULT_DATE_FORMAT = "yyyy-M-d"

# Strict validation regexes for the common date formats. Year 0 is not a valid year.
DATE_FORMAT_PATTERNS = {
    DEFAULT_DATE_FORMAT: r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z",
    "yyyy-M-d HH:mm:ss": r"\A\d{4}-\d{1,2}-\d{1,2} \d\d:\d\d:\d\d\z",
    "M/d/yyyy": r"\A\d{1,2}/\d{1,2}/\d{4}\z",
    "d/M/yyyy": r"\A\d{1,2}/\d{1,2}/\d{4}\z",
}

# One Spark datetime pattern for all date columns, or a per-column mapping. Unmapped columns use the default format.
DateFormats = str | Mapping[str, str] | None


def get_date_format(formats: DateFormats, column: str) -> str | None:
    """Return the date format configured for a column, if any."""
    return formats.get(column) if isinstance(formats, Mapping) else formats


def parse_date(text_col: str, date_format: str | None = None) -> Column:
    """Strictly parse `text_col` as a date in `date_format` (yyyy-M-d by default), returning null if invalid.

    A plain cast would also accept `2024-06`, padding and a time component, producing spurious dates.
    """
    if date_format in (None, DEFAULT_DATE_FORMAT):
        return expr(
            f"CASE WHEN {text_col} RLIKE r'{DATE_FORMAT_PATTERNS[DEFAULT_DATE_FORMAT]}' THEN try_cast({text_col} AS DATE) END"
        )
    parsed_date = try_to_date(text_col, date_format)
    return when(
        col(text_col).rlike(DATE_FORMAT_PATTERNS.get(date_format, ""))
        & year(parsed_date).between(1, 9999),
        parsed_date,
    )


def date_key(date_col: str) -> Column:
    """Convert a date column to the yyyymmdd integer key that fact tables use to reference the date dimension."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def date_to_key(day: date) -> int:
    """Convert a Python date to its yyyymmdd key."""
    return day.year * 10000 + day.month * 100 + day.day


def year_from_key(key_col: str) -> Column:
    """Extract the year from a yyyymmdd key."""
    return expr(f"int({key_col} DIV 10000)")


def month_from_key(key_col: str) -> Column:
    """Extract the month (1 to 12) from a yyyymmdd key."""
    return expr(f"int({key_col} DIV 100 % 100)")


def month_start(date_col: str) -> Column:
    """Truncate `date_col` to the first day of its month."""
    return trunc(date_col, "month")


def quarter_label(month: Column) -> Column:
    """Return the quarter label (`Q1` to `Q4`) for a month from 1 to 12."""
    return concat(lit("Q"), ceil(month / 3))


def monday_week_of_year(date_col: str) -> Column:
    """Return the week of the year, where week 1 begins on the first Monday and earlier days are week 0."""
    return expr(f"int((dayofyear({date_col}) + 6 - weekday({date_col})) DIV 7)")
