"""Validation and cleaning rules for raw feed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from ledgerloom.functions.dates import DateFormats, get_date_format, parse_date
from ledgerloom.functions.text import clean_label, quoted
from ledgerloom.sources.feeds import Feed, Table


def has_key(feed: Feed) -> Column:
    """Check that a row's key is non-null, if its feed requires one."""
    return all_of(_key_rules(feed))


def has_valid_amounts(feed: Feed) -> Column:
    """Return true if no amount is missing or negative and the first is positive where required; else false or null."""
    return all_of(_amount_rules(feed))


def is_valid_row(feed: Feed) -> Column:
    """Build a filter for rows that have the required key and valid amounts."""
    return all_of(_key_rules(feed) + _amount_rules(feed))


def rejection_reason(feed: Feed) -> Column:
    """Return why a row fails validation (`no_id` or `bad_amount`), or null if it is valid."""
    amounts_valid = has_valid_amounts(feed).eqNullSafe(True)
    return when(~has_key(feed), "no_id").when(~amounts_valid, "bad_amount")


def all_of(conditions: list[str]) -> Column:
    """Combine SQL conditions with AND. An empty list evaluates to true."""
    return expr(" AND ".join(conditions) or "TRUE")


def parse_dates(
    df: DataFrame, table: Table, date_format: DateFormats = None
) -> DataFrame:
    """Parse the table's date columns, setting unparseable values to null. Missing columns are skipped."""
    dates = {
        name: parse_date(name, get_date_format(date_format, name))
        for name in table.dates
        if name in df.columns
    }
    return df.withColumns(dates) if dates else df


def clean_labels(df: DataFrame, table: Table) -> DataFrame:
    """Trim and upper-case the table's labels."""
    return df.withColumns({name: clean_label(name) for name in table.labels})


def clean_table(
    df: DataFrame, table: Table, date_format: DateFormats = None
) -> DataFrame:
    """Parse dates and clean labels for reporting, without dropping any rows."""
    return clean_labels(
        with_pushdown_barrier(parse_dates(df, table, date_format), *table.dates), table
    )


def with_pushdown_barrier(df: DataFrame, *col_names: str) -> DataFrame:
    """Block predicate pushdown on the given columns so that each is evaluated once per row. The data is unchanged.

    Spark inlines a column's expression into every filter that references it, which is expensive for a regular
    expression. It cannot do so for generator output, so the columns go through a single-element generator.
    """
    if not col_names:
        return df
    other_cols = [quoted(name) for name in df.columns if name not in col_names]
    return df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(col_names)})))"
    ).selectExpr(*map(quoted, df.columns))


def _key_rules(feed: Feed) -> list[str]:
    return [f"{feed.key} IS NOT NULL"] if feed.needs_key else []


def _amount_rules(feed: Feed) -> list[str]:
    must_be_positive = () if feed.may_be_free else feed.amounts[:1]
    return [
        f"{name} {'>' if name in must_be_positive else '>='} 0 AND NOT isnan({name})"
        for name in feed.amounts
    ]
