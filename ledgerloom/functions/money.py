"""Helpers for rounding and aggregating dollar amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, log2, rint, when


def round_cents(amount: Column | str) -> Column:
    """Round an amount to cents, with ties rounded away from zero.

    Spark's `round` converts through a decimal string, which is slow, so it is only used for amounts near a tie.
    """
    cents = _to_column(amount) * 100
    rounded_cents = rint(cents)
    # Adding zero normalizes -0.0 to 0.0.
    return when(
        F.abs(cents - rounded_cents) < 0.4, rounded_cents / 100 + 0.0
    ).otherwise(F.round(amount, 2))


def round_half_even(value: Column | str, scale: int) -> Column:
    """Round a mean, forecast or percentage to `scale` decimal places, with ties rounded to even.

    Exact ties are common: a twelve-month mean produces one about one time in twelve. Rounding to six places
    first prevents floating-point error from Spark's summation order from deciding the rounding direction.
    """
    return bround(F.round(value, 6), scale)


def to_decimal_amount(amount: Column | str) -> Column:
    """Cast an amount to a decimal with two places, for sums that must not depend on row order."""
    return _to_column(amount).cast("decimal(30, 2)")


def to_integer_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, with ties rounded away from zero."""
    return rint(round_cents(amount) * 100).cast("bigint")


def size_band(amount: Column | str) -> Column:
    """Bucket a non-negative amount on a log2 scale, with one band per doubling."""
    return rint(log2(_to_column(amount) + 1))


def total(amount: Column | str) -> Column:
    """Sum an amount, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0.0))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum an amount over the rows that match `condition`, returning 0 if none match."""
    return total(when(condition, _to_column(amount)))


def _to_column(amount: Column | str) -> Column:
    return col(amount) if isinstance(amount, str) else amount
