"""Date ranges and reporting periods."""

import calendar
import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, greatest, lit, sequence

from ledgerloom.functions.dates import date_to_key


@dataclass(frozen=True)
class Days:
    """An inclusive date range from `first_day` to `last_day`."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if not self.first_day <= self.last_day < date(9999, 1, 1):
            raise ValueError(
                f"Not a span within four-digit years: {self.first_day} to {self.last_day}"
            )

    @staticmethod
    def of_months(year: int, first_month: int, last_month: int) -> "Days":
        """Create a range covering `first_month` through `last_month` of a year."""
        return Days(
            date(year, first_month, 1),
            date(year, last_month, calendar.monthrange(year, last_month)[1]),
        )

    @property
    def months(self) -> list[date]:
        """The month start dates within the range, in ascending order."""
        years = range(self.first_day.year, self.last_day.year + 1)
        month_starts = (
            date(year, month, 1) for year in years for month in range(1, 13)
        )
        return [day for day in month_starts if self.first_day <= day <= self.last_day]

    def days(self) -> Column:
        """Return an array of every date in the range."""
        return sequence(lit(self.first_day), lit(self.last_day))

    def holds(self, date_col: str) -> Column:
        """Check whether `date_col` falls within the range."""
        return expr(
            f"{date_col} >= DATE '{self.first_day}' AND {date_col} <= DATE '{self.last_day}'"
        )

    def holds_key(self, key_col: str) -> Column:
        """Check whether the yyyymmdd key in `key_col` falls within the range."""
        return expr(
            f"{key_col} >= {date_to_key(self.first_day)} AND {key_col} <= {date_to_key(self.last_day)}"
        )

    def may_hold_text(self, text_col: str) -> Column:
        """Build a prefilter on unparsed date strings that can be pushed down to Parquet.

        Every date in the range passes, but false positives are possible.
        """
        start, end = self.first_day, self.last_day
        months = range(start.month, end.month + 1)
        if start.year < end.year or len(months) == 12:
            return expr(
                f"{text_col} >= '{start.year:04d}' AND {text_col} < '{end.year + 1:04d}'"
            )
        prefixes = sorted(
            {
                f"{start.year:04d}-{month:0{digits}d}-"
                for month in months
                for digits in (1, 2)
            }
        )
        return expr(
            " OR ".join(f"startswith({text_col}, '{prefix}')" for prefix in prefixes)
        )


@dataclass(frozen=True)
class Period(Days):
    """A range of one or more full calendar years. Its months are indexed from 0."""

    def __post_init__(self) -> None:
        super().__post_init__()
        if f"{self.first_day:%m%d}-{self.last_day:%m%d}" != "0101-1231":
            raise ValueError(f"Not whole years: {self.first_day} to {self.last_day}")

    @classmethod
    def of(cls, first_year: int, last_year: int | None = None) -> "Period":
        """Create a period covering `first_year`, or all years from it through `last_year`."""
        return cls(date(first_year, 1, 1), date(last_year or first_year, 12, 31))

    def months_before(self, count: int) -> list[date]:
        """Return the start dates of the `count` months preceding the period, in ascending order."""
        return Period.of(
            self.first_day.year - math.ceil(count / 12), self.first_day.year - 1
        ).months[-count:]

    def month_of(self, date_col: str) -> Column:
        """Return the month index of `date_col`, which is negative for dates before the period."""
        return expr(
            f"(year({date_col}) - {self.first_day.year}) * 12 + month({date_col}) - 1"
        )

    def month_start(self, index_col: str) -> Column:
        """Convert the month index in `index_col` to the first day of that month."""
        return add_months(lit(self.first_day), index_col)

    def month_numbers_from(self, start_index: Column) -> Column:
        """Return an array of the period's month indexes from `start_index`, which must not be after the period."""
        return sequence(
            greatest(start_index, lit(0)), lit(len(self.months) - 1), lit(1)
        )


REPORTING_YEAR = 2024
REPORTING_PERIOD = Period.of(REPORTING_YEAR)
