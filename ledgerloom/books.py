"""Validated, deduplicated feed data used as the input to every report."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from ledgerloom.concurrency import parallel_map
from ledgerloom.functions.dates import get_date_format, parse_date
from ledgerloom.functions.period import Days
from ledgerloom.operators.cleaning import clean_labels, is_valid_row, clean_table
from ledgerloom.operators.copies import deduplicate
from ledgerloom.operators.skew import distinct_by
from ledgerloom.sources import feeds
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.feeds import Feed, Table
from ledgerloom.sources.tables import read_table, add_missing_columns
from ledgerloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Books:
    """Reader for feed rows with a non-null ID and valid amounts, with dates parsed and labels cleaned.

    Exact duplicates (identical in every source column) are removed. Distinct rows that share an ID are all kept.

    `data_dir` contains either the source feeds, each a `<table>.parquet` or a CSV export, or the raw tables
    produced by the extract job. All yield the same rows. Deduplication shuffles the entire feed, which is
    the only large shuffle in most reports. The raw tables are already deduplicated.
    `ids_first` replaces that shuffle with two extra scans, shuffling only IDs and the rows with duplicate IDs.
    """

    spark: SparkSession
    data_dir: str
    ids_first: bool = False

    @cached_property
    def delivery(self) -> Delivery:
        """How the feeds are written, which the folder may say in a `delivery.json`."""
        return Delivery.described_in(self.spark, self.data_dir)

    def warehouse(self, root: str | None = None) -> Warehouse:
        """Return a warehouse for tables merged or streamed from these feeds, using the same ID type."""
        return Warehouse(self.spark, root, self.delivery.text_ids)

    def delivered(self, table: Table, predicate: Column | None = None) -> DataFrame:
        """Read a table without cleaning it, optionally filtered by `predicate`.

        Dates with a declared format are normalized to yyyy-M-d. Mismatches get a `?` prefix so they stay unparseable.
        """
        date_formats = {
            name: fmt
            for name in table.dates
            if (fmt := get_date_format(self.delivery.date_format, name))
        }
        if not date_formats:
            return self._as_written(table, predicate)
        normalized_dates = {
            name: coalesce(parse_date(name, fmt).cast("string"), concat(lit("?"), name))
            for name, fmt in date_formats.items()
        }
        df = self._as_written(table).withColumns(normalized_dates)
        return df if predicate is None else df.filter(predicate)

    def _as_written(self, table: Table, predicate: Column | None = None) -> DataFrame:
        if isinstance(table, Feed) and self.delivery.has(self.spark, table):
            df = add_missing_columns(self.delivery.read(self.spark, table), table)
            return df if predicate is None else df.filter(predicate)
        return read_table(
            self.spark, self.data_dir, table, predicate, self.delivery.text_ids
        )

    def booked(
        self,
        feed: Feed,
        period: Days | None = None,
        keep_copies: bool = False,
        by: str | None = None,
    ) -> DataFrame:
        """Return the feed's valid, cleaned rows, optionally filtered to `period`.

        `keep_copies` skips the deduplication shuffle when duplicates cannot affect the result, e.g. for a minimum.
        `by` names a downstream grouping or join key, so that step can reuse the deduplication shuffle. Rows
        where that key is null are dropped.
        """
        predicate = is_valid_row(feed)
        if by:
            predicate &= col(by).isNotNull()
        warehouse = Warehouse(self.spark, self.data_dir)
        if warehouse.has(feed.name):
            raw_df = add_missing_columns(warehouse.read(feed.name, period), feed)
            df = clean_labels(raw_df.filter(predicate).selectExpr(*feed.columns), feed)
        else:
            if period and not self.delivery.date_format:
                predicate &= period.may_hold_text(feed.dates[0])
            df = self._as_written(feed, predicate)
            if not keep_copies:
                df = distinct_by(df, by) if by else self._distinct(df, feed)
            df = clean_table(
                df.selectExpr(*feed.columns), feed, self.delivery.date_format
            )
        return df.filter(period.holds(feed.dates[0])) if period else df

    def _distinct(self, df: DataFrame, feed: Feed) -> DataFrame:
        return deduplicate(df, feed.key) if self.ids_first else df.distinct()

    def sales(self, period: Days | None = None, keep_copies: bool = False) -> DataFrame:
        return self.booked(feeds.TRANSACTIONS, period, keep_copies)

    def payments(self, period: Days | None = None) -> DataFrame:
        return self.booked(feeds.PAYMENTS, period)

    def sales_and_their_payments(self, as_of: date | None = None) -> list[DataFrame]:
        """Return sales and payments with a `transaction_id`, ready to group by it, optionally through `as_of`."""
        source_feeds = (feeds.TRANSACTIONS, feeds.PAYMENTS)
        date_range = as_of and Days(date.min, as_of)
        return parallel_map(
            self.spark,
            source_feeds,
            lambda feed: self.booked(feed, date_range, by="transaction_id"),
        )

    def expenses(
        self, period: Days | None = None, keep_copies: bool = False
    ) -> DataFrame:
        return self.booked(feeds.EXPENSES, period, keep_copies)

    def subscriptions(self, keep_copies: bool = False) -> DataFrame:
        return self.booked(feeds.SUBSCRIPTIONS, keep_copies=keep_copies)

    def customers(self) -> DataFrame:
        """One row per customer id. Where its rows conflict, each column takes its least non-null value."""
        df = self.booked(feeds.CUSTOMERS, keep_copies=True).filter(
            col("customer_id").isNotNull()
        )
        attribute_cols = (*feeds.CUSTOMERS.labels, *feeds.CUSTOMERS.dates)
        return df.groupBy("customer_id").agg(
            *[F.min(name).alias(name) for name in attribute_cols]
        )

    def employees(self) -> DataFrame:
        """Return employee rows, deduplicated after cleaning."""
        return self.booked(feeds.EMPLOYEES, keep_copies=True).distinct()
