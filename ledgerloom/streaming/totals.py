"""Incrementally maintained aggregate tables. Rows count toward their event date, however late they arrive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    least,
    make_dt_interval,
    year,
    zeroifnull,
)

from ledgerloom.concurrency import run_in_parallel
from ledgerloom.functions.money import round_cents
from ledgerloom.functions.period import REPORTING_PERIOD, Period
from ledgerloom.incremental.subscriptions import CurrentSubscriptions
from ledgerloom.mart import star, views
from ledgerloom.mart.staging import stage_booked
from ledgerloom.operators.cleaning import is_valid_row, parse_dates, clean_table
from ledgerloom.operators.joins import union_all
from ledgerloom.sources.feeds import (
    EXPENSES,
    SUBSCRIPTION_UPDATES,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    Feed,
)
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.logs import StreamDeduplicator
from ledgerloom.subscriptions.recurring import PRICE_DECIMAL_TYPE, active_on

# Default as-of date for current MRR.
MRR_DAY = date(2025, 5, 1)

# A sale is late if it arrives more than this many days after its transaction date.
GRACE_DAYS = 2


class MonthlyRevenue(StreamJob):
    """Incrementally maintains the monthly revenue view."""

    name = "live_monthly_revenue"
    inputs = (TRANSACTIONS,)

    def __init__(self, warehouse: Warehouse, period: Period = REPORTING_PERIOD):
        super().__init__(warehouse)
        self._period = period
        schema = "anio int, mes int, pais string, total_transacciones bigint, ingresos_usd double"
        self._totals = VersionedTable(self.home, "totals", schema)

    def process(self, batch: int, sales: DataFrame) -> None:
        staged = stage_booked(
            _new_valid_rows(self.home, TRANSACTIONS, batch, sales, self._period),
            TRANSACTIONS,
        )
        batch_totals = views.monthly_revenue(
            star.FACT_TRANSACTIONS.from_staged(staged), self._period
        )
        self._totals.update(
            lambda totals: _sum_by_keys(
                [totals, batch_totals], ["anio", "mes", "pais"]
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self._totals.read()


class DailyCashFlow(StreamJob):
    """Incrementally maintains daily revenue, daily spend and the year-to-date balance."""

    name = "live_daily_cash_flow"
    inputs = (TRANSACTIONS, EXPENSES)

    def __init__(self, warehouse: Warehouse, period: Period = REPORTING_PERIOD):
        super().__init__(warehouse)
        self._period = period
        schema = (
            "date_day date, revenue_usd double, spend_usd double, balance_usd double"
        )
        self._days = VersionedTable(self.home, "totals", schema)

    def process(self, batch: int, sales: DataFrame, expenses: DataFrame) -> None:
        new_sales, new_expenses = run_in_parallel(
            self.spark,
            lambda: _new_valid_rows(
                self.home, TRANSACTIONS, batch, sales, self._period
            ),
            lambda: _new_valid_rows(self.home, EXPENSES, batch, expenses, self._period),
        )
        deltas = [
            new_sales.select(
                col("transaction_date").alias("date_day"),
                col("total_usd").alias("revenue_usd"),
            ),
            new_expenses.select(
                col("expense_date").alias("date_day"),
                col("amount_usd").alias("spend_usd"),
            ),
        ]
        ytd_window = Window.partitionBy(year("date_day")).orderBy("date_day")
        balance = F.sum(col("revenue_usd") - col("spend_usd")).over(ytd_window)
        self._days.update(
            lambda totals: _sum_by_keys([totals, *deltas], ["date_day"]).withColumn(
                "balance_usd", balance
            ),
            batch,
        )

    def result(self) -> DataFrame:
        """Return daily totals rounded to cents. Stored sums are unrounded so errors don't accumulate across batches."""
        amount_cols = ("revenue_usd", "spend_usd", "balance_usd")
        return self._days.read().withColumns(
            {name: round_cents(name) for name in amount_cols}
        )


class CurrentMrr(StreamJob):
    """Merges subscription changes into the exported snapshot and maintains MRR per plan on the `as_of` date.

    Each batch subtracts the old versions of changed rows from the totals and adds the new versions. Sums use
    decimals, so the subtraction causes no floating-point drift.
    """

    name = "live_mrr"
    inputs = (SUBSCRIPTION_UPDATES,)

    def __init__(self, warehouse: Warehouse, as_of: date = MRR_DAY):
        super().__init__(warehouse)
        self._as_of = as_of
        self.subscriptions = CurrentSubscriptions(self.home)
        self._totals = VersionedTable(
            self.home,
            "totals",
            f"plan string, subscriptions bigint, mrr_usd {PRICE_DECIMAL_TYPE}",
        )

    def process(self, batch: int, updates: DataFrame) -> None:
        def apply_updates(totals: DataFrame) -> DataFrame:
            opening = (
                totals
                if self._totals.version().number
                else self._counted(self.subscriptions.read(), "+")
            )
            before, after = self.subscriptions.preview(updates)
            return _sum_by_keys(
                [opening, self._counted(before, "-"), self._counted(after, "+")],
                ["plan"],
            )

        # Update the totals first: once the merge commits, the replaced rows are no longer available to subtract.
        self._totals.update(apply_updates, batch)
        self.subscriptions.merge(updates)

    def result(self) -> DataFrame:
        plans = self._totals.read().filter(col("subscriptions") > 0)
        return plans.withColumn("mrr_usd", F.round("mrr_usd", 2).cast("double"))

    def _counted(self, subscriptions: DataFrame, sign: str) -> DataFrame:
        return active_on(
            subscriptions.filter(is_valid_row(SUBSCRIPTIONS)), self._as_of
        ).selectExpr(
            "plan",
            f"{sign}1L AS subscriptions",
            f"CAST({sign}monthly_price_usd AS {PRICE_DECIMAL_TYPE}) AS mrr_usd",
        )


class FeedMonitor(StreamJob):
    """Counts the sales feed's rows, duplicates and quality issues per arrival hour. Issue counts include duplicates."""

    name = "sales_feed_health"
    inputs = (TRANSACTIONS,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._arrivals = StreamDeduplicator(self.home, TRANSACTIONS)
        schema = (
            "hour_start timestamp_ntz, row_count bigint, repeats bigint, missing_ids bigint, "
            "negative_amounts bigint, bad_dates bigint, late_rows bigint"
        )
        self._hours = VersionedTable(self.home, "totals", schema)

    def process(self, batch: int, sales: DataFrame) -> None:
        arrival_date = col("received_at").cast("date")
        # Unlike date_trunc, this does not depend on the session time zone.
        hour = (
            arrival_date.cast("timestamp_ntz")
            + make_dt_interval(hours=F.hour("received_at"))
        ).alias("hour_start")
        # Count every row as a duplicate, then subtract the new distinct rows.
        sales_by_hour = parse_dates(sales, TRANSACTIONS).groupBy(hour)
        counts = sales_by_hour.agg(
            count("*").alias("row_count"),
            count("*").alias("repeats"),
            count_if(isnull("transaction_id") | isnull("customer_id")).alias(
                "missing_ids"
            ),
            count_if(least(*TRANSACTIONS.amounts) < 0).alias("negative_amounts"),
            count_if(isnull("transaction_date")).alias("bad_dates"),
            count_if(datediff(arrival_date, "transaction_date") > GRACE_DAYS).alias(
                "late_rows"
            ),
        )
        duplicate_adjustment = (
            self._arrivals.append(batch, sales)
            .groupBy(hour)
            .agg((-count("*")).alias("repeats"))
        )
        self._hours.update(
            lambda totals: _sum_by_keys(
                [totals, counts, duplicate_adjustment], ["hour_start"]
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self._hours.read()


def _new_valid_rows(
    warehouse: Warehouse, feed: Feed, batch: int, rows: DataFrame, period: Period
) -> DataFrame:
    """Log and deduplicate a batch's valid rows, and return the cleaned new rows that fall within the period."""
    (date_col,) = feed.dates
    new_rows = StreamDeduplicator(warehouse, feed).append(
        batch, rows.filter(is_valid_row(feed) & period.may_hold_text(date_col))
    )
    return clean_table(new_rows, feed).filter(period.holds(date_col))


def _sum_by_keys(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the DataFrames and sum all non-key columns by `keys`, treating missing columns as 0."""
    combined = union_all(dfs)
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*sums)
