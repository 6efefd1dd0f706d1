"""Stream-stream join of payments to sales."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, floor, isnotnull, lit, unix_date

from ledgerloom.concurrency import run_in_parallel
from ledgerloom.operators.cleaning import is_valid_row
from ledgerloom.operators.joins import join_skewed, union_all
from ledgerloom.sources.feeds import PAYMENTS, TRANSACTIONS
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.logs import (
    StreamDeduplicator,
    TimeIndexedLog,
    timestamp_literal,
)

# The match window: how long before and after its sale a payment may be received.
MAX_PAYMENT_LEAD = timedelta(days=7)
MAX_PAYMENT_DELAY = timedelta(days=60)

_SALE_SCHEMA = "transaction_id bigint, sale_received_at timestamp_ntz, total_usd double"
_PAYMENT_SCHEMA = (
    "payment_id bigint, payment_received_at timestamp_ntz, amount_usd double"
)


class PaymentMatching(StreamJob):
    """Appends each sale-payment pair to `matches` as soon as both sides have arrived.

    Unmatched sales are added to `unpaid` and removed by the batch that delivers their payment, however late
    that batch is. Either stream may run ahead. Only a batch's new rows are joined, and only to rows of the
    other stream received on days within the match window.
    """

    name = "payment_matching"
    inputs = (TRANSACTIONS, PAYMENTS)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._sales = StreamDeduplicator(self.home, TRANSACTIONS)
        self._payments = StreamDeduplicator(self.home, PAYMENTS)
        self.matches = TimeIndexedLog(
            self.home,
            "matches",
            f"{_SALE_SCHEMA}, {_PAYMENT_SCHEMA}",
            "payment_received_at",
        )
        self.unpaid = VersionedTable(
            self.home, "unpaid", _SALE_SCHEMA, "sale_received_at"
        )

    def process(self, batch: int, sales: DataFrame, payments: DataFrame) -> None:
        payments = payments.filter(is_valid_row(PAYMENTS) & isnotnull("transaction_id"))
        new_sales, new_payments = run_in_parallel(
            self.spark,
            lambda: _select_sale_columns(
                self._sales.append(batch, sales.filter(is_valid_row(TRANSACTIONS)))
            ),
            lambda: self._payments.append(batch, payments),
        )
        join_keys = ["transaction_id", "sale_received_at"]
        paid_sales = self.matches.append(
            batch, self._new_matches(batch, new_sales, new_payments)
        ).select(join_keys)
        self.unpaid.update(
            lambda unpaid: join_skewed(
                union_all([unpaid, new_sales]), paid_sales.distinct(), join_keys, "anti"
            ),
            batch,
            keys=union_all([new_sales, paid_sales]),
        )

    def result(self) -> DataFrame:
        """Return all matches and all unpaid sales, whether overdue or not."""
        return union_all([self.matches.read(), self.unpaid.read()])

    def overdue(self) -> DataFrame:
        """Return unpaid sales whose match window ended before the latest timestamp in the payment stream."""
        latest_payment_ts = max(
            (max_ts for _, max_ts in self._payments.spans().values()), default=None
        )
        return self.unpaid.read().filter(
            col("sale_received_at")
            < timestamp_literal(latest_payment_ts) - lit(MAX_PAYMENT_DELAY)
        )

    def _new_matches(
        self, batch: int, new_sales: DataFrame, new_payments: DataFrame
    ) -> DataFrame:
        """Join new sales to payments from any batch, and sales from earlier batches to new payments."""
        payments = self._payments.read_near(
            self._sales.spans(batch), MAX_PAYMENT_LEAD, MAX_PAYMENT_DELAY
        )
        sales = self._sales.read_near(
            self._payments.spans(batch),
            MAX_PAYMENT_DELAY,
            MAX_PAYMENT_LEAD,
            before=batch,
        )
        return union_all(
            [
                _join_sales_to_payments(new_sales, payments),
                _join_sales_to_payments(_select_sale_columns(sales), new_payments),
            ]
        )


def _select_sale_columns(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "transaction_id", "received_at AS sale_received_at", "total_usd"
    )


def _join_sales_to_payments(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Join sales to the payments received within their match window.

    An inner join lets a skewed transaction ID be split on either side. The join key includes a time bucket as
    wide as the match window, so rows with the same ID that are far apart in time are never compared.
    """

    def to_time_bucket(timestamp: Column) -> Column:
        return floor(
            unix_date(timestamp.cast("date"))
            / (MAX_PAYMENT_LEAD + MAX_PAYMENT_DELAY).days
        )

    sale_ts = col("sale_received_at")
    payment_ts = col("payment_received_at")
    window_start = sale_ts - lit(MAX_PAYMENT_LEAD)
    window_end = sale_ts + lit(MAX_PAYMENT_DELAY)
    payment_rows = payments.selectExpr(
        "transaction_id",
        "payment_id",
        "received_at AS payment_received_at",
        "amount_usd",
    )
    return (
        sales.withColumn(
            "stretch",
            explode(array(to_time_bucket(window_start), to_time_bucket(window_end))),
        )
        .join(
            payment_rows.withColumn("stretch", to_time_bucket(payment_ts)),
            ["transaction_id", "stretch"],
        )
        .filter(payment_ts.between(window_start, window_end))
        .drop("stretch")
    )
