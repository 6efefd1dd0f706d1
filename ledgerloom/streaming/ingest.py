"""Streaming ingestion of the expense feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ledgerloom.concurrency import run_in_parallel
from ledgerloom.functions.dates import date_key
from ledgerloom.operators.cleaning import rejection_reason, clean_table
from ledgerloom.operators.joins import union_all
from ledgerloom.sources.feeds import EXPENSES
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.logs import StreamDeduplicator, TimeIndexedLog

LOADED = "loaded"

_SCHEMA = (
    "expense_id bigint, date_key int, provider string, category string, amount_usd double, country string, "
    "received_at timestamp_ntz, outcome string"
)


class ExpenseIngest(StreamJob):
    """Deduplicates expenses and appends them to `fact_expenses`, or to `quarantine` if the id or amount is invalid."""

    name = "expense_ingest"
    inputs = (EXPENSES,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._arrivals = StreamDeduplicator(self.home, EXPENSES)
        self.fact = TimeIndexedLog(self.home, "fact_expenses", _SCHEMA)
        self.quarantine = TimeIndexedLog(self.home, "quarantine", _SCHEMA)

    def process(self, batch_id: int, expenses: DataFrame) -> None:
        classified_df = clean_table(
            self._arrivals.append(batch_id, expenses), EXPENSES
        ).select(
            "expense_id",
            date_key("expense_date").alias("date_key"),
            "provider",
            "category",
            "amount_usd",
            "country",
            "received_at",
            coalesce(rejection_reason(EXPENSES), lit(LOADED)).alias("outcome"),
        )
        run_in_parallel(
            self.spark,
            lambda: self.fact.append(
                batch_id, classified_df.filter(col("outcome") == LOADED)
            ),
            lambda: self.quarantine.append(
                batch_id, classified_df.filter(col("outcome") != LOADED)
            ),
        )

    def result(self) -> DataFrame:
        return union_all([self.fact.read(), self.quarantine.read()])
