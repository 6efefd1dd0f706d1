"""Sales fact table with one row per transaction, where corrections replace or void earlier rows."""

from pyspark.sql import DataFrame

from ledgerloom.functions.dates import date_key
from ledgerloom.operators.cleaning import has_key, has_valid_amounts, clean_table
from ledgerloom.operators.joins import greatest_per_key
from ledgerloom.sources.feeds import TRANSACTIONS
from ledgerloom.sources.tables import nan_as_null
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.sources.warehouse import Warehouse

_SCHEMA = (
    "transaction_id bigint, customer_id bigint, date_key int, country string, "
    "quantity double, unit_price_usd double, total_usd double, received_at timestamp_ntz"
)

# Keep the most recently received row. The other columns are only deterministic tie-breakers.
_PRECEDENCE = (
    "received_at",
    "total_usd",
    "quantity",
    "unit_price_usd",
    "customer_id",
    "date_key",
    "country",
)


class CurrentSales:
    """Current sales table with idempotent, order-independent merges.

    A row with invalid amounts voids its sale. It is retained as a tombstone, hidden from readers, so that
    replaying an older row cannot restore the sale.
    """

    def __init__(self, warehouse: Warehouse, name: str = "current_sales"):
        self._table = VersionedTable(warehouse, name, _SCHEMA, TRANSACTIONS.key)

    def merge(self, batch: DataFrame) -> None:
        """Insert, update or void the transactions in a batch of the sales feed."""
        keyed_rows = nan_as_null(batch, TRANSACTIONS).filter(has_key(TRANSACTIONS))
        fact_rows = clean_table(keyed_rows, TRANSACTIONS).select(
            "transaction_id",
            "customer_id",
            date_key("transaction_date").alias("date_key"),
            "country",
            "quantity",
            "unit_price_usd",
            "total_usd",
            "received_at",
        )
        self._table.merge(fact_rows, _get_latest_records)

    def read(self) -> DataFrame:
        return self._table.read().filter(has_valid_amounts(TRANSACTIONS))


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return greatest_per_key(rows, [TRANSACTIONS.key], _PRECEDENCE)
