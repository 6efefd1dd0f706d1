"""Current subscription state, built by applying the change log to an exported snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerloom.operators.cleaning import has_key, clean_table
from ledgerloom.operators.joins import greatest_per_key, union_all
from ledgerloom.sources.feeds import SUBSCRIPTION_UPDATES, SUBSCRIPTIONS
from ledgerloom.sources.tables import nan_as_null
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.sources.warehouse import Warehouse

_SCHEMA = (
    "subscription_id bigint, customer_id bigint, plan string, start_date date, end_date date, status string, "
    "monthly_price_usd double, updated_at timestamp_ntz, update_id bigint, is_deleted boolean"
)


class CurrentSubscriptions:
    """Table holding each subscription's latest update, or all its distinct snapshot rows if it has no updates.

    Merges are idempotent and order-independent. Deletes are retained as tombstones, hidden from readers,
    so that a late-arriving older update cannot undo them.
    """

    def __init__(self, warehouse: Warehouse, name: str = "current_subscriptions"):
        self._table = VersionedTable(warehouse, name, _SCHEMA, SUBSCRIPTIONS.key)

    def start_from(self, snapshot: DataFrame) -> None:
        """Load the snapshot that precedes the change log, unless the table is already initialized."""
        if not self._table.version().number:
            initial_rows = clean_table(
                nan_as_null(snapshot, SUBSCRIPTIONS)
                .filter(has_key(SUBSCRIPTIONS))
                .distinct(),
                SUBSCRIPTIONS,
            )
            self._table.update(
                lambda empty_df: union_all(
                    [empty_df, initial_rows.withColumn("is_deleted", lit(False))]
                ),
                batch=0,
            )

    def merge(self, updates: DataFrame) -> None:
        """Apply a change log batch."""
        self._table.merge(_clean_updates(updates), _get_latest_records)

    def preview(self, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the before and after states of the subscriptions in a batch, without committing the merge."""
        existing_rows = self._table.lookup(updates)
        return _drop_deleted(existing_rows), _drop_deleted(
            _get_latest_records(union_all([existing_rows, _clean_updates(updates)]))
        )

    def read(self) -> DataFrame:
        """Return the non-deleted subscriptions. `updated_at` is null for those not updated since the snapshot."""
        return _drop_deleted(self._table.read())


def _clean_updates(updates: DataFrame) -> DataFrame:
    return clean_table(nan_as_null(updates, SUBSCRIPTION_UPDATES), SUBSCRIPTION_UPDATES)


def _drop_deleted(rows: DataFrame) -> DataFrame:
    return rows.filter(~col("is_deleted")).drop("update_id", "is_deleted")


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return greatest_per_key(rows, [SUBSCRIPTIONS.key], ["updated_at", "update_id"])
