"""SCD Type 2 customer dimension, with one version per period of unchanged country and segment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from ledgerloom.operators.cleaning import clean_table
from ledgerloom.operators.joins import greatest_per_key, union_all
from ledgerloom.operators.ordered import prepare_ordered_scan
from ledgerloom.sources.feeds import CUSTOMER_UPDATES
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.sources.warehouse import Warehouse

_SCHEMA = (
    "customer_id bigint, version int, country string, segment string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, update_id bigint"
)


class CustomerHistory:
    """Customer history table with idempotent, order-independent merges.

    A late-arriving update renumbers subsequent versions. No-op updates are also stored, with a null version and
    hidden from readers, because one can become a real change if a late update is inserted before it.
    """

    def __init__(self, warehouse: Warehouse, name: str = "customer_history"):
        self._table = VersionedTable(warehouse, name, _SCHEMA, "customer_id")

    def start_from(self, customers: DataFrame) -> None:
        """Load `customers` (one row per ID) as version 1, unless the table is already initialized."""
        if not self._table.version().number:
            initial_versions = customers.select(
                "customer_id", lit(1).alias("version"), *CUSTOMER_UPDATES.labels
            )
            self._table.update(
                lambda empty_df: union_all([empty_df, initial_versions]), batch=0
            )

    def merge(self, updates: DataFrame) -> None:
        """Apply a change log batch and recompute the versions of the affected customers."""
        states = clean_table(updates, CUSTOMER_UPDATES).withColumnRenamed(
            "updated_at", "valid_from"
        )
        self._table.merge(states, _assign_versions)

    def read(self) -> DataFrame:
        """Return all versions. `valid_from` is null for the registered version and `valid_to` for the current one."""
        versions = (
            self._table.read().filter(col("version").isNotNull()).drop("update_id")
        )
        return versions.withColumn("is_current", isnull("valid_to"))


def _assign_versions(rows: DataFrame) -> DataFrame:
    states = greatest_per_key(
        rows.drop("version", "valid_to"), ["customer_id", "valid_from"], ["update_id"]
    )
    tracked_attributes = struct(*CUSTOMER_UPDATES.labels)
    is_new_version = ~tracked_attributes.eqNullSafe(col("before"))
    versioned = (
        prepare_ordered_scan(states, ["valid_from"], ["customer_id"], census=rows)
        .with_previous(before=tracked_attributes)
        .with_running_totals(version=is_new_version.cast("int"))
        .with_next(valid_to=when(is_new_version, col("valid_from")))
        .rows()
    )
    return versioned.withColumn(
        "version", when(is_new_version, col("version").cast("int"))
    ).drop("before")
