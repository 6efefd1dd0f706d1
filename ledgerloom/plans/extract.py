"""Extract job: validate the six feeds and overwrite the raw tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from ledgerloom.concurrency import parallel_map
from ledgerloom.functions.dates import DateFormats
from ledgerloom.operators.copies import DuplicateIndex
from ledgerloom.quality.validation import ValidationResult, load_raw_table
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.feeds import FEEDS, Feed
from ledgerloom.sources.tables import create_small_df
from ledgerloom.sources.warehouse import Warehouse

LOAD_REPORT = "load_report"

_LOAD_REPORT_SCHEMA = (
    "feed string, rows_read bigint, columns_with_nulls int, repeats_dropped bigint, "
    "amount_dropped bigint, rows_loaded bigint, null_dates bigint"
)


def extract(delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Load a CSV delivery and return the load report. Nothing is loaded if a file is missing."""
    delivery.require(warehouse.spark)
    return load_feeds(
        lambda feed: delivery.read(warehouse.spark, feed),
        warehouse,
        delivery.date_format,
    )


def load_feeds(
    read_feed: Callable[[Feed], DataFrame],
    warehouse: Warehouse,
    date_format: DateFormats = None,
    duplicate_indexes: Mapping[Feed, DuplicateIndex] | None = None,
) -> DataFrame:
    """Read each feed with `read_feed`, validate it and overwrite its raw table, then write `load_report`.

    Feeds with an entry in `duplicate_indexes` reuse it instead of rerunning duplicate detection.
    """

    def load_feed(feed: Feed) -> ValidationResult:
        return load_raw_table(
            read_feed(feed),
            feed,
            warehouse,
            date_format,
            (duplicate_indexes or {}).get(feed),
        )

    results = parallel_map(warehouse.spark, FEEDS, load_feed)
    rows = [
        (
            r.feed,
            r.rows_read,
            len(r.nulls),
            r.repeats_dropped,
            r.amount_dropped,
            r.rows_loaded,
            r.null_dates,
        )
        for r in results
    ]
    return warehouse.write(
        LOAD_REPORT, create_small_df(warehouse.spark, rows, _LOAD_REPORT_SCHEMA)
    )
