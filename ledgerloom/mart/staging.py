"""Staging layer: valid rows with ids cast to strings and labels cleaned."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, isnotnull, least, when

from ledgerloom.operators.cleaning import clean_labels, is_valid_row
from ledgerloom.sources.feeds import SUBSCRIPTIONS, Feed


def staging_name(feed: Feed) -> str:
    return feed.name.replace("src_", "stg_")


def stage_raw(raw: DataFrame, feed: Feed, keep_open_ended: bool = False) -> DataFrame:
    """Filter, clean and stage a raw table. Validation is stricter than at ingest, which allows zeros and some nulls."""
    return stage_booked(
        clean_labels(raw.filter(is_valid_row(feed)), feed), feed, keep_open_ended
    )


def stage_booked(
    cleaned: DataFrame, feed: Feed, keep_open_ended: bool = False
) -> DataFrame:
    """Stage rows that are already filtered and cleaned, such as those from `Books`."""
    staged = cleaned.withColumns({name: expr(f"string({name})") for name in feed.ids})
    return (
        fix_reversed_dates(staged, keep_open_ended) if feed is SUBSCRIPTIONS else staged
    )


def fix_reversed_dates(
    subscriptions: DataFrame, keep_open_ended: bool = False
) -> DataFrame:
    """Swap reversed start and end dates. A null start date defaults to the end date.

    The mart treats a term with no end date as incomplete and nulls its start date too, excluding it
    from MRR. With `keep_open_ended`, the term keeps its start date and runs indefinitely.
    """
    has_end = isnotnull("end_date")
    earlier = least("start_date", "end_date")
    later = greatest("start_date", "end_date")
    return subscriptions.withColumns(
        {
            "start_date": earlier if keep_open_ended else when(has_end, earlier),
            "end_date": when(has_end, later),
        }
    )
