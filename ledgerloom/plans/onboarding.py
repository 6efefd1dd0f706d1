"""Onboarding job: load a delivery from a new source system whose date formats are unknown."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, struct, when, zeroifnull

from ledgerloom.concurrency import parallel_map
from ledgerloom.functions.dates import (
    DATE_FORMAT_PATTERNS,
    DateFormats,
    get_date_format,
    parse_date,
)
from ledgerloom.functions.period import REPORTING_PERIOD, Period
from ledgerloom.operators.copies import DuplicateIndex, find_duplicates, deduplicate
from ledgerloom.plans.extract import load_feeds
from ledgerloom.plans.transform import transform
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.feeds import FEEDS, Feed
from ledgerloom.sources.tables import create_small_df, add_missing_columns
from ledgerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ONBOARDING_REPORT = "onboarding_report"

_REPORT_SCHEMA = (
    "table_name string, column_name string, layout string, parsed bigint, lost bigint, "
    "first_date date, last_date date, ids bigint, least_id string"
)


def onboard(
    delivery: Delivery, warehouse: Warehouse, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Detect each date column's format, load the raw tables and build the mart. Returns `onboarding_report`.

    The report has one row per date column: its format, parsed and unparseable counts after deduplication, the date
    range, and the feed's id count and minimum id. The detected formats can be configured for subsequent daily runs.
    """
    spark = warehouse.spark
    delivery.require(spark)

    def profile_feed(feed: Feed) -> tuple[DataFrame, DuplicateIndex, list[tuple]]:
        df = add_missing_columns(delivery.read(spark, feed), feed)
        duplicate_index = find_duplicates(df, feed.key)
        id_stats = duplicate_index.ids, duplicate_index.least_id
        date_stats = detect_date_formats(
            deduplicate(df, feed.key, duplicate_index), feed, delivery.date_format
        )
        return (
            df,
            duplicate_index,
            [
                (feed.name, column, *stats, *id_stats)
                for column, stats in date_stats.items()
            ],
        )

    dfs, duplicates, profiles = zip(
        *parallel_map(spark, FEEDS, profile_feed), strict=True
    )
    report_rows = [row for profile in profiles for row in profile]
    for table, column, fmt, _, unparsed_count, *_ in report_rows:
        if unparsed_count:
            log.warning(
                "%s.%s: %d dates do not fit the layout %s",
                table,
                column,
                unparsed_count,
                fmt,
            )
    formats = {row[1]: row[2] for row in report_rows}
    load_feeds(
        dict(zip(FEEDS, dfs, strict=True)).get,
        warehouse,
        formats,
        dict(zip(FEEDS, duplicates, strict=True)),
    )
    transform(warehouse, period)
    return warehouse.write(
        ONBOARDING_REPORT, create_small_df(spark, report_rows, _REPORT_SCHEMA)
    )


def detect_date_formats(
    rows: DataFrame, feed: Feed, overrides: DateFormats = None
) -> Mapping[str, Row]:
    """Return each date column's format (`layout`), `parsed` and `lost` counts, `first_date` and `last_date`.

    Unless set in `overrides`, the format is the `DATE_FORMAT_PATTERNS` entry that parses the most values, with ties
    going to the first. Values are aggregated beforehand, so only distinct values are parsed.
    """
    candidates = {
        name: (
            [fmt]
            if (fmt := get_date_format(overrides, name))
            else list(DATE_FORMAT_PATTERNS)
        )
        for name in feed.dates
    }

    def build_parse_stats(fmt: str) -> Column:
        parsed_date = parse_date("text", fmt)
        return struct(
            lit(fmt).alias("layout"),
            zeroifnull(F.sum(when(parsed_date.isNotNull(), col("count")))).alias(
                "parsed"
            ),
            zeroifnull(
                F.sum(when(parsed_date.isNull() & isnotnull("text"), col("count")))
            ).alias("lost"),
            F.min(parsed_date).alias("first_date"),
            F.max(parsed_date).alias("last_date"),
        )

    counts_df = (
        rows.unpivot([], list(feed.dates), "column", "text")
        .groupBy("column", "text")
        .count()
    )
    formats = dict.fromkeys(
        fmt for column_formats in candidates.values() for fmt in column_formats
    )
    column_stats = dict(
        counts_df.groupBy("column")
        .agg(array([build_parse_stats(fmt) for fmt in formats]))
        .collect()
    )

    def select_best_format(name: str) -> Row:
        by_format = {stats.layout: stats for stats in column_stats.get(name, [])}
        empty_stats = Row(
            layout=candidates[name][0],
            parsed=0,
            lost=0,
            first_date=None,
            last_date=None,
        )
        return max(
            (by_format.get(fmt, empty_stats) for fmt in candidates[name]),
            key=lambda stats: stats.parsed,
        )

    return {name: select_best_format(name) for name in feed.dates}
