"""Profiling of source feeds: missing values and the data that cleaning will drop."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.money import total, sum_if
from ledgerloom.functions.period import Period
from ledgerloom.functions.text import quoted
from ledgerloom.operators.cleaning import rejection_reason
from ledgerloom.operators.joins import union_all
from ledgerloom.sources.feeds import Feed
from ledgerloom.sources.tables import create_small_df
from ledgerloom.sources.warehouse import Warehouse

REPORTED = "reported"


def count_nulls(df: DataFrame, feed: Feed) -> DataFrame:
    """Return `row_count` and `null_count` per column. Blank strings and null markers do not count as null."""
    metrics = {
        name: {"row_count": "count(*)", "null_count": f"count(*) - count({name})"}
        for name in feed.columns
    }
    return _aggregate_columns(df, feed, metrics)


def profile_date_parsing(df: DataFrame, feed: Feed, period: Period) -> DataFrame:
    """Return parse success and failure counts and the date range per date column, after deduplication."""
    parsed_cols = {name: f"{name}_parsed" for name in feed.dates}
    parsed_df = df.distinct().withColumns(
        {parsed: parse_date(name) for name, parsed in parsed_cols.items()}
    )
    metrics = {
        name: {
            "missing": f"count(*) - count({name})",
            "unreadable": f"count({name}) - count({parsed})",
            "parsed": f"count({parsed})",
            "outside_calendar": f"count_if({parsed} < DATE '{period.first_day}' OR {parsed} > DATE '{period.last_day}')",
            "first_date": f"min({parsed})",
            "last_date": f"max({parsed})",
        }
        for name, parsed in parsed_cols.items()
    }
    return _aggregate_columns(parsed_df, feed, metrics)


def reconcile_feed(
    df: DataFrame, feed: Feed, period: Period, warehouse: Warehouse
) -> DataFrame:
    """Return source row counts and gross amounts by outcome: reported, or the first rejection reason.

    The reasons are `repeat`, `no_id`, `bad_amount`, `no_date` and `outside_calendar`. Rejected rows overwrite
    the table `quarantine_<feed>`, each with its `outcome` and the number of `copies` with that outcome.
    Reported rows are counted with an `Observation`, so the feed is shuffled only once.
    """
    outcome = coalesce(
        rejection_reason(feed),
        when(isnull("day"), "no_date")
        .when(~period.holds("day"), "outside_calendar")
        .otherwise(REPORTED),
    )
    first_occurrence = struct(
        outcome.alias("outcome"), lit(1).cast("bigint").alias("copies")
    )
    duplicates = struct(
        lit("repeat").alias("outcome"), (col("count") - 1).alias("copies")
    )
    source_cols = [quoted(name) for name in df.columns]
    outcomes_df = (
        df.groupBy(*source_cols)
        .count()
        .withColumn("day", parse_date(feed.dates[0]))
        .select(*source_cols, inline(array(first_occurrence, duplicates)))
        .filter(col("copies") > 0)
    )

    is_reported = col("outcome") == REPORTED
    gross = F.abs(feed.amounts[0]) * col("copies")
    observation = Observation()
    observed_df = outcomes_df.observe(
        observation,
        count_if(is_reported).alias("rows"),
        sum_if(is_reported, gross).alias("usd"),
    )
    quarantine_df = warehouse.write(
        f"quarantine_{feed.name}", observed_df.filter(~is_reported)
    )

    rejected_df = quarantine_df.groupBy("outcome").agg(
        F.sum("copies").alias("row_count"), total(gross).alias("gross_usd")
    )
    reported_totals = (
        []
        if df.isEmpty()
        else [(REPORTED, observation.get["rows"], observation.get["usd"])]
    )
    reported_df = create_small_df(
        warehouse.spark,
        reported_totals,
        "outcome string, row_count bigint, gross_usd double",
    )
    return union_all([reported_df.filter(col("row_count") > 0), rejected_df]).select(
        lit(feed.name).alias("feed"), "*"
    )


def _aggregate_columns(
    df: DataFrame, feed: Feed, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute named SQL aggregates in one pass, returning a row per column in `metrics` even for empty input."""
    structs = []
    for column, aggregates in metrics.items():
        fields = {
            "table_name": f"'{feed.name}'",
            "column_name": f"'{column}'",
            **aggregates,
        }
        structs.append(
            struct(*[expr(f"{sql} AS {name}") for name, sql in fields.items()])
        )
    return df.agg(array(structs).alias("cells")).select(inline("cells"))
