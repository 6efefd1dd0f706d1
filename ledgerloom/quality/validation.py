"""Ingest rules applied to a source feed before it is loaded into its raw table."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerloom.functions.dates import DateFormats
from ledgerloom.functions.text import quoted
from ledgerloom.operators.cleaning import all_of, parse_dates
from ledgerloom.operators.copies import (
    DUPLICATE_COUNT,
    DuplicateIndex,
    count_duplicates,
)
from ledgerloom.sources.feeds import Feed
from ledgerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Number of rows with a negative amount to sample before falling back to a full scan of the feed.
FIRST_NEGATIVES = 100


@dataclass(frozen=True)
class ValidationResult:
    """Validation metrics for one feed. `nulls` counts source rows; `negatives` counts rows left by earlier rules."""

    feed: str
    rows_read: int
    nulls: dict[str, int]
    repeats_dropped: int
    negatives: dict[str, int]
    amount_dropped: int
    rows_loaded: int
    null_dates: int
    lost_dates: dict[str, int]

    def report(self) -> None:
        """Log row counts, with warnings for nulls, duplicates, negative amounts and unparseable dates."""
        if self.nulls:
            log.warning("%s: nulls in %s", self.feed, _format_counts(self.nulls))
        if self.repeats_dropped:
            log.warning("%s: dropped %d repeated rows", self.feed, self.repeats_dropped)
        if self.negatives:
            summary = _format_counts(self.negatives)
            log.warning(
                "%s: negative amounts in %s; dropped %d rows",
                self.feed,
                summary,
                self.amount_dropped,
            )
        if self.lost_dates:
            log.warning(
                "%s: loaded rows lost unreadable dates in %s",
                self.feed,
                _format_counts(self.lost_dates),
            )
        log.info(
            "%s: read %d rows, loaded %d", self.feed, self.rows_read, self.rows_loaded
        )


def apply_ingest_rules(rows: DataFrame, feed: Feed) -> DataFrame:
    """Apply the ingest rules to a feed's source rows.

    Rows are deduplicated on their raw values, and dates are parsed. Amount columns are checked in order:
    if any remaining row is negative in a column, rows that are negative or null in it are dropped. A column
    without negatives keeps its nulls. Rules for columns missing from `rows` are skipped.
    """
    return parse_dates(
        rows.filter(
            all_of(_non_negative_rules(_find_enforced_amounts(rows, feed)))
        ).distinct(),
        feed,
    )


def load_raw_table(
    rows: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    date_format: DateFormats = None,
    duplicates: DuplicateIndex | None = None,
) -> ValidationResult:
    """Overwrite the feed's raw table using the rules of `apply_ingest_rules`, then log and return the metrics.

    Metrics are observed in the write stage, after all shuffles, where Spark counts a task only once even if
    it is retried. Pass a precomputed `duplicates` index for `rows` to skip duplicate detection.
    """
    enforced_cols = _find_enforced_amounts(rows, feed)
    metrics = {"read": f"sum({DUPLICATE_COUNT})", "distinct": "count(*)"}
    metrics |= {
        f"null {name}": f"sum(if({quoted(name)} IS NULL, {DUPLICATE_COUNT}, 0))"
        for name in rows.columns
    }
    for i, name in enumerate(enforced_cols):
        metrics[f"negative {name}"] = (
            f"count_if({' AND '.join([*_non_negative_rules(enforced_cols[:i]), f'{name} < 0'])})"
        )
    date_cols = [name for name in feed.dates if name in rows.columns]
    for name in date_cols:
        metrics[f"written {name}"] = (
            f"count_if({' AND '.join([*_non_negative_rules(enforced_cols), f'{name} IS NOT NULL'])})"
        )

    input_obs = Observation()
    output_obs = Observation()
    valid_df = (
        count_duplicates(rows, feed.key, duplicates)
        .observe(
            input_obs,
            *[expr(f"{sql} AS {quoted(name)}") for name, sql in metrics.items()],
        )
        .filter(all_of(_non_negative_rules(enforced_cols)))
        .drop(DUPLICATE_COUNT)
    )
    parsed_df = parse_dates(valid_df, feed, date_format).observe(
        output_obs,
        F.count("*").alias("loaded"),
        *[F.count(name).alias(f"dated {name}") for name in date_cols],
    )
    event_date_col = date_cols[0] if feed.is_journal and date_cols else None
    stored_df = warehouse.write(feed.name, parsed_df, event_date_col)

    # An empty feed produces no observed metrics.
    counts = Counter(
        input_obs.get | output_obs.get
        if enforced_cols or not stored_df.isEmpty()
        else {}
    )
    rows_loaded = counts["loaded"]
    parse_failures = {
        name: counts[f"written {name}"] - counts[f"dated {name}"] for name in date_cols
    }
    result = ValidationResult(
        feed=feed.name,
        rows_read=counts["read"],
        nulls={
            name: counts[f"null {name}"]
            for name in rows.columns
            if counts[f"null {name}"]
        },
        repeats_dropped=counts["read"] - counts["distinct"],
        negatives={name: counts[f"negative {name}"] for name in enforced_cols},
        amount_dropped=counts["distinct"] - rows_loaded,
        rows_loaded=rows_loaded,
        null_dates=sum(rows_loaded - counts[f"dated {name}"] for name in date_cols),
        lost_dates={name: count for name, count in parse_failures.items() if count},
    )
    result.report()
    return result


def _find_enforced_amounts(rows: DataFrame, feed: Feed) -> list[str]:
    """Return the amount columns that still contain a negative after filtering on the preceding ones.

    Duplicates do not affect the result. One row proves that a column must be enforced, so a small sample of
    negative rows is usually enough. Otherwise the full feed is scanned for its distinct sign combinations
    (at most 27 for three columns).
    """
    amounts = [name for name in feed.amounts if name in rows.columns]
    if not amounts:
        return []
    signs_df = rows.selectExpr(*[f"{name} < 0 AS {name}" for name in amounts]).filter(
        " OR ".join(amounts)
    )
    sample = signs_df.take(FIRST_NEGATIVES)
    is_conclusive = (
        len(sample) < FIRST_NEGATIVES
        or _enforce_sequentially(amounts, sample) == amounts
    )
    return _enforce_sequentially(
        amounts, sample if is_conclusive else signs_df.distinct().collect()
    )


def _enforce_sequentially(amounts: Sequence[str], sign_rows: list[Row]) -> list[str]:
    enforced_cols = []
    for name in amounts:
        if any(is_negative[name] for is_negative in sign_rows):
            enforced_cols.append(name)
            sign_rows = [
                is_negative for is_negative in sign_rows if is_negative[name] is False
            ]
    return enforced_cols


def _non_negative_rules(amounts: Sequence[str]) -> list[str]:
    return [f"{name} >= 0" for name in amounts]


def _format_counts(counts: dict[str, int]) -> str:
    return ", ".join(f"{name} ({count})" for name, count in counts.items())
