"""Append-only tables for streaming jobs, with time-based file skipping and cross-batch deduplication."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit

from ledgerloom.operators.joins import join_null_safe
from ledgerloom.sources.feeds import Feed
from ledgerloom.sources.versions import Version, VersionLog
from ledgerloom.sources.warehouse import Warehouse

# Compaction runs once `SMALL_FILES` files each hold fewer than half of `ROWS_PER_FILE` rows.
ROWS_PER_FILE = 2_000_000
SMALL_FILES = 32

# Maps each day to its min and max timestamp. All are ISO strings, so they sort chronologically.
Spans = dict[str, Sequence[str]]

# Sentinel for the day and the min/max bounds of rows with a null timestamp.
_NULL_DAY_KEY = ""


class TimeIndexedLog:
    """An append-only table that tracks each file's batch ID and per-day timestamp ranges.

    Files are sorted by `timestamp_col`, and time-range reads skip files with no rows in the range.
    Appends are idempotent: replaying a batch adds nothing.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        timestamp_col: str = "received_at",
    ):
        self._versions = VersionLog(warehouse.spark, warehouse.path(name))
        self._schema = warehouse.typed(schema)
        self._stamp = timestamp_col

    def append(self, batch: int, rows: DataFrame) -> DataFrame:
        """Append a batch and return the rows it added."""
        current_version = self._versions.latest()
        if batch > current_version.batch:
            added_files = [
                file | {"batch": batch}
                for file in self._new_files(rows, current_version)
            ]
            self._versions.publish(
                current_version,
                [*self._compacted(current_version.parts), *added_files],
                batch,
            )
        return self._scan(self._files_of(batch))

    def read(self) -> DataFrame:
        return self._scan(self._versions.latest().parts)

    def read_near(
        self,
        spans: Spans,
        lookback: timedelta,
        lookahead: timedelta,
        before: float = math.inf,
    ) -> DataFrame:
        """Read rows within `lookback` or `lookahead` of `spans`, from batches earlier than `before`.

        The range is widened to whole days, so the result may include extra rows.
        """
        search_spans = _expand_spans(spans, lookback, lookahead)
        prior_files = [
            file for file in self._versions.latest().parts if file["batch"] < before
        ]
        return self._scan(_overlapping_files(prior_files, search_spans)).filter(
            _is_within_spans(self._stamp, search_spans)
        )

    def spans(self, batch: int | None = None) -> Spans:
        """Return the per-day timestamp ranges of `batch` (which must be the latest), or of all rows if omitted."""
        return _file_spans(
            self._versions.latest().parts if batch is None else self._files_of(batch)
        )

    def _files_of(self, batch: int) -> list[dict]:
        return [
            file for file in self._versions.latest().parts if file["batch"] == batch
        ]

    def _scan(self, files: Sequence[dict]) -> DataFrame:
        return self._versions.scan(files, self._schema)

    def _new_files(self, rows: DataFrame, current_version: Version) -> list[dict]:
        return self._write(rows)

    def _write(self, rows: DataFrame) -> list[dict]:
        folder = self._versions.write(rows.sortWithinPartitions(self._stamp))
        timestamp = col(self._stamp)
        daily_stats = (
            self._scan([{"path": folder}])
            .groupBy("_metadata.file_name", timestamp.cast("date").cast("string"))
            .agg(
                F.min(timestamp).cast("string"),
                F.max(timestamp).cast("string"),
                count("*"),
            )
        )
        file_stats = defaultdict(lambda: {"rows": 0, "spans": {}})
        for file_name, *span_values, row_count in daily_stats.collect():
            day, min_ts, max_ts = (value or _NULL_DAY_KEY for value in span_values)
            file_stats[file_name]["rows"] += row_count
            file_stats[file_name]["spans"][day] = (min_ts, max_ts)
        if not file_stats:
            self._versions.discard([{"path": folder}], needed=[])
        return [
            {"path": f"{folder}/{file_name}", **stats}
            for file_name, stats in file_stats.items()
        ]

    def _compacted(self, files: Sequence[dict]) -> Sequence[dict]:
        small_files = [file for file in files if file["rows"] < ROWS_PER_FILE / 2]
        if len(small_files) < SMALL_FILES:
            return files
        num_partitions = max(
            sum(file["rows"] for file in small_files) // ROWS_PER_FILE, 1
        )
        rows = self._scan(small_files)
        compacted_files = self._write(
            rows.repartitionByRange(num_partitions, self._stamp, *rows.columns)
        )
        latest_batch = max(file["batch"] for file in small_files)
        return [
            *_exclude_files(files, small_files),
            *(file | {"batch": latest_batch} for file in compacted_files),
        ]


class StreamDeduplicator(TimeIndexedLog):
    """A deduplicated log of a feed's stream: each batch appends only distinct rows not seen in earlier batches.

    A watermark would drop late rows, so none is used. A duplicate has the same `received_at` as its original,
    so each incoming row is looked up in the files covering its day and treated as new if it is not found.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed):
        super().__init__(warehouse, feed.name, feed.schema)

    def _new_files(self, rows: DataFrame, current_version: Version) -> list[dict]:
        # One shuffle range-partitions by time and co-locates duplicates. The other columns split hot timestamps.
        files = self._write(
            rows.repartitionByRange(self._stamp, *rows.columns).distinct()
        )
        candidate_files = _overlapping_files(files, _file_spans(current_version.parts))
        overlap = _intersect_spans(
            _file_spans(candidate_files), _file_spans(current_version.parts)
        )
        prior_files = _overlapping_files(current_version.parts, overlap)
        if not prior_files:
            return files
        in_overlap = _is_within_spans(self._stamp, overlap)
        # With the candidates on the right of the semi join, the log avoids a shuffle as long as they are few.
        candidates = self._scan(candidate_files)
        duplicates = join_null_safe(
            self._scan(prior_files).filter(in_overlap),
            candidates.filter(in_overlap),
            rows.columns,
            "semi",
        )
        deduplicated_files = [
            *_exclude_files(files, candidate_files),
            *self._write(join_null_safe(candidates, duplicates, rows.columns, "anti")),
        ]
        self._versions.discard(candidate_files, needed=deduplicated_files)
        return deduplicated_files


def timestamp_literal(timestamp: str | None) -> Column:
    """Return a `timestamp_ntz` literal for comparisons that are independent of the session time zone."""
    return lit(timestamp).cast("timestamp_ntz")


def _exclude_files(files: Sequence[dict], excluded_files: Sequence[dict]) -> list[dict]:
    excluded_paths = {file["path"] for file in excluded_files}
    return [file for file in files if file["path"] not in excluded_paths]


def _file_spans(files: Iterable[dict]) -> Spans:
    return _merge_spans(span for file in files for span in file["spans"].items())


def _merge_spans(spans: Iterable[tuple[str, Sequence[str]]]) -> Spans:
    merged = {}
    for day, span in spans:
        timestamps = (*span, *merged.get(day, ()))
        merged[day] = (min(timestamps), max(timestamps))
    return merged


def _intersect_spans(spans: Spans, other_spans: Spans) -> Spans:
    span_pairs = (
        (day, span, other_spans[day])
        for day, span in spans.items()
        if day in other_spans
    )
    overlap = {
        day: (max(span[0], other[0]), min(span[1], other[1]))
        for day, span, other in span_pairs
    }
    return {
        day: (min_ts, max_ts)
        for day, (min_ts, max_ts) in overlap.items()
        if min_ts <= max_ts
    }


def _overlapping_files(files: Sequence[dict], spans: Spans) -> list[dict]:
    return [file for file in files if _intersect_spans(file["spans"], spans)]


def _expand_spans(spans: Spans, lookback: timedelta, lookahead: timedelta) -> Spans:
    """Return full-day spans covering `spans`, extended by the whole days in `lookback` and `lookahead`."""
    ordinals = {
        datetime.fromisoformat(day).toordinal() for day in spans if day != _NULL_DAY_KEY
    }
    expanded = {
        ordinal + offset
        for ordinal in ordinals
        for offset in range(-lookback.days, lookahead.days + 1)
    }
    days = (
        datetime.fromordinal(ordinal).date()
        for ordinal in expanded
        if 1 <= ordinal <= datetime.max.toordinal()
    )
    return {str(day): (f"{day} 00:00:00", f"{day} 23:59:59.999999") for day in days}


def _is_within_spans(timestamp_col: str, spans: Spans) -> Column:
    """Return a predicate for timestamps on a day in `spans`, with the overall min/max range for Parquet pushdown."""
    if _NULL_DAY_KEY in spans:
        return isnull(timestamp_col) | _is_within_spans(
            timestamp_col,
            {day: span for day, span in spans.items() if day != _NULL_DAY_KEY},
        )
    if not spans:
        return lit(False)
    date_literals = ", ".join(f"DATE '{day}'" for day in spans)
    min_ts = spans[min(spans)][0]
    max_ts = spans[max(spans)][1]
    return col(timestamp_col).between(
        timestamp_literal(min_ts), timestamp_literal(max_ts)
    ) & expr(f"date({timestamp_col}) IN ({date_literals})")
