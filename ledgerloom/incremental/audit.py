"""Audit full refreshes by diffing a feed's new export against the previous one and persisting the changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_and,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    expr,
    lit,
    md5,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgerloom.concurrency import parallel_map
from ledgerloom.operators.cleaning import clean_table
from ledgerloom.operators.joins import join_skewed, union_all
from ledgerloom.sources.feeds import Feed
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.sources.warehouse import Warehouse

_SIDES = ("old", "new")

_AUDIT_TRAIL_SCHEMA = "entry string, comparison string, feed string, record_id bigint, change string, side string, row string"


class ExportAudit:
    """Compares exports and stores the old and new rows of every differing record as JSON in the `trail` table.

    Each `comparison` is identified by a checksum of its two exports, so rerunning it is idempotent.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.trail = VersionedTable(
            warehouse, "export_audit", _AUDIT_TRAIL_SCHEMA, "entry"
        )

    def compare(self, exports: Mapping[Feed, tuple[DataFrame, DataFrame]]) -> DataFrame:
        """Write each feed's old and new export, and return one row per ID whose distinct cleaned rows differ.

        Each ID is marked `added`, `removed` or `changed`. For changed IDs, `changed_columns` lists the columns
        whose sets of values differ. Rows with a null ID are excluded.
        """
        results = parallel_map(
            self._warehouse.spark,
            exports,
            lambda feed: self._compare(feed, *exports[feed]),
        )
        reports, audit_entries = zip(*results, strict=True)
        self.trail.merge(union_all(audit_entries), lambda rows: rows.distinct())
        return union_all(reports)

    def _compare(
        self, feed: Feed, old_export: DataFrame, new_export: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        def write_export(export: tuple[str, DataFrame]) -> DataFrame:
            side, df = export
            return self._warehouse.write(f"{side}_{feed.name}", df).select(
                *feed.columns, lit(side).alias("side")
            )

        stored_exports = union_all(
            parallel_map(
                self._warehouse.spark,
                zip(_SIDES, (old_export, new_export), strict=True),
                write_export,
            )
        )
        checksum = stored_exports.select(
            md5(F.sum(xxhash64("*").cast("decimal(28)")).cast("string"))
        ).first()[0]
        changed_rows = materialize(
            _get_changed_rows(
                clean_table(stored_exports.dropna(subset=[feed.key]), feed), feed
            ),
            "changes",
        )

        feed_name = lit(feed.name).alias("feed")
        report = changed_rows.select(
            feed_name, "record_id", "change", "old_rows", "new_rows"
        ).distinct()
        detailed_report = report.join(
            _get_changed_columns(changed_rows, feed), "record_id", "left"
        )
        audit_entries = changed_rows.select(
            concat_ws("/", lit(checksum), "record_id").alias("entry"),
            lit(checksum).cast("string").alias("comparison"),
            feed_name,
            "record_id",
            "change",
            explode(
                array_compact(array([when(col(side), side) for side in _SIDES]))
            ).alias("side"),
            to_json(struct(*feed.columns), {"ignoreNullFields": "false"}).alias("row"),
        )
        return detailed_report.select(*report.columns, "changed_columns"), audit_entries


def _get_changed_rows(exports: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct rows of differing records, with `old` and `new` flags and the record's `change` type."""
    flagged_rows = exports.groupBy(*feed.columns).agg(
        *[bool_or(col("side") == side).alias(side) for side in _SIDES]
    )
    record_stats = flagged_rows.groupBy(feed.key).agg(
        *[count_if(side).alias(f"{side}_rows") for side in _SIDES],
        bool_and(expr("old AND new")).alias("same"),
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    changed_rows = join_skewed(
        flagged_rows, record_stats.filter("NOT same").drop("same"), [feed.key]
    )
    return changed_rows.withColumns({"record_id": col(feed.key), "change": change_type})


def _get_changed_columns(changed_rows: DataFrame, feed: Feed) -> DataFrame:
    value_cols = [name for name in feed.columns if name != feed.key]
    string_rows = changed_rows.filter("change = 'changed'").withColumns(
        {name: col(name).cast("string") for name in value_cols}
    )
    return (
        string_rows.unpivot(["record_id", *_SIDES], value_cols, "column", "value")
        .groupBy("record_id", "column", "value")
        .agg((bool_or("old") != bool_or("new")).alias("differs"))
        .groupBy("record_id")
        .agg(collect_set(when(col("differs"), col("column"))).alias("columns"))
        .select(
            "record_id", array_join(sort_array("columns"), ",").alias("changed_columns")
        )
    )
