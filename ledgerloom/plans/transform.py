"""The transform job: from raw tables to staging, the star schema and the reporting views, with checks."""

import logging
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerloom.concurrency import parallel_map
from ledgerloom.functions.period import REPORTING_PERIOD, Period
from ledgerloom.mart import star, views
from ledgerloom.mart.staging import stage_raw
from ledgerloom.operators.joins import union_all
from ledgerloom.quality.checks import UNIQUE, Check, run_checks
from ledgerloom.quality.expectations import ALL_CHECKS
from ledgerloom.sources.feeds import FEEDS, Feed
from ledgerloom.sources.tables import create_small_df
from ledgerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHECK_REPORT = "check_report"
BUILD_STATUS = "build_status"

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class _Model:
    """A table or view. Once its `inputs` are stored, `build` stores it too and returns it."""

    name: str
    inputs: tuple[str, ...]
    build: Callable[[], DataFrame]


@dataclass
class Build:
    """What one run of the job has stored and found.

    A model that was skipped is not among `tables`, and a check that was not run is not among `results`.
    """

    models: list[str] = field(default_factory=list)
    tables: dict[str, DataFrame] = field(default_factory=dict)
    results: dict[Check, Row] = field(default_factory=dict)

    @property
    def failed_checks(self) -> Counter[str]:
        """The number of failing checks per model."""
        return Counter(
            check.table for check, result in self.results.items() if result.failures
        )

    def status(self, model: str) -> str:
        if model not in self.tables:
            return SKIPPED
        return FAILED if self.failed_checks[model] else PASSED


def transform(
    warehouse: Warehouse,
    period: Period = REPORTING_PERIOD,
    gate: bool = False,
    keep_open_ended: bool = False,
) -> Build:
    """Build the mart from the raw tables, check it, and write `check_report` and `build_status`.

    Failing checks are reported and stop nothing. With `gate`, each layer is checked before the next is
    built: whatever is made from a failed or skipped model is skipped and keeps its earlier version,
    while other branches are still built.
    """
    build = Build()
    for layer in _model_layers(warehouse, period, keep_open_ended):
        build.models += [model.name for model in layer]
        if gate:
            _run_pending_checks(warehouse.spark, build)
            layer = [
                model
                for model in layer
                if all(build.status(name) == PASSED for name in model.inputs)
            ]
        build.tables.update(
            parallel_map(
                warehouse.spark, layer, lambda model: (model.name, model.build())
            )
        )
    _run_pending_checks(warehouse.spark, build)
    _write_reports(warehouse, build)
    return build


def summarise_tables(build: Build) -> DataFrame:
    """Rows, distinct keys and dollars in each stored dimension and fact, to tie them to their feeds."""
    amounts = {table.name: table.feed.amounts for table in star.TABLES} | {
        star.CALENDAR_TABLE: ()
    }
    summaries = []
    for name, rows in build.tables.items():
        if name in amounts:
            # The unique check has already shuffled the keys and counted those that repeat.
            key = rows.columns[0]
            repeated = build.results[Check(name, key, UNIQUE)]
            amount = (
                col(amounts[name][0]) if amounts[name] else lit(None).cast("double")
            )
            summaries.append(
                rows.agg(
                    lit(name).alias("table_name"),
                    count("*").alias("row_count"),
                    (
                        count(key) - repeated.offending_rows + repeated.offending_values
                    ).alias("key_count"),
                    F.sum(amount).alias("amount_usd"),
                )
            )
    return union_all(summaries)


def _model_layers(
    warehouse: Warehouse, period: Period, keep_open_ended: bool
) -> list[list[_Model]]:
    """The models in the order they are built. Those of one layer don't depend on each other."""

    def raw(feed: Feed) -> _Model:
        return _Model(feed.name, (), lambda: warehouse.read(feed.name))

    def star_table(table: star.StarTable) -> _Model:
        def build() -> DataFrame:
            return table.store(
                stage_raw(warehouse.read(table.feed.name), table.feed, keep_open_ended),
                warehouse,
            )

        return _Model(table.name, (table.feed.name,), build)

    def view(compute: Callable[..., DataFrame], *inputs: str, **options) -> _Model:
        def build() -> DataFrame:
            frames = [warehouse.read(name, period) for name in inputs]
            return warehouse.publish(compute.__name__, compute(*frames, **options))

        return _Model(compute.__name__, inputs, build)

    calendar = _Model(
        star.CALENDAR_TABLE, (), lambda: star.store_calendar(warehouse, period)
    )
    return [
        [raw(feed) for feed in FEEDS],
        [*map(star_table, star.TABLES), calendar],
        [
            view(views.monthly_revenue, "fact_transactions", period=period),
            view(views.monthly_expenses, "fact_expenses", period=period),
            view(views.new_customers_by_channel, "dim_customers", period=period),
            view(
                views.monthly_mrr, "fact_subscriptions", "dim_customers", period=period
            ),
        ],
        [
            view(views.monthly_free_cash_flow, "monthly_revenue", "monthly_expenses"),
            view(views.cac_by_channel, "monthly_expenses", "new_customers_by_channel"),
        ],
    ]


def _run_pending_checks(spark: SparkSession, build: Build) -> None:
    """Run the checks not yet run whose table, and parent if they have one, has been built: a job per table."""
    due = defaultdict(list)
    for check in ALL_CHECKS:
        if (
            check not in build.results
            and check.table in build.tables
            and check.parent in (None, *build.tables)
        ):
            due[check.table].append(check)

    def run(checks: list[Check]) -> dict[Check, Row]:
        found = {
            (row.column_name, row.check_name): row
            for row in run_checks(build.tables, checks).collect()
        }
        return {check: found[check.column, check.kind] for check in checks}

    for results in parallel_map(spark, due.values(), run):
        build.results |= results
        for check, result in results.items():
            if result.failures:
                log.warning(
                    "%s.%s fails the check %s %d times",
                    check.table,
                    check.column,
                    check.kind,
                    result.failures,
                )


def _write_reports(warehouse: Warehouse, build: Build) -> None:
    """A check that was not run has null failures, and a skipped model null failed checks."""
    failures = {check: result.failures for check, result in build.results.items()}
    checks = [
        (check.table, check.column, check.kind, failures.get(check))
        for check in ALL_CHECKS
    ]
    schema = "table_name string, column_name string, check_name string, failures bigint"
    warehouse.write(CHECK_REPORT, create_small_df(warehouse.spark, checks, schema))

    failed = build.failed_checks
    statuses = [
        (name, build.status(name), failed[name] if name in build.tables else None)
        for name in build.models
    ]
    schema = "model string, status string, failed_checks int"
    warehouse.write(BUILD_STATUS, create_small_df(warehouse.spark, statuses, schema))
