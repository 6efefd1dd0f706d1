"""Command-line interface for the daily run, individual queries, streaming jobs and SQL over the warehouse."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import Books
from ledgerloom.catalog import discover_queries
from ledgerloom.functions.period import REPORTING_YEAR, Period
from ledgerloom.incremental.audit import ExportAudit
from ledgerloom.plans.daily import ALL, STEPS, DailyRun
from ledgerloom.plans.onboarding import onboard
from ledgerloom.session import build_session
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.feeds import CUSTOMERS, FEEDS, SUBSCRIPTIONS
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.ingest import ExpenseIngest
from ledgerloom.streaming.matching import PaymentMatching
from ledgerloom.streaming.totals import (
    CurrentMrr,
    DailyCashFlow,
    FeedMonitor,
    MonthlyRevenue,
)

log = logging.getLogger(__name__)

_STREAMING_JOBS = {
    job.name: job
    for job in (
        ExpenseIngest,
        MonthlyRevenue,
        DailyCashFlow,
        PaymentMatching,
        CurrentMrr,
        FeedMonitor,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status: 0 for success, 1 for failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)-7s %(message)s", stream=sys.stderr
    )
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    if options.command == "describe":
        print(inspect.getdoc(discover_queries()[options.name]))
        return 0
    try:
        options.act(spark or build_session(), options)
    except Exception:
        log.exception("The command %s failed", options.command)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    DailyRun(
        Warehouse(spark, options.warehouse),
        options.delivery and _load_delivery(spark, options),
        gate=options.gate,
        keep_open_ended=options.keep_open_ended,
        **_build_kwargs(
            DailyRun, options, "language_model", "announce", "retry_wait_seconds"
        ),
    ).run(options.step)


def _onboard(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    _output_result(
        onboard(
            _load_delivery(spark, options), warehouse, **_build_kwargs(onboard, options)
        ),
        options,
    )


def _load_delivery(spark: SparkSession, options: argparse.Namespace) -> Delivery:
    """Load the delivery's settings from its directory and apply command-line overrides."""
    defaults = Delivery.described_in(spark, options.delivery)
    date_cols = [name for feed in FEEDS for name in feed.dates]
    date_formats = {}
    for column, _, pattern in sorted(
        text.rpartition("=") for text in options.date_format
    ):
        if column not in ("", *date_cols):
            raise ValueError(
                f"{column} is not one of the date columns {', '.join(date_cols)}"
            )
        date_formats |= dict.fromkeys([column] if column else date_cols, pattern)
    return Delivery(
        options.delivery,
        options.text_ids or defaults.text_ids,
        date_formats or defaults.date_format,
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    old_feeds = Books(spark, options.old)
    new_feeds = Books(spark, options.new)
    exports = {
        feed: (old_feeds.delivered(feed), new_feeds.delivered(feed))
        for feed in (CUSTOMERS, SUBSCRIPTIONS)
    }
    _output_result(
        ExportAudit(new_feeds.warehouse(options.warehouse)).compare(exports), options
    )


def _obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    for path in Warehouse(spark, options.warehouse).obsolete():
        print(path)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    option_names = (
        "month",
        "quarter",
        "half",
        "as_of",
        "months_ahead",
        "language_model",
        "warehouse_dir",
    )
    _output_result(
        query(spark, options.data_dir, **_build_kwargs(query, options, *option_names)),
        options,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_cls = _STREAMING_JOBS[options.name]
    job = job_cls(
        Warehouse(spark, options.warehouse, options.text_ids),
        **_build_kwargs(job_cls, options, "as_of"),
    )
    if isinstance(job, CurrentMrr) and options.data_dir:
        job.subscriptions.start_from(
            Books(spark, options.data_dir).delivered(SUBSCRIPTIONS)
        )
    job.follow(options.landing, options.every)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    Warehouse(spark, options.warehouse).attach()
    _output_result(spark.sql(options.statement), options)


def _build_kwargs(
    target: Callable, options: argparse.Namespace, *option_names: str
) -> dict:
    """Build kwargs from the named options and `--years`, where set. Raise if `target` does not accept them all."""
    target_params = inspect.signature(target).parameters
    kwargs = {
        name: getattr(options, name)
        for name in option_names
        if getattr(options, name) is not None
    }
    if options.years:
        use_single_year = len(options.years) == 1 and "year" in target_params
        kwargs |= (
            {"year": options.years[0]}
            if use_single_year
            else {"period": Period.of(*options.years)}
        )
    if unsupported := sorted(kwargs.keys() - target_params.keys()):
        raise ValueError(f"{target.__name__} takes no {', '.join(unsupported)}")
    return kwargs


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _years(text: str) -> list[int]:
    return [int(year) for year in text.split("-", 1)]


def _build_parser() -> argparse.ArgumentParser:
    year_args, warehouse_args, output_args, id_args, format_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    id_args.add_argument(
        "--text-ids", action="store_true", help="ids are text rather than whole numbers"
    )
    format_args.add_argument(
        "--date-format",
        action="append",
        default=[],
        metavar="[COLUMN=]PATTERN",
        help="the date pattern, like dd/MM/yyyy, of one column or of all others; may be repeated",
    )
    year_args.add_argument(
        "--years",
        type=_years,
        help=f"a year, or a range like 2022-2024 (default: {REPORTING_YEAR})",
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the folder of stored tables"
    )
    output_args.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    output_args.add_argument(
        "--rows", type=int, default=40, help="how many rows to show (default: 40)"
    )

    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="A finance mart for subscription businesses."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all queries, with a line on each")
    describe_parser = subparsers.add_parser(
        "describe", help="tell what one query returns"
    )
    describe_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the command list"
    )

    run_parser = subparsers.add_parser(
        "run",
        parents=[warehouse_args, year_args, id_args, format_args],
        help="the daily run, or one step of it",
    )
    run_parser.set_defaults(act=_run)
    run_parser.add_argument("--step", choices=(*STEPS, ALL), default=ALL)
    run_parser.add_argument(
        "--delivery",
        help="the folder with the six CSV exports; needed by the extract step",
    )
    run_parser.add_argument(
        "--gate",
        action="store_true",
        help="build nothing downstream of a failing check",
    )
    run_parser.add_argument(
        "--keep-open-ended",
        action="store_true",
        help="count subscriptions without an end in MRR",
    )
    run_parser.add_argument(
        "--language-model",
        type=resolve_name,
        help="module:function that answers a prompt",
    )
    run_parser.add_argument(
        "--announce",
        type=resolve_name,
        help="module:function to be told how the run ended",
    )
    run_parser.add_argument(
        "--retry-wait-seconds",
        type=float,
        help="the pause before a failed step is tried again",
    )

    onboard_parser = subparsers.add_parser(
        "onboard",
        parents=[warehouse_args, year_args, id_args, format_args, output_args],
        help="load a delivery whose date layouts are unknown",
    )
    onboard_parser.set_defaults(act=_onboard)
    onboard_parser.add_argument(
        "--delivery", required=True, help="the folder with the six CSV exports"
    )

    audit_parser = subparsers.add_parser(
        "audit",
        parents=[warehouse_args, output_args],
        help="compare customer and subscription exports",
    )
    audit_parser.set_defaults(act=_audit)
    audit_parser.add_argument("old", help="the folder of the last exports")
    audit_parser.add_argument("new", help="the folder of the new exports")

    obsolete_parser = subparsers.add_parser(
        "obsolete",
        parents=[warehouse_args],
        help="list the files that no table needs any longer",
    )
    obsolete_parser.set_defaults(act=_obsolete)

    query_parser = subparsers.add_parser(
        "query",
        parents=[year_args, output_args],
        help="one query over feed tables or a warehouse",
    )
    query_parser.set_defaults(act=_query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the command list"
    )
    query_parser.add_argument(
        "--data-dir",
        required=True,
        help="a folder with a <table>.parquet per input, or a warehouse",
    )
    query_parser.add_argument(
        "--warehouse",
        dest="warehouse_dir",
        help="keep the tables that the query stores here",
    )
    query_parser.add_argument("--month", type=int, choices=range(1, 13), metavar="1-12")
    query_parser.add_argument("--quarter", type=int, choices=range(1, 5))
    query_parser.add_argument("--half", type=int, choices=(1, 2))
    query_parser.add_argument("--as-of", type=date.fromisoformat, metavar="YYYY-MM-DD")
    query_parser.add_argument(
        "--months-ahead", type=int, help="how far a monthly forecast reaches"
    )
    query_parser.add_argument(
        "--language-model",
        type=resolve_name,
        help="module:function that answers a prompt",
    )

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[warehouse_args, year_args, id_args],
        help="start or resume a streaming job",
    )
    stream_parser.set_defaults(act=_stream)
    stream_parser.add_argument("name", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="the folder with a subfolder of Parquet files per feed",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running with this pause, like '10 minutes' (default: catch up and stop)",
    )
    stream_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help=f"{CurrentMrr.name}: the day to state MRR for",
    )
    stream_parser.add_argument(
        "--data-dir",
        help=f"{CurrentMrr.name}: the feed tables with the export to start from",
    )

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[warehouse_args, output_args],
        help="Spark SQL over the daily run's tables and views",
    )
    sql_parser.set_defaults(act=_sql)
    sql_parser.add_argument("statement")
    return parser
