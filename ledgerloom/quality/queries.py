"""Data quality reports over a directory of feed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.books import Books
from ledgerloom.concurrency import parallel_map
from ledgerloom.functions.period import REPORTING_PERIOD, Period
from ledgerloom.mart import star
from ledgerloom.operators.joins import union_all
from ledgerloom.quality import checks, consistency, csv_lines, profiling
from ledgerloom.quality.expectations import RAW_CHECKS, STAR_CHECKS
from ledgerloom.quality.screening import find_failing_rows
from ledgerloom.quality.validation import load_raw_table, apply_ingest_rules
from ledgerloom.sources.feeds import (
    EXPENSE_CSV_LINES,
    EXPENSES,
    FEEDS,
    PAYMENTS,
    TRANSACTIONS,
)
from ledgerloom.sources.warehouse import Warehouse


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in the six source feeds.

    Returns one row per table and column, with row and null counts. A day-over-day spike usually means that an
    export has changed.
    """
    feeds = Books(spark, data_dir)
    return union_all(
        profiling.count_nulls(feeds.delivered(feed), feed) for feed in FEEDS
    )


def date_coercion_report(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Report the values lost when date strings are parsed.

    Returns one row per date column, counting the distinct rows that are missing, unparseable, parsed and outside
    the calendar, with the earliest and latest date. Only parsed dates within the calendar appear in the
    monthly views.
    """
    feeds = Books(spark, data_dir)
    return union_all(
        profiling.profile_date_parsing(feeds.delivered(feed), feed, period)
        for feed in FEEDS
    )


def validate_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the ingest rules to the transactions feed and overwrite its raw table.

    Rows are deduplicated and dates parsed. If an amount column contains a negative value, rows that are negative
    or null in that column are dropped. The validation results are logged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_raw_table(
        Books(spark, data_dir).delivered(TRANSACTIONS), TRANSACTIONS, warehouse
    )
    return warehouse.read(TRANSACTIONS.name)


def feed_reconciliation(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reconcile reported row counts and amounts with the transaction, payment and expense feeds.

    Returns one row per feed and outcome: reported, or the first rejection reason. Rejected rows overwrite a
    quarantine table per feed, for the data owners to correct.
    """
    feeds = Books(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return union_all(
        parallel_map(
            spark,
            (TRANSACTIONS, PAYMENTS, EXPENSES),
            lambda feed: profiling.reconcile_feed(
                feeds.delivered(feed), feed, period, warehouse
            ),
        )
    )


def parse_expense_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the branch offices' expense files into typed rows.

    Returns one row per data line, with its outcome and, if that is `ok`, its values. Valid lines overwrite
    `branch_expenses`; the others are quarantined with their file, line number and text.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines_df = Books(spark, data_dir).delivered(EXPENSE_CSV_LINES)
    parsed_df, quarantine_df = csv_lines.load_expense_lines(lines_df, warehouse)
    outcomes_df = union_all(
        [parsed_df.withColumn("outcome", lit(csv_lines.OK)), quarantine_df]
    )
    return outcomes_df.select("line_id", "outcome", *csv_lines.EXPENSE_COLUMNS)


def check_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw tables have unique IDs and no nulls in required columns.

    Returns one row per declared check, including passing ones, evaluated after the ingest rules. The quality
    gate runs the same checks before staging.
    """
    feeds = Books(spark, data_dir)
    raw_tables = parallel_map(
        spark,
        FEEDS,
        lambda feed: (feed.name, apply_ingest_rules(feeds.delivered(feed), feed)),
    )
    return checks.run_checks(dict(raw_tables), RAW_CHECKS).select(
        "table_name", "column_name", "check_name", "failures"
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the dimension and fact tables.

    Returns one row per table and duplicate key, with its row count. A duplicate dimension key fans out the fact
    rows joined to it.
    """
    feeds = Books(spark, data_dir)
    tables = dict(
        parallel_map(
            spark, star.TABLES, lambda table: (table.name, table.keys_from_books(feeds))
        )
    )
    duplicates_df = checks.offending_values(
        tables, checks.filter_by_kind(STAR_CHECKS, checks.UNIQUE)
    )
    return duplicates_df.select(
        "table_name", col("value").alias("key_value"), "occurrences"
    )


def check_not_null(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count nulls in the required columns of the dimension and fact tables.

    Returns one row per declared check, including passing ones. Each fact's failing rows overwrite the table
    `not_null_failures_<fact>`.
    """
    results_df = _run_row_level_checks(
        Books(spark, data_dir),
        checks.NOT_NULL,
        REPORTING_PERIOD,
        Warehouse(spark, warehouse_dir),
    )
    return results_df.select("table_name", "column_name", "failures")


def check_relationships(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Check for fact rows with orphaned date or customer keys, which joins would silently drop.

    Returns one row per declared relationship, with counts of failing rows and distinct missing keys. Each fact's
    failing rows overwrite the table `relationships_failures_<fact>`.
    """
    results_df = _run_row_level_checks(
        Books(spark, data_dir),
        checks.RELATIONSHIP,
        period,
        Warehouse(spark, warehouse_dir),
    )
    return results_df.drop("check_name", "offending_rows").withColumnRenamed(
        "offending_values", "missing_values"
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only by an accent or a stray tab and so split a group in reports.

    Returns one row per column and variant, with its row count and the more frequent label that was probably
    intended.
    """
    feeds = Books(spark, data_dir)
    return consistency.find_label_variants(
        {feed: feeds.delivered(feed) for feed in FEEDS}
    )


def sale_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose total differs from quantity times unit price by more than a cent.

    Returns one row per mismatched sale. Revenue is reported from the total, so each mismatch is a discount,
    surcharge or error that needs explaining.
    """
    return consistency.find_mismatched_totals(Books(spark, data_dir).sales())


def _run_row_level_checks(
    feeds: Books, kind: str, period: Period, warehouse: Warehouse
) -> DataFrame:
    """Run the star schema's row-level checks of the given kind and write each fact's failing rows."""
    selected_checks = checks.filter_by_kind(STAR_CHECKS, kind)
    dimensions = {table.name: table.from_books(feeds) for table in star.DIMENSIONS}
    dimensions[star.CALENDAR_TABLE] = star.dim_calendar(feeds.spark, period)

    def write_failures(fact: star.StarTable) -> tuple[str, DataFrame]:
        failing_df = find_failing_rows(
            feeds.delivered(fact.feed), fact, selected_checks, dimensions
        )
        return fact.name, warehouse.write(f"{kind}_failures_{fact.name}", failing_df)

    return checks.run_checks(
        dimensions | dict(parallel_map(feeds.spark, star.FACTS, write_failures)),
        selected_checks,
    )
