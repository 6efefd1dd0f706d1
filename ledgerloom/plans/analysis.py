"""Analysis job: build the financial report, monthly outlook and narrative from the published views."""

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.analysis import outlook
from ledgerloom.analysis.briefing import render_report_chunks
from ledgerloom.analysis.narrative import LanguageModel, generate_narrative
from ledgerloom.analysis.report import financial_report
from ledgerloom.concurrency import parallel_map
from ledgerloom.functions.period import REPORTING_PERIOD, Days
from ledgerloom.mart.star import CALENDAR_TABLE
from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.tables import create_small_df
from ledgerloom.sources.warehouse import Warehouse

REPORT = "financial_report"
OUTLOOK = "monthly_outlook"
BRIEFING = "financial_briefing"
NARRATIVE = "financial_narrative"
REPORT_TEXT_FILE = "financial_report.txt"


def run_analysis(warehouse: Warehouse, model: LanguageModel | None = None) -> None:
    """Overwrite the report, outlook and narrative. Nothing is written if a view cannot be read."""
    views = read_views(warehouse)
    period = Days(
        *warehouse.read(CALENDAR_TABLE)
        .select(F.min("date_day"), F.max("date_day"))
        .first()
    )
    report_df, _ = parallel_map(
        warehouse.spark,
        (write_report, write_outlook),
        lambda write: write(views, warehouse),
    )
    write_narrative(report_df, warehouse, model, period)


def read_views(warehouse: Warehouse) -> outlook.MonthlyViews:
    """Read the published views. Raises `UnreadableTableError` with the view's name if one is missing or corrupt."""
    return outlook.MonthlyViews(
        *map(warehouse.read, ("monthly_revenue", "monthly_expenses", "monthly_mrr"))
    )


def write_report(views: outlook.MonthlyViews, warehouse: Warehouse) -> DataFrame:
    return warehouse.write(REPORT, financial_report(views))


def write_outlook(views: outlook.MonthlyViews, warehouse: Warehouse) -> DataFrame:
    return warehouse.write(
        OUTLOOK, outlook.build_actuals_and_forecasts(views.monthly_totals())
    )


def write_narrative(
    report_df: DataFrame,
    warehouse: Warehouse,
    model: LanguageModel | None = None,
    period: Days = REPORTING_PERIOD,
) -> DataFrame:
    """Write the rendered report and its narrative as tables, and combine them in a human-readable text file."""
    briefing_df = warehouse.write(BRIEFING, render_report_chunks(report_df))

    def iter_chunks() -> Iterator[str]:
        for row in briefing_df.orderBy("part").toLocalIterator():
            yield row.text

    now = datetime.now(timezone.utc)
    title = f"Financial report for {period.first_day} to {period.last_day}, made on {now:%Y-%m-%d at %H:%M} UTC"
    narrative = generate_narrative(report_df, title, iter_chunks(), model)
    sections = (f"{text}\n\n" for text in chain([title], iter_chunks()))
    HadoopFiles(warehouse.spark).write_text(
        warehouse.path(REPORT_TEXT_FILE), chain(sections, [narrative.as_text()])
    )
    rows = [
        (position, point.kind, point.text, narrative.author)
        for position, point in enumerate(narrative.points, 1)
    ]
    schema = "position int, kind string, text string, author string"
    return warehouse.write(NARRATIVE, create_small_df(warehouse.spark, rows, schema))
