"""Render the report as plain-text chunks that a person or language model can read one at a time."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    format_number,
    format_string,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    when,
)

from ledgerloom.analysis.outlook import MRR, REVENUE, SPEND
from ledgerloom.operators.ordered import prepare_ordered_scan

# Maximum number of items per chunk. Longer reports are split into more chunks.
ITEMS_PER_PART = 200

_NAME_WIDTH, _CELL_WIDTH = 24, 20

SERIES_TITLES = {REVENUE: "Revenue", SPEND: "Spend", MRR: "MRR"}

# Maps each report section to its table title and the column header for each metric.
_SECTION_TABLES = {
    "records": ("Monthly view", {"rows": "Rows"}),
    "category": (
        "Spend by category",
        {"total": "USD", "pct": "Share %", "transacciones": "Country-months"},
    ),
    "plan": (
        "MRR by plan",
        {
            "mrr_total": "USD, all months",
            "pct": "Share %",
            "suscripciones": "Subscription-months",
        },
    ),
    "trend": (
        "Monthly trend",
        {
            "n_periodos": "Months",
            "media_mensual": "Mean USD",
            "min_mensual": "Lowest USD",
            "max_mensual": "Highest USD",
            "cambio_total_pct": "Change %",
            "volatilidad_pct": "Volatility %",
        },
    ),
    "forecast": (
        "Forecast",
        {
            "ingresos_forecast": "Revenue USD",
            "gastos_forecast": "Spend USD",
            "margen_usd": "Margin USD",
            "margen_pct": "Margin %",
            "mrr_forecast": "MRR USD",
        },
    ),
}

# Sections with one item per distinct label in the data.
_SHARE_SECTIONS = ("category", "plan")

# A section's values, keyed by item and then by metric.
MetricsByItem = dict[str, dict[str, float | None]]


def render_report_chunks(report_df: DataFrame) -> DataFrame:
    """Render all report items, largest first, into `text` chunks numbered from 1.

    Each chunk has one table per section it covers. Short sections are sorted first so they share the first chunk.
    """
    section_order = array_position(
        lit(sorted(_SECTION_TABLES, key=lambda section: section in _SHARE_SECTIONS)),
        col("section"),
    )
    items_df = _group_metrics_by_item(report_df).withColumns(
        {"order": section_order, "smallness": -col("size")}
    )
    numbered_df = (
        prepare_ordered_scan(items_df, ["order", "smallness", "item"])
        .with_running_totals(number=lit(1))
        .rows()
    )
    lines_df = numbered_df.select(
        ceil(col("number") / ITEMS_PER_PART).alias("part"),
        "number",
        _value_for_section(
            {
                name: lit(_format_header(*table))
                for name, table in _SECTION_TABLES.items()
            }
        ).alias("heading"),
        _value_for_section(
            {
                name: _format_row(headers)
                for name, (_, headers) in _SECTION_TABLES.items()
            }
        ).alias("text"),
    )
    tables_df = lines_df.groupBy("part", "heading").agg(
        concat_ws("\n", "heading", _concat_ordered_text("\n")).alias("text"),
        F.min("number").alias("number"),
    )
    return tables_df.groupBy("part").agg(_concat_ordered_text("\n\n").alias("text"))


def collect_key_metrics(report_df: DataFrame) -> dict[str, MetricsByItem]:
    """Collect the small set of inputs for rule-based findings: trends, forecasts, and the top category and plan."""
    rank = row_number().over(
        Window.partitionBy("section").orderBy(desc("size"), "item")
    )
    items_df = _group_metrics_by_item(report_df)
    is_share = col("section").isin(*_SHARE_SECTIONS)
    top_items_df = (
        items_df.filter(is_share)
        .withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank")
    )
    key_metrics = {section: {} for section in _SECTION_TABLES}
    for row in sorted(
        items_df.filter(~is_share).union(top_items_df).collect(),
        key=lambda row: row.item,
    ):
        key_metrics[row.section][row.item] = row.metrics
    return key_metrics


def _group_metrics_by_item(report_df: DataFrame) -> DataFrame:
    item_total = F.max(when(col("metric").isin("total", "mrr_total"), col("value")))
    return report_df.groupBy("section", "item").agg(
        item_total.alias("size"),
        map_from_entries(collect_list(struct("metric", "value"))).alias("metrics"),
    )


def _value_for_section(values: Mapping[str, Column]) -> Column:
    return coalesce(
        *[when(col("section") == section, value) for section, value in values.items()]
    )


def _concat_ordered_text(separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct("number", "text"))).getField("text"), separator
    )


def _row_format(num_cells: int) -> str:
    return f"%-{_NAME_WIDTH}s" + f" %{_CELL_WIDTH}s" * num_cells


def _format_header(title: str, headers: Mapping[str, str]) -> str:
    return _row_format(len(headers)) % (title, *headers.values())


def _format_row(headers: Mapping[str, str]) -> Column:
    titles = [
        when(col("item") == item, title)
        for item, title in {**SERIES_TITLES, "": "(blank)"}.items()
    ]
    cells = [
        format_number(
            col("metrics")[metric], 2 if "USD" in header or "%" in header else 0
        )
        for metric, header in headers.items()
    ]
    filled_cells = [coalesce(cell, lit("unknown")) for cell in cells]
    return format_string(
        _row_format(len(headers)), coalesce(*titles, "item"), *filled_cells
    )
