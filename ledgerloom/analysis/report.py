"""The financial report: all analysis results in a single long-format table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, date_format, lit
from pyspark.sql.types import NumericType

from ledgerloom.analysis import outlook
from ledgerloom.analysis.outlook import MonthlyViews
from ledgerloom.operators.joins import union_all


def financial_report(views: MonthlyViews) -> DataFrame:
    """Build the report with one `value` per `section`, `item` and `metric`.

    The sections are `records` (row count per view), `category`, `plan`, `trend` and `forecast`.
    """
    totals_df = views.monthly_totals()
    row_counts_df = union_all(
        view.agg(lit(name).alias("series"), count("*").alias("rows"))
        for name, view in views.by_series().items()
    )
    return union_all(
        [
            _unpivot_section("records", row_counts_df, col("series")),
            _unpivot_section(
                "category",
                outlook.compute_category_shares(views.expenses),
                col("category"),
            ),
            _unpivot_section(
                "plan", outlook.compute_plan_shares(views.mrr), col("plan")
            ),
            _unpivot_section(
                "trend", outlook.compute_trend_statistics(totals_df), col("series")
            ),
            _unpivot_section(
                "forecast",
                outlook.projected_margin(totals_df),
                date_format("periodo", "yyyy-MM"),
            ),
        ]
    )


def _unpivot_section(section: str, df: DataFrame, item_col: Column) -> DataFrame:
    metric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    wide_df = df.select(
        lit(section).alias("section"),
        item_col.alias("item"),
        *[col(metric).cast("double") for metric in metric_cols]
    )
    return wide_df.unpivot(["section", "item"], metric_cols, "metric", "value")
