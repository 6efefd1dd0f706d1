"""Share breakdowns, trends and forecasts computed from the revenue, expense and MRR views."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.money import round_half_even
from ledgerloom.functions.period import Period
from ledgerloom.operators import series
from ledgerloom.operators.joins import union_all

REVENUE, SPEND, MRR = "ingresos", "gastos", "mrr"


@dataclass(frozen=True)
class MonthlyViews:
    """The three monthly views used as inputs to the analysis."""

    revenue: DataFrame
    expenses: DataFrame
    mrr: DataFrame

    def by_series(self) -> dict[str, DataFrame]:
        return {SPEND: self.expenses, REVENUE: self.revenue, MRR: self.mrr}

    def monthly_totals(self) -> DataFrame:
        """Return the monthly totals of all three views in one DataFrame, labeled by `series`.

        With only three rows per month, the result fits in one partition, which avoids downstream shuffles.
        """
        return aggregate_monthly_series(self.by_series()).coalesce(1)


def aggregate_monthly_series(
    views: Mapping[str, DataFrame], *group_cols: str
) -> DataFrame:
    """Sum each named view's `<name>_usd` column by month and `group_cols`."""
    combined_df = union_all(
        view.selectExpr(
            f"'{name}' AS series",
            *group_cols,
            "make_date(anio, mes, 1) AS periodo",
            f"{name}_usd AS value_usd",
        )
        for name, view in views.items()
    )
    return combined_df.groupBy("series", *group_cols, "periodo").agg(
        F.sum("value_usd").alias("value_usd")
    )


def compute_category_shares(expense_view: DataFrame) -> DataFrame:
    """Compute spend and share of total per category. `transacciones` counts view rows, not individual expenses."""
    totals_df = (
        expense_view.filter(col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("gastos_usd").alias("total"), count("*").alias("transacciones"))
    )
    return series.with_share(totals_df, "total")


def compute_plan_shares(mrr_view: DataFrame) -> DataFrame:
    """Compute each plan's MRR across all months and its share of total. `suscripciones` counts subscription-months."""
    totals_df = (
        mrr_view.filter(col("plan").isNotNull())
        .groupBy("plan")
        .agg(
            F.sum("mrr_usd").alias("mrr_total"),
            F.sum("total_suscripciones").alias("suscripciones"),
        )
    )
    return series.with_share(totals_df, "mrr_total")


def compute_trend_statistics(totals_df: DataFrame) -> DataFrame:
    """Compute the level, total change and volatility of each series."""
    return series.trend(totals_df, ["series"])


def forecasts(
    totals_df: DataFrame, months_ahead: int = series.MONTHS_AHEAD
) -> DataFrame:
    """Return a linear forecast for each series, rounded to cents."""
    forecast_df = series.linear_forecast(totals_df, ["series"], months_ahead)
    return forecast_df.withColumn("forecast_usd", round_half_even("forecast_usd", 2))


def build_actuals_and_forecasts(totals_df: DataFrame) -> DataFrame:
    """Union each series' monthly actuals with its forecast, labeled by `kind`."""
    return union_all(
        df.select(
            "series",
            "periodo",
            lit(kind).alias("kind"),
            col(value_col).alias("value_usd"),
        )
        for df, kind, value_col in (
            (totals_df, "actual", "value_usd"),
            (forecasts(totals_df), "forecast", "forecast_usd"),
        )
    )


def projected_margin(
    totals_df: DataFrame, months_ahead: int = series.MONTHS_AHEAD
) -> DataFrame:
    """Compute forecast revenue minus forecast spend for each month with a revenue forecast."""
    revenue = col("ingresos_forecast")
    return (
        _pivot_forecasts(
            forecasts(totals_df, months_ahead), ["periodo"], [REVENUE, SPEND, MRR]
        )
        .withColumn("margen_usd", round_half_even(revenue - col("gastos_forecast"), 2))
        .withColumn(
            "margen_pct",
            round_half_even(series.percent(col("margen_usd"), revenue, if_zero=0.0), 1),
        )
    )


def projected_margin_by_country(
    revenue_view: DataFrame,
    expense_view: DataFrame,
    months_ahead: int = series.MONTHS_AHEAD,
) -> DataFrame:
    """Compute the unrounded projected margin per non-null country, forecasting each series from its own last month."""
    totals_df = aggregate_monthly_series(
        {REVENUE: revenue_view, SPEND: expense_view}, "pais"
    )
    forecast_df = series.linear_forecast(
        totals_df.filter(col("pais").isNotNull()), ["series", "pais"], months_ahead
    )
    return _pivot_forecasts(
        forecast_df, ["pais", "periodo"], [REVENUE, SPEND]
    ).withColumn("margen_usd", col("ingresos_forecast") - col("gastos_forecast"))


def backtest_revenue_forecast(
    revenue_view: DataFrame, period: Period, months_ahead: int = series.MONTHS_AHEAD
) -> DataFrame:
    """Backtest the revenue forecast, comparing its mean absolute error with a naive last-value baseline.

    Months without sales count as 0. Months after the period have no known actuals and are excluded.
    """
    monthly_df = aggregate_monthly_series(
        {REVENUE: revenue_view.filter(col("pais").isNotNull())}, "pais"
    )
    monthly_df = monthly_df.select(col("pais").alias("country"), "periodo", "value_usd")
    actuals_df = monthly_df.select(
        "country", col("periodo").alias("target"), col("value_usd").alias("actual")
    )
    actual = coalesce("actual", lit(0.0))
    return (
        series.backtest_forecasts(monthly_df, ["country"], months_ahead)
        .filter(period.holds("target"))
        .join(actuals_df, ["country", "target"], "left")
        .groupBy("country", "horizon")
        .agg(
            count("*").cast("int").alias("forecasts"),
            avg(F.abs(col("forecast_usd") - actual)).alias("mae_usd"),
            avg(F.abs(col("value_usd") - actual)).alias("naive_mae_usd"),
        )
    )


def forecast_revenue_per_customer(
    sales_df: DataFrame, period: Period, months_ahead: int = series.MONTHS_AHEAD
) -> DataFrame:
    """Return a linear forecast of each customer's monthly revenue."""
    monthly_df = (
        sales_df.filter(
            period.holds("transaction_date") & col("customer_id").isNotNull()
        )
        .groupBy("customer_id", month_start("transaction_date").alias("periodo"))
        .agg(F.sum("total_usd").alias("value_usd"))
    )
    return series.linear_forecast(monthly_df, ["customer_id"], months_ahead)


def _pivot_forecasts(
    forecast_df: DataFrame, group_cols: list[str], series_names: list[str]
) -> DataFrame:
    agg_exprs = [
        F.max(when(col("series") == name, col("forecast_usd"))).alias(
            f"{name}_forecast"
        )
        for name in series_names
    ]
    return (
        forecast_df.groupBy(*group_cols)
        .agg(*agg_exprs)
        .filter(col(f"{REVENUE}_forecast").isNotNull())
    )
