"""Share, trend and forecast queries that run directly against a directory of feed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ledgerloom.analysis import bridge, outlook
from ledgerloom.books import Books
from ledgerloom.functions.period import REPORTING_PERIOD, Days, Period
from ledgerloom.mart.queries import monthly_expenses, monthly_mrr, monthly_revenue
from ledgerloom.operators.series import MONTHS_AHEAD


def expense_share_by_category(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return spend per category and its percentage of the total.

    One row per non-null category. `transacciones` counts the category's rows in the monthly expense view, not
    individual expenses.
    """
    return outlook.compute_category_shares(
        monthly_expenses(spark, data_dir, period)
    ).orderBy(desc("total"), "category")


def mrr_share_by_plan(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each plan's MRR summed across months and its percentage of the total.

    One row per non-null plan. `suscripciones` counts a subscription once for each month it is active.
    """
    return outlook.compute_plan_shares(monthly_mrr(spark, data_dir, period)).orderBy(
        desc("mrr_total"), "plan"
    )


def monthly_series(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return company-wide revenue, spend and MRR by month.

    One row per series and month with data. This is the input to the trend and forecast queries.
    """
    views = (
        build_view(spark, data_dir, period)
        for build_view in (monthly_revenue, monthly_expenses, monthly_mrr)
    )
    return outlook.MonthlyViews(*views).monthly_totals()


def monthly_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    months_ahead: int = MONTHS_AHEAD,
) -> DataFrame:
    """Return linear forecasts of revenue, spend and MRR.

    One row per series and month after that series' last observation, rounded to cents and floored at zero. A series
    requires at least three months of data.
    """
    return outlook.forecasts(monthly_series(spark, data_dir, period), months_ahead)


def trend_statistics(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return trend statistics for revenue, spend and MRR.

    One row per series with at least two months of data: mean, min, max, percent change from first to last month,
    and volatility, which indicates forecast reliability.
    """
    return outlook.compute_trend_statistics(monthly_series(spark, data_dir, period))


def projected_margin(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    months_ahead: int = MONTHS_AHEAD,
) -> DataFrame:
    """Project the margin from linear revenue and spend forecasts, three months ahead by default.

    One row per month with a revenue forecast, including the spend and MRR forecasts and the margin in USD
    and as a percentage.
    """
    return outlook.projected_margin(
        monthly_series(spark, data_dir, period), months_ahead
    )


def projected_margin_by_country(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    months_ahead: int = MONTHS_AHEAD,
) -> DataFrame:
    """Project the margin for each country, three months ahead by default.

    One row per non-null country and month with a revenue forecast. Each series is extrapolated from its own last
    month, so the margin is null where the two forecasts don't overlap.
    """
    return outlook.projected_margin_by_country(
        monthly_revenue(spark, data_dir, period),
        monthly_expenses(spark, data_dir, period),
        months_ahead,
    )


def customer_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    months_ahead: int = MONTHS_AHEAD,
) -> DataFrame:
    """Forecast revenue for each customer, three months ahead by default.

    One row per forecast month for each customer with purchases in at least three months. Helps account managers
    identify declining accounts.
    """
    return outlook.forecast_revenue_per_customer(
        Books(spark, data_dir).sales(period), period, months_ahead
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    months_ahead: int = MONTHS_AHEAD,
) -> DataFrame:
    """Backtest the linear revenue forecast against a naive last-value baseline.

    One row per country and horizon, with each method's mean absolute error using every historical month as a
    forecast origin.
    """
    return outlook.backtest_revenue_forecast(
        monthly_revenue(spark, data_dir, period), period, months_ahead
    )


def revenue_bridge(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Break down the month-over-month change in revenue.

    One row per month, reconciling prior-month revenue to current revenue through the effects of volume,
    price, new products and dropped products.
    """
    extended_period = Days(period.months_before(1)[0], period.last_day)
    return bridge.compute_price_volume_bridge(
        Books(spark, data_dir).sales(extended_period), period
    )
