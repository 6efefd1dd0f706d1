"""Common management KPIs, computed from the reporting views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from ledgerloom.functions.money import to_decimal_amount, round_cents


def mrr_of_month(mrr_view: DataFrame, year: int, month: int) -> DataFrame:
    """Return one row with the month's total MRR across all countries and plans, null if there is none."""
    return mrr_view.filter(_is_month(year, month)).agg(
        _month_label(year, month), F.sum("mrr_usd").alias("mrr_total_usd")
    )


def new_customers_of_quarter(
    new_customer_view: DataFrame, year: int, quarter: int
) -> DataFrame:
    """Return one row with the quarter's registration count, null if there are no registrations."""
    label = f"Q{quarter}"
    return new_customer_view.filter(
        (col("anio") == year) & (col("trimestre") == label)
    ).agg(
        lit(label).alias("trimestre"), F.sum("nuevos_clientes").alias("nuevos_clientes")
    )


def spend_of_half_year(
    expense_view: DataFrame, category: str, year: int, half: int
) -> DataFrame:
    """Return one row with a category's total spend for the given half-year, null if there is none."""
    in_half_year = (col("anio") == year) & col("mes").between(6 * half - 5, 6 * half)
    return expense_view.filter(in_half_year & (col("category") == category)).agg(
        lit(category).alias("categoria"), F.sum("gastos_usd").alias("total_gastos_usd")
    )


def free_cash_flow_of_month(
    cash_flow_view: DataFrame, year: int, month: int
) -> DataFrame:
    """Return the month's revenue, spend and free cash flow, or no rows if it has no sales or expenses."""
    return cash_flow_view.filter(_is_month(year, month)).select(
        _month_label(year, month), "ingresos_usd", "gastos_usd", "fcf_usd"
    )


def top_revenue_country(revenue_view: DataFrame, year: int) -> DataFrame:
    """Return the country with the year's highest revenue. Ties after rounding to cents are broken alphabetically."""
    return (
        revenue_view.filter(col("anio") == year)
        .groupBy("pais", "anio")
        .agg(F.sum("ingresos_usd").alias("total_ingresos"))
        .orderBy(round_cents("total_ingresos").desc(), col("pais").asc_nulls_last())
        .limit(1)
    )


def average_cac(cac_view: DataFrame, year: int) -> DataFrame:
    """Return the year's unweighted mean CAC across channels, rounded to whole dollars."""
    mean_cac = F.round(avg(to_decimal_amount(col("cac_usd")))).cast("double")
    return (
        cac_view.filter(col("anio") == year)
        .groupBy("anio")
        .agg(mean_cac.alias("cac_promedio_usd"))
    )


def _is_month(year: int, month: int) -> Column:
    return (col("anio") == year) & (col("mes") == month)


def _month_label(year: int, month: int) -> Column:
    return lit(f"{year:04d}-{month:02d}").alias("periodo")
