"""Headcount and payroll over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, when

from ledgerloom.functions.period import Period


def monthly_payroll(employees: DataFrame, period: Period) -> DataFrame:
    """Aggregate headcount, hires and salaries by month, country and area.

    Employees count at full salary from their hire month onward. The feed lists only current staff, so
    attrition is not captured. Hires are pre-aggregated into monthly cohorts, then exploded across later months.
    """
    hire_cohorts = (
        employees.filter(col("hire_date") <= period.last_day)
        .groupBy("country", "area", period.month_of("hire_date").alias("hired_in"))
        .agg(count("*").alias("people"), F.sum("salary_usd").alias("salaries"))
    )
    is_hire_month = col("month") == col("hired_in")
    return (
        hire_cohorts.withColumn(
            "month", explode(period.month_numbers_from(col("hired_in")))
        )
        .groupBy(period.month_start("month").alias("month_start"), "country", "area")
        .agg(
            F.sum("people").alias("headcount"),
            F.sum(when(is_hire_month, col("people")).otherwise(0)).alias("hires"),
            F.sum("salaries").alias("payroll_usd"),
        )
    )
