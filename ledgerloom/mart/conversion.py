"""Fact tables with USD conversion columns, and realised FX gains and losses between a sale and its payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
)

from ledgerloom.concurrency import run_in_parallel
from ledgerloom.functions.dates import date_key, month_from_key, year_from_key
from ledgerloom.functions.period import Period
from ledgerloom.mart.currency import get_current_rates, get_rates_as_of
from ledgerloom.mart.staging import stage_booked
from ledgerloom.mart.star import FACT_PAYMENTS, FACT_TRANSACTIONS, StarTable
from ledgerloom.operators.joins import join_skewed, union_all
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Warehouse

CONVERTED_REVENUE_TABLE = "monthly_converted_revenue"

LOCAL_AMOUNT_COLUMNS = ("currency_key", "total_local_currency")
CONVERSION_COLUMNS = (
    *LOCAL_AMOUNT_COLUMNS,
    "applied_conv_rate",
    "rate_source",
    "total_usd_normalized",
)


def with_remittance(payments: DataFrame, remittances: DataFrame) -> DataFrame:
    """Add each payment's remittance currency and local amount, or nulls if it has no remittance.

    Assumes that remittances with the same payment id are exact duplicates.
    """
    deduplicated = remittances.groupBy("payment_id").agg(
        *[F.max(name).alias(name) for name in LOCAL_AMOUNT_COLUMNS]
    )
    return join_skewed(payments, deduplicated, ["payment_id"], "left")


def with_usd_conversion(
    fact: DataFrame, date_key_col: str, fx_rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Add the remaining `CONVERSION_COLUMNS` to a materialized fact table that has `LOCAL_AMOUNT_COLUMNS`.

    Uses the latest rate as of `date_key_col` (`historical`), falling back to the currency's current rate (`current`).
    """
    join_keys = ["currency_key", date_key_col]
    historical_rates = get_rates_as_of(fact.select(join_keys), fx_rates).selectExpr(
        "currency_key", f"date_key AS {date_key_col}", "usd_conv_rate"
    )
    current_rates = get_current_rates(currencies).withColumnRenamed(
        "usd_conv_rate", "current"
    )
    joined = join_skewed(
        fact.join(historical_rates, join_keys, "left"),
        current_rates,
        ["currency_key"],
        "left",
    )
    rate = coalesce("usd_conv_rate", "current")
    rate_source = when(isnotnull("usd_conv_rate"), "historical").when(
        isnotnull("current"), "current"
    )
    return joined.select(
        *fact.columns,
        rate.alias("applied_conv_rate"),
        rate_source.alias("rate_source"),
        (col("total_local_currency") * rate).alias("total_usd_normalized"),
    )


def store_converted_facts(
    sales: DataFrame,
    payments: DataFrame,
    fx_rates: DataFrame,
    currencies: DataFrame,
    warehouse: Warehouse,
) -> list[DataFrame]:
    """Overwrite `fact_transactions_converted` and `fact_payments_converted`, and return the written tables.

    `sales` and `payments` are cleaned feed rows with `LOCAL_AMOUNT_COLUMNS`. The base fact tables are not modified.
    """

    def write_converted_fact(table: StarTable, cleaned: DataFrame) -> DataFrame:
        fact = materialize(
            table.from_staged(stage_booked(cleaned, table.feed), *LOCAL_AMOUNT_COLUMNS),
            table.name,
        )
        converted = with_usd_conversion(fact, table.booking_day, fx_rates, currencies)
        return warehouse.write(f"{table.name}_converted", converted, table.booking_day)

    return run_in_parallel(
        warehouse.spark,
        lambda: write_converted_fact(FACT_TRANSACTIONS, sales),
        lambda: write_converted_fact(FACT_PAYMENTS, payments),
    )


def aggregate_converted_revenue(
    converted_sales: DataFrame, period: Period
) -> DataFrame:
    """Aggregate sales count, normalised USD revenue and unconverted sales count by month and country."""
    return (
        converted_sales.filter(period.holds_key("date_key"))
        .groupBy(
            year_from_key("date_key").alias("anio"),
            month_from_key("date_key").alias("mes"),
            col("country").alias("pais"),
        )
        .agg(
            count("*").alias("total_transacciones"),
            F.sum("total_usd_normalized").alias("ingresos_usd"),
            count_if(isnull("total_usd_normalized")).alias("unconverted"),
        )
    )


def compute_realised_fx_gains(
    sales: DataFrame, payments: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Compute each payment's FX gain in USD since the earliest sale with the same transaction id and currency.

    `payments` must have the columns added by `with_remittance`.
    """
    join_keys = ["transaction_id", "currency_key"]
    sale_dates = sales.groupBy(*join_keys).agg(
        F.min("transaction_date").alias("sale_date")
    )
    joined = join_skewed(payments, sale_dates, join_keys, "left")
    df = materialize(
        joined.select(
            "payment_id",
            "transaction_id",
            *LOCAL_AMOUNT_COLUMNS,
            "sale_date",
            "payment_date",
        ),
        "paid",
    )

    rate_date_cols = {"sale_rate": "sale_date", "payment_rate": "payment_date"}
    lookup_keys = union_all(
        df.select("currency_key", date_key(date_col).alias("date_key"))
        for date_col in rate_date_cols.values()
    )
    rates = get_rates_as_of(lookup_keys, fx_rates)
    for rate_col, date_col in rate_date_cols.items():
        with_rate = df.withColumn("date_key", date_key(date_col)).join(
            rates, ["currency_key", "date_key"], "left"
        )
        df = with_rate.select(*df.columns, col("usd_conv_rate").alias(rate_col))
    return df.withColumn(
        "fx_result_usd", expr("total_local_currency * (payment_rate - sale_rate)")
    )
