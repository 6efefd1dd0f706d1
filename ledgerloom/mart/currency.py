"""Conversion of sales from their invoice currency to USD. All rates are in USD per unit of local currency.

The rate tables have no declared key or size limit, so no broadcast hints are used: Spark broadcasts them
automatically when their files are small enough and uses a shuffle join otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerloom.functions.dates import date_key, month_start
from ledgerloom.functions.period import Period
from ledgerloom.operators.asof import join_asof
from ledgerloom.operators.joins import greatest_per_key
from ledgerloom.sources.scratch import materialize

_QUOTE_KEY = ["currency_key", "date_key"]


def at_current_rate(sales: DataFrame, currencies: DataFrame) -> DataFrame:
    """Convert each sale at the current rate, once per matching currency row. Drops sales in unknown currencies."""
    rates = currencies.select(
        "currency_key", col("code").alias("currency"), "usd_conv_rate"
    )
    return (
        _with_dimension_keys(sales)
        .join(rates, "currency_key")
        .select(
            "transaction_key",
            "customer_key",
            "date_key",
            "total_local_currency",
            "currency",
            "usd_conv_rate",
            _amount_in_usd().alias("total_usd_equivalent"),
            "country",
        )
    )


def at_same_day_rate(sales: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert each sale once per rate quoted on its transaction date. Drops sales with no same-day quote."""
    return (
        _with_dimension_keys(sales)
        .join(fx_rates, _QUOTE_KEY)
        .select(
            "transaction_key",
            "date_key",
            "total_local_currency",
            "usd_conv_rate",
            _amount_in_usd().alias("total_usd"),
        )
    )


def rates_in_force(sales: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return the as-of rate for each currency and date in `sales`. See `get_rates_as_of`."""
    return get_rates_as_of(_with_dimension_keys(sales).select(_QUOTE_KEY), fx_rates)


def get_rates_as_of(lookup_keys: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return the latest rate and its `rate_date_key` as of each (currency key, date key) pair in `lookup_keys`.

    If a date has multiple quotes, the last one published is used.
    """
    valid_quotes = fx_rates.dropna(subset=[*_QUOTE_KEY, "usd_conv_rate"])
    latest_quotes = greatest_per_key(
        valid_quotes, _QUOTE_KEY, ["conv_rate_key", "usd_conv_rate"]
    )
    quotes = latest_quotes.select(
        *_QUOTE_KEY, col("date_key").alias("rate_date_key"), "usd_conv_rate"
    )
    distinct_keys = lookup_keys.toDF(*_QUOTE_KEY).dropna().distinct()
    return materialize(join_asof(distinct_keys, quotes, *_QUOTE_KEY), "rates-in-force")


def get_current_rates(currencies: DataFrame) -> DataFrame:
    """Return the most recently updated rate for each currency, breaking ties by the highest rate."""
    rates = currencies.select(
        "currency_key", "last_updated_at", "usd_conv_rate"
    ).dropna(subset=["usd_conv_rate"])
    return greatest_per_key(
        rates, ["currency_key"], ["last_updated_at", "usd_conv_rate"]
    ).drop("last_updated_at")


def convert_at_latest_known_rate(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each sale exactly once using rates from `rates_in_force`. `converted_usd` is null if there is no rate."""
    return (
        _with_dimension_keys(sales)
        .join(rates, _QUOTE_KEY, "left")
        .select(
            "transaction_id",
            *_QUOTE_KEY,
            "total_local_currency",
            "rate_date_key",
            "usd_conv_rate",
            _amount_in_usd().alias("converted_usd"),
        )
    )


def revalue_revenue(
    sales: DataFrame, currencies: DataFrame, period: Period
) -> DataFrame:
    """Aggregate revenue by month and currency, both as booked and revalued at the current rate."""
    exposure = (
        sales.filter(period.holds("transaction_date"))
        .filter(
            col("currency_key").isNotNull() & col("total_local_currency").isNotNull()
        )
        .groupBy(month_start("transaction_date").alias("month_start"), "currency_key")
        .agg(
            count("*").alias("sales"),
            F.sum("total_local_currency").alias("local_total"),
            F.sum("total_usd").alias("booked_usd"),
        )
    )
    revalued = col("local_total") * col("usd_conv_rate")
    return exposure.join(get_current_rates(currencies), "currency_key", "left").select(
        *exposure.columns,
        revalued.alias("revalued_usd"),
        (revalued / col("booked_usd")).alias("ratio"),
    )


def _with_dimension_keys(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "transaction_key": col("transaction_id").cast("string"),
            "customer_key": col("customer_id").cast("string"),
            "date_key": date_key("transaction_date"),
        }
    )


def _amount_in_usd() -> Column:
    return col("total_local_currency") * col("usd_conv_rate")
