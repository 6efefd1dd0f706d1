"""Entry points that compute the mart's tables, views and KPIs directly from a directory of feed tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.books import Books
from ledgerloom.concurrency import run_in_parallel
from ledgerloom.functions.period import REPORTING_PERIOD, REPORTING_YEAR, Days, Period
from ledgerloom.mart import conversion, currency, pseudonyms, questions, star, views
from ledgerloom.mart.staging import stage_booked
from ledgerloom.operators.joins import union_all
from ledgerloom.sources.feeds import CURRENCIES, FX_RATES, PAYMENT_REMITTANCES
from ledgerloom.sources.warehouse import Warehouse

SECRET_ENV_VAR = "LEDGERLOOM_PSEUDONYM_SECRET"

# Insecure placeholder, used only for trial runs, whose tables are deleted when the application exits.
_TRIAL_SECRET = "trial-run-only"


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the customer feed and overwrite the customer dimension.

    One row per distinct cleaned customer row. Nothing is filtered out, so data quality checks can still detect
    null ids and ids with conflicting rows.
    """
    return _build_star_table(star.DIM_CUSTOMERS, spark, data_dir, warehouse_dir)


def dim_employees(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the employees that have an id and a salary, and overwrite the employee dimension.

    One row per distinct cleaned employee row; conflicting rows for the same id are all kept.
    """
    return _build_star_table(star.DIM_EMPLOYEES, spark, data_dir, warehouse_dir)


def fact_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the sales feed and overwrite the sales fact table.

    One row per valid sale, with string ids and a yyyymmdd date key. No date filter is applied, so null dates are
    kept. The product id is available only in staging.
    """
    return _build_star_table(star.FACT_TRANSACTIONS, spark, data_dir, warehouse_dir)


def fact_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the payment feed and overwrite the payment fact table.

    One row per valid payment, including payments whose transaction id is null or matches no sale.
    """
    return _build_star_table(star.FACT_PAYMENTS, spark, data_dir, warehouse_dir)


def fact_expenses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the expense feed and overwrite the expense fact table.

    One row per valid expense. The provider name is not normalised, so that it can be traced to the invoice.
    """
    return _build_star_table(star.FACT_EXPENSES, spark, data_dir, warehouse_dir)


def fact_subscriptions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the subscription feed and overwrite the subscription fact table.

    One row per subscription term, including free ones. Reversed dates are swapped, a null start date defaults to
    the end date, and both date keys are null if there is no end date.
    """
    return _build_star_table(star.FACT_SUBSCRIPTIONS, spark, data_dir, warehouse_dir)


def calendar_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite the calendar dimension and return it joined to daily sales totals.

    One row per day of the period. Days without sales are zero-filled, so that charts and averages don't skip
    them.
    """
    calendar = star.store_calendar(Warehouse(spark, warehouse_dir), period)
    return star.daily_revenue(
        calendar, star.FACT_TRANSACTIONS.from_books(Books(spark, data_dir), period)
    )


def sales_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the sales fact table with customer country and segment.

    One row per sale and matching customer dimension row: sales with an unknown customer are dropped, and sales
    whose customer has conflicting rows are duplicated.
    """
    feeds = Books(spark, data_dir)
    return star.sales_with_customers(
        star.FACT_TRANSACTIONS.from_books(feeds), star.DIM_CUSTOMERS.from_books(feeds)
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Aggregate sales count and revenue by month and country.

    One row per year (`anio`), month (`mes`) and country of sale (`pais`) that has sales. This is the base revenue
    figure for all downstream analysis.
    """
    return views.monthly_revenue(
        star.FACT_TRANSACTIONS.from_books(Books(spark, data_dir), period), period
    )


def monthly_expenses(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Aggregate spend by month, country and category.

    One row per combination that has expenses. Used as input for cash flow, acquisition cost and the spend
    forecast.
    """
    return views.monthly_expenses(
        star.FACT_EXPENSES.from_books(Books(spark, data_dir), period), period
    )


def new_customers_by_channel(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count registrations by country and acquisition channel.

    One row per month, country and channel, but labelled only by quarter (`trimestre`), so up to three rows share
    the same labels and should be summed.
    """
    return views.new_customers_by_channel(
        star.DIM_CUSTOMERS.from_books(Books(spark, data_dir), period), period
    )


def monthly_mrr(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute monthly recurring revenue (MRR) and active subscriptions by customer country and plan.

    One row per month, country and plan, as of the first day of the month. Only terms with both dates and a known
    customer are included; `daily_mrr` also covers the rest.
    """
    feeds = Books(spark, data_dir)
    return views.monthly_mrr(
        star.FACT_SUBSCRIPTIONS.from_books(feeds),
        star.DIM_CUSTOMERS.from_books(feeds),
        period,
    )


def monthly_free_cash_flow(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute free cash flow by month.

    One row per month with a sale or an expense: revenue (`ingresos_usd`), spend (`gastos_usd`) and their
    difference.
    """
    return views.monthly_free_cash_flow(
        monthly_revenue(spark, data_dir, period),
        monthly_expenses(spark, data_dir, period),
    )


def cac_by_channel(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute customer acquisition cost (CAC) by channel.

    One row per year and channel. Expenses have no channel attribution, so annual marketing spend is split equally
    across channels and then divided by each channel's new customer count.
    """
    return views.cac_by_channel(
        monthly_expenses(spark, data_dir, period),
        new_customers_by_channel(spark, data_dir, period),
    )


def mrr_of_month(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR, month: int = 8
) -> DataFrame:
    """Return total MRR as of the first day of the given month.

    Always one row; the amount is null if no subscription qualifies.
    """
    feeds = Books(spark, data_dir)
    tables = star.FACT_SUBSCRIPTIONS.from_books(feeds), star.DIM_CUSTOMERS.from_books(
        feeds
    )
    return questions.mrr_of_month(
        views.monthly_mrr(*tables, Days.of_months(year, month, month)), year, month
    )


def new_customers_of_quarter(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR, quarter: int = 1
) -> DataFrame:
    """Count registrations in the given quarter.

    Always one row; the count is null if no customer row falls in the quarter.
    """
    date_range = Days.of_months(year, 3 * quarter - 2, 3 * quarter)
    view = views.new_customers_by_channel(
        star.DIM_CUSTOMERS.from_books(Books(spark, data_dir), date_range),
        Period.of(year),
    )
    return questions.new_customers_of_quarter(view, year, quarter)


def marketing_spend_half_year(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR, half: int = 1
) -> DataFrame:
    """Return total marketing spend for the given half-year.

    Always one row; the amount is null if there were no marketing expenses.
    """
    expenses = star.FACT_EXPENSES.from_books(
        Books(spark, data_dir), Days.of_months(year, 6 * half - 5, 6 * half)
    )
    return questions.spend_of_half_year(
        views.monthly_expenses(expenses, Period.of(year)), views.MARKETING, year, half
    )


def free_cash_flow_of_month(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR, month: int = 12
) -> DataFrame:
    """Return revenue, spend and free cash flow for the given month.

    One row, or none if the month has no sales or expenses. Only that month's rows are deduplicated.
    """
    feeds = Books(spark, data_dir)
    date_range = Days.of_months(year, month, month)
    revenue = views.monthly_revenue(
        star.FACT_TRANSACTIONS.from_books(feeds, date_range), Period.of(year)
    )
    spend = views.monthly_expenses(
        star.FACT_EXPENSES.from_books(feeds, date_range), Period.of(year)
    )
    return questions.free_cash_flow_of_month(
        views.monthly_free_cash_flow(revenue, spend), year, month
    )


def top_revenue_country(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the country with the highest revenue in the given year.

    One row, or none if there are no sales. Ties after rounding to cents are broken alphabetically.
    """
    return questions.top_revenue_country(
        monthly_revenue(spark, data_dir, Period.of(year)), year
    )


def average_cac(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the average customer acquisition cost for the given year.

    This is the mean of `cac_by_channel`, rounded to whole dollars. Channels are not weighted by their new
    customer counts.
    """
    return questions.average_cac(cac_by_channel(spark, data_dir, Period.of(year)), year)


def fx_current_rate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the currency dimension and convert each sale at the current rate.

    One row per sale and matching currency row. Sales in unknown currencies are dropped.
    """
    feeds = Books(spark, data_dir)
    dim_currency = Warehouse(spark, warehouse_dir).write(
        "dim_currency", feeds.delivered(CURRENCIES)
    )
    return currency.at_current_rate(feeds.sales(), dim_currency)


def fx_historical_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sale at the rate quoted on its transaction date.

    One row per sale and same-day quote, so weekend sales are dropped and sales on a date with a restated rate are
    duplicated. `fx_latest_known_rate` avoids both.
    """
    feeds = Books(spark, data_dir)
    return currency.at_same_day_rate(feeds.sales(), feeds.delivered(FX_RATES))


def fx_latest_known_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sale at the latest rate published on or before its transaction date.

    Exactly one row per sale, including the date of the rate used. Sales that predate their currency's first rate
    are left unconverted.
    """
    feeds = Books(spark, data_dir)
    rates = currency.rates_in_force(
        feeds.sales(keep_copies=True), feeds.delivered(FX_RATES)
    )
    return currency.convert_at_latest_known_rate(feeds.sales(), rates)


def fx_revaluation(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Revalue historical revenue at current exchange rates.

    One row per month and currency, with the booked USD amount, the local amount converted at the current rate, and
    the ratio of revalued to booked.
    """
    feeds = Books(spark, data_dir)
    return currency.revalue_revenue(
        feeds.sales(period), feeds.delivered(CURRENCIES), period
    )


def build_multicurrency_facts(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite the USD-converted sales and payment fact tables, and publish converted monthly revenue.

    One row per written sale or payment, with its local amount, applied rate, rate source and USD amount. Uses the
    latest rate as of the row's date, falling back to the currency's current rate.
    """
    feeds = Books(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    enriched_payments = conversion.with_remittance(
        feeds.payments(), feeds.delivered(PAYMENT_REMITTANCES)
    )
    rate_tables = feeds.delivered(FX_RATES), feeds.delivered(CURRENCIES)
    sales, payments = conversion.store_converted_facts(
        feeds.sales(), enriched_payments, *rate_tables, warehouse
    )
    warehouse.publish(
        conversion.CONVERTED_REVENUE_TABLE,
        conversion.aggregate_converted_revenue(sales, period),
    )
    fact_specs = (
        (sales, "sale", "transaction_key", "date_key"),
        (payments, "payment", "payment_key", "payment_date_key"),
    )
    return union_all(
        fact.selectExpr(
            f"'{kind}' AS kind",
            f"{key_col} AS row_key",
            f"{date_key_col} AS date_key",
            *conversion.CONVERSION_COLUMNS,
        )
        for fact, kind, key_col, date_key_col in fact_specs
    )


def realised_fx_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the realised FX gain or loss between each sale and its payment.

    One row per payment, with the sale-date and payment-date rates and the result in USD, positive for a gain. The
    result is null if the remittance, a matching sale in the same currency or a rate is missing.
    """
    feeds = Books(spark, data_dir)
    enriched_payments = conversion.with_remittance(
        feeds.payments(), feeds.delivered(PAYMENT_REMITTANCES)
    )
    return conversion.compute_realised_fx_gains(
        feeds.sales(keep_copies=True), enriched_payments, feeds.delivered(FX_RATES)
    )


def publish_pseudonymised_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Overwrite the pseudonymised copy of the dimension and fact tables, preserving joins between them.

    The tables are written to the warehouse's `published` directory and the lookup to `restricted`. Returns one row
    per kind and id, with its pseudonym and counts of published rows that use it as their own key or as a foreign key.
    Writing to a persistent warehouse requires `secret` or the LEDGERLOOM_PSEUDONYM_SECRET environment variable.
    """
    secret = (
        secret
        or os.environ.get(SECRET_ENV_VAR)
        or (None if warehouse_dir else _TRIAL_SECRET)
    )
    if not secret:
        raise ValueError(f"Set {SECRET_ENV_VAR} to publish into a warehouse")
    feeds = Books(spark, data_dir, ids_first=True)
    warehouse = Warehouse(spark, warehouse_dir)
    pseudonymiser = pseudonyms.Pseudonymiser(spark, secret.encode())
    tables = {table: table.from_books(feeds) for table in star.TABLES}
    tables_with_duplicates = {
        table: table.from_books(feeds, keep_copies=True) for table in star.TABLES
    }
    published_tables, lookup = run_in_parallel(
        spark,
        lambda: pseudonyms.publish(
            tables, pseudonymiser, Warehouse(spark, warehouse.path("published"))
        ),
        lambda: pseudonyms.store_lookup(
            tables_with_duplicates,
            pseudonymiser,
            Warehouse(spark, warehouse.path("restricted")),
        ),
    )
    id_type = "string" if feeds.delivery.text_ids else "bigint"
    return pseudonyms.count_pseudonym_usage(
        published_tables, lookup, pseudonymiser
    ).withColumn("source_id", col("source_id").cast(id_type))


def _build_star_table(
    table: star.StarTable, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    staged = stage_booked(Books(spark, data_dir).booked(table.feed), table.feed)
    return table.store(staged, Warehouse(spark, warehouse_dir))
