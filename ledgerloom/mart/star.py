"""Star schema dimension and fact tables. They use natural keys, which are not guaranteed to be unique."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, explode, month, weekday, year

from ledgerloom.books import Books
from ledgerloom.functions.dates import date_key, monday_week_of_year, quarter_label
from ledgerloom.functions.period import Days, Period
from ledgerloom.mart.staging import stage_booked, staging_name
from ledgerloom.sources import feeds
from ledgerloom.sources.feeds import Feed
from ledgerloom.sources.warehouse import Warehouse

CALENDAR_TABLE = "dim_calendar"


@dataclass(frozen=True, eq=False)
class StarTable:
    """A dimension or fact table definition. `columns` maps each output column to its source column in staging.

    Dates are converted to yyyymmdd keys that reference the calendar dimension. Dimensions drop exact duplicate rows.
    """

    name: str
    feed: Feed
    columns: Mapping[str, str]
    is_dimension: bool = False

    @property
    def booking_day(self) -> str | None:
        """The date key column used to partition and sort the table, or None if its feed is not a journal."""
        date_key_cols = [
            name for name, source in self.columns.items() if source in self.feed.dates
        ]
        return date_key_cols[0] if self.feed.is_journal else None

    def from_staged(self, staged: DataFrame, *extra_cols: str) -> DataFrame:
        """Build the table from its staged rows, passing `extra_cols` through unchanged."""
        source_cols = [
            date_key(source) if source in self.feed.dates else source
            for source in self.columns.values()
        ]
        df = staged.select(*source_cols, *extra_cols).toDF(*self.columns, *extra_cols)
        return df.distinct() if self.is_dimension else df

    def from_books(
        self,
        cleaned_feeds: Books,
        period: Days | None = None,
        keep_copies: bool = False,
    ) -> DataFrame:
        """Build the table directly from its cleaned feed, optionally filtered to `period`."""
        cleaned = cleaned_feeds.booked(
            self.feed, period, keep_copies or self.is_dimension
        )
        return self.from_staged(stage_booked(cleaned, self.feed))

    def keys_from_books(self, cleaned_feeds: Books) -> DataFrame:
        """Return the key of each row. Fact keys stay numeric, so that counting them can reuse the feed's shuffle."""
        key_col = next(iter(self.columns))
        if self.is_dimension:
            return self.from_books(cleaned_feeds).select(key_col)
        return cleaned_feeds.booked(self.feed, by=self.feed.key).select(
            col(self.feed.key).alias(key_col)
        )

    def store(self, staged: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Overwrite the feed's staging table, then this table, and return the written table.

        The sales, payment and expense fact tables are partitioned by year and sorted by date.
        """
        staged = warehouse.write(staging_name(self.feed), staged)
        return warehouse.write(self.name, self.from_staged(staged), self.booking_day)


DIM_CUSTOMERS = StarTable(
    "dim_customers",
    feeds.CUSTOMERS,
    {
        "customer_key": "customer_id",
        "country": "country",
        "acquisition_channel": "acquisition_channel",
        "segment": "segment",
        "registration_date_key": "registration_date",
    },
    is_dimension=True,
)

DIM_EMPLOYEES = StarTable(
    "dim_employees",
    feeds.EMPLOYEES,
    {
        "employee_key": "employee_id",
        "area": "area",
        "salary_usd": "salary_usd",
        "country": "country",
        "hire_date_key": "hire_date",
    },
    is_dimension=True,
)

FACT_TRANSACTIONS = StarTable(
    "fact_transactions",
    feeds.TRANSACTIONS,
    {
        "transaction_key": "transaction_id",
        "customer_key": "customer_id",
        "date_key": "transaction_date",
        "country": "country",
        "quantity": "quantity",
        "unit_price_usd": "unit_price_usd",
        "total_usd": "total_usd",
    },
)

FACT_PAYMENTS = StarTable(
    "fact_payments",
    feeds.PAYMENTS,
    {
        "payment_key": "payment_id",
        "transaction_key": "transaction_id",
        "payment_date_key": "payment_date",
        "payment_method": "payment_method",
        "amount_usd": "amount_usd",
    },
)

FACT_EXPENSES = StarTable(
    "fact_expenses",
    feeds.EXPENSES,
    {
        "expense_key": "expense_id",
        "date_key": "expense_date",
        "provider": "provider",
        "category": "category",
        "amount_usd": "amount_usd",
        "country": "country",
    },
)

FACT_SUBSCRIPTIONS = StarTable(
    "fact_subscriptions",
    feeds.SUBSCRIPTIONS,
    {
        "subscription_key": "subscription_id",
        "customer_key": "customer_id",
        "start_date_key": "start_date",
        "end_date_key": "end_date",
        "plan": "plan",
        "status": "status",
        "monthly_price_usd": "monthly_price_usd",
    },
)

FACTS = (FACT_TRANSACTIONS, FACT_PAYMENTS, FACT_EXPENSES, FACT_SUBSCRIPTIONS)
DIMENSIONS = (DIM_CUSTOMERS, DIM_EMPLOYEES)
TABLES = (*FACTS, *DIMENSIONS)


def dim_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build the calendar with one row per day of the period. `week_of_year` counts Mondays and is not the ISO week."""
    days = spark.range(1, numPartitions=1).select(
        explode(period.days()).alias("date_day")
    )
    return days.select(
        "date_day",
        date_key("date_day").alias("date_key"),
        year("date_day").alias("year"),
        quarter_label(month("date_day")).alias("quarter"),
        month("date_day").alias("month"),
        dayofmonth("date_day").alias("day"),
        monday_week_of_year("date_day").alias("week_of_year"),
        (weekday("date_day") >= 5).cast("int").alias("is_weekend"),
    )


def store_calendar(warehouse: Warehouse, period: Period) -> DataFrame:
    """Overwrite the calendar dimension and return the written table."""
    return warehouse.write(CALENDAR_TABLE, dim_calendar(warehouse.spark, period))


def sales_with_customers(
    fact_transactions: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Enrich sales with customer country and segment, returning one row per sale and matching customer row."""
    sales = fact_transactions.select("transaction_key", "customer_key", "total_usd")
    return sales.join(dim_customers, "customer_key").select(
        "transaction_key", "customer_key", "country", "segment", "total_usd"
    )


def daily_revenue(calendar: DataFrame, fact_transactions: DataFrame) -> DataFrame:
    """Join daily sales count and revenue to the calendar, zero-filling days without sales."""
    daily_totals = fact_transactions.groupBy("date_key").agg(
        count("*").alias("total_transacciones"),
        F.sum("total_usd").alias("ingresos_usd"),
    )
    measures = ["total_transacciones", "ingresos_usd"]
    return (
        calendar.join(daily_totals, "date_key", "left")
        .select(*calendar.columns, *measures)
        .fillna(0, measures)
    )
