"""Schemas of the input tables, with the column metadata used by the cleaning rules."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """An input table definition.

    `dates` are string columns in yyyy-M-d format; `labels` are compared ignoring case and
    leading or trailing spaces.
    """

    name: str
    columns: Mapping[str, str]
    dates: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def key(self) -> str:
        """The primary key, which is always the first column."""
        return next(iter(self.columns))


@dataclass(frozen=True, eq=False, kw_only=True)
class Feed(Table):
    """A source table delivered as a daily CSV export.

    `amounts` must be non-negative and are validated in order; the first is the row's value in
    USD, and may be zero only if `may_be_free` is set. `header_aliases` maps alternative CSV header
    names to the declared column names. `is_journal` marks an event feed, in which each row belongs
    to its event date.
    """

    file_name: str
    amounts: tuple[str, ...] = ()
    may_be_free: bool = False
    needs_key: bool = True
    is_journal: bool = False
    header_aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def ids(self) -> list[str]:
        return [name for name in self.columns if name.endswith("_id")]


def with_text_ids(schema: str) -> str:
    """Return `schema` with business IDs as strings. `update_id` is a change log sequence number and stays numeric."""
    return re.sub(r"\b(?!update_id)(\w+_id) bigint", r"\1 string", schema)


TRANSACTIONS = Feed(
    "src_transactions",
    {
        "transaction_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "transaction_date": "string",
        "country": "string",
        "quantity": "double",
        "unit_price_usd": "double",
        "total_usd": "double",
        "currency_key": "bigint",
        "total_local_currency": "double",
        "received_at": "timestamp_ntz",
    },
    dates=("transaction_date",),
    labels=("country",),
    amounts=("total_usd", "unit_price_usd", "quantity"),
    is_journal=True,
    file_name="transactions.csv",
    header_aliases={"date": "transaction_date"},
)

PAYMENTS = Feed(
    "src_payments",
    {
        "payment_id": "bigint",
        "transaction_id": "bigint",
        "payment_date": "string",
        "payment_method": "string",
        "amount_usd": "double",
        "received_at": "timestamp_ntz",
    },
    dates=("payment_date",),
    labels=("payment_method",),
    amounts=("amount_usd",),
    is_journal=True,
    file_name="payments.csv",
    header_aliases={"method": "payment_method"},
)

EXPENSES = Feed(
    "src_expenses",
    {
        "expense_id": "bigint",
        "expense_date": "string",
        "provider": "string",
        "category": "string",
        "amount_usd": "double",
        "country": "string",
        "received_at": "timestamp_ntz",
    },
    dates=("expense_date",),
    labels=("category", "country"),
    amounts=("amount_usd",),
    is_journal=True,
    file_name="expenses.csv",
    header_aliases={"date": "expense_date"},
)

CUSTOMERS = Feed(
    "src_customers",
    {
        "customer_id": "bigint",
        "country": "string",
        "acquisition_channel": "string",
        "segment": "string",
        "registration_date": "string",
    },
    dates=("registration_date",),
    labels=("country", "acquisition_channel", "segment"),
    needs_key=False,
    file_name="customers.csv",
)

EMPLOYEES = Feed(
    "src_employees",
    {
        "employee_id": "bigint",
        "area": "string",
        "salary_usd": "double",
        "country": "string",
        "hire_date": "string",
    },
    dates=("hire_date",),
    labels=("area", "country"),
    amounts=("salary_usd",),
    file_name="employees.csv",
)

SUBSCRIPTIONS = Feed(
    "src_subscriptions",
    {
        "subscription_id": "bigint",
        "customer_id": "bigint",
        "plan": "string",
        "start_date": "string",
        "end_date": "string",
        "status": "string",
        "monthly_price_usd": "double",
    },
    dates=("start_date", "end_date"),
    labels=("plan", "status"),
    amounts=("monthly_price_usd",),
    may_be_free=True,
    file_name="subscriptions.csv",
)

FEEDS = (TRANSACTIONS, PAYMENTS, EXPENSES, CUSTOMERS, EMPLOYEES, SUBSCRIPTIONS)

SUBSCRIPTION_UPDATES = Table(
    "subscription_updates",
    {
        "update_id": "bigint",
        **SUBSCRIPTIONS.columns,
        "is_deleted": "boolean",
        "updated_at": "timestamp_ntz",
    },
    dates=SUBSCRIPTIONS.dates,
    labels=SUBSCRIPTIONS.labels,
)

CUSTOMER_UPDATES = Table(
    "customer_updates",
    {
        "update_id": "bigint",
        "customer_id": "bigint",
        "country": "string",
        "segment": "string",
        "updated_at": "timestamp_ntz",
    },
    labels=("country", "segment"),
)

EXPENSE_CSV_LINES = Table(
    "expense_csv_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
)

# In both currency tables, usd_conv_rate is USD per unit of local currency.
CURRENCIES = Table(
    "currencies",
    {
        "currency_key": "bigint",
        "code": "string",
        "currency_name": "string",
        "country": "string",
        "usd_conv_rate": "double",
        "last_updated_at": "date",
    },
)

FX_RATES = Table(
    "fx_rates",
    {
        "conv_rate_key": "bigint",
        "currency_key": "bigint",
        "date_key": "int",
        "usd_conv_rate": "double",
    },
)

PAYMENT_REMITTANCES = Table(
    "payment_remittances",
    {
        "payment_id": "bigint",
        "currency_key": "bigint",
        "total_local_currency": "double",
    },
)

BUDGET_LINES = Table(
    "budget_lines",
    {
        "budget_line_id": "bigint",
        "budget_month": "string",
        "country": "string",
        "kind": "string",
        "category": "string",
        "planned_usd": "double",
    },
    dates=("budget_month",),
    labels=("country", "kind", "category"),
)

TABLES = (
    *FEEDS,
    SUBSCRIPTION_UPDATES,
    CUSTOMER_UPDATES,
    EXPENSE_CSV_LINES,
    CURRENCIES,
    FX_RATES,
    PAYMENT_REMITTANCES,
    BUDGET_LINES,
)
