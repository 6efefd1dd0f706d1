"""Data quality check definitions for the raw tables and the mart."""

from ledgerloom.quality.checks import IS_DOUBLE, NOT_NULL, RELATIONSHIP, UNIQUE, Check
from ledgerloom.sources.feeds import FEEDS, TRANSACTIONS


def _build_checks(
    table: str,
    key: str,
    required: tuple[str, ...] = (),
    dollars: tuple[str, ...] = (),
    day: str | None = None,
    customer: str | None = None,
) -> list[Check]:
    """Build the standard checks for a table.

    `key` must be unique, `dollars` columns must be doubles, and the `day` and `customer` foreign keys must
    exist in their dimensions. All of these columns, and those in `required`, must be non-null.
    """
    checks = [
        Check(table, key, UNIQUE),
        *(Check(table, name, IS_DOUBLE) for name in dollars),
    ]
    checks += [
        Check(table, name, NOT_NULL)
        for name in (key, customer, day, *required, *dollars)
        if name
    ]
    if day:
        checks.append(Check(table, day, RELATIONSHIP, "dim_calendar", "date_key"))
    if customer:
        checks.append(
            Check(table, customer, RELATIONSHIP, "dim_customers", "customer_key")
        )
    return checks


RAW_CHECKS = (
    *(check for feed in FEEDS for check in _build_checks(feed.name, feed.key)),
    Check(TRANSACTIONS.name, "customer_id", NOT_NULL),
    Check(TRANSACTIONS.name, "total_usd", NOT_NULL),
)

CALENDAR_CHECKS = (
    *_build_checks("dim_calendar", "date_day"),
    *_build_checks("dim_calendar", "date_key"),
)

STAR_CHECKS = (
    *_build_checks("dim_customers", "customer_key", required=("country",)),
    *_build_checks("dim_employees", "employee_key", required=("salary_usd",)),
    *_build_checks(
        "fact_expenses",
        "expense_key",
        required=("category",),
        dollars=("amount_usd",),
        day="date_key",
    ),
    *_build_checks(
        "fact_payments",
        "payment_key",
        required=("payment_method",),
        dollars=("amount_usd",),
        day="payment_date_key",
    ),
    *_build_checks(
        "fact_subscriptions",
        "subscription_key",
        required=("plan", "status"),
        dollars=("monthly_price_usd",),
        day="start_date_key",
        customer="customer_key",
    ),
    *_build_checks(
        "fact_transactions",
        "transaction_key",
        required=("country", "quantity"),
        dollars=("unit_price_usd", "total_usd"),
        day="date_key",
        customer="customer_key",
    ),
)

ALL_CHECKS = (*RAW_CHECKS, *CALENDAR_CHECKS, *STAR_CHECKS)
