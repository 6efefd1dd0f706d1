"""Test report edge cases, such as ties, nulls and date boundaries, against hand-calculated results."""

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime

import pytest

from ledgerloom.catalog import discover_queries
from tests.support import (
    assert_rows_equal,
    customer,
    expense,
    payment,
    sale,
    subscription,
    write_tables,
)

JANUARY, FEBRUARY, MARCH, APRIL, NOVEMBER, DECEMBER = (
    date(2024, month, 1) for month in (1, 2, 3, 4, 11, 12)
)


@dataclass
class Case:
    """Input `tables` and the `expected` query output after filtering by `where` and selecting `columns`."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def foreign_sale(
    transaction_id: int,
    day: str | None,
    currency: int | None = 7,
    local: float | None = 10.0,
) -> dict:
    return sale(
        transaction_id,
        transaction_date=day,
        currency_key=currency,
        total_local_currency=local,
    )


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


# The March 4 rate is restated: first 2, then 3 and 4 tied on conv_rate_key, plus 9 with a null key.
# The March 6 rate is null.
FX_TABLES = {
    "src_transactions": [
        foreign_sale(1, "2024-3-3"),
        foreign_sale(2, "2024-3-4"),
        foreign_sale(3, "2024-3-6", local=None),
        foreign_sale(4, None),
        foreign_sale(5, "2024-3-4", currency=8),
        foreign_sale(6, "2024-3-4", currency=None),
    ],
    "src_payments": [
        payment(1, 2, payment_date="2024-3-8"),
        payment(2, 2, payment_date="2024-3-3"),
        payment(3, 5, payment_date="2024-3-8"),
        payment(4, 2, payment_date="2024-3-8"),
    ],
    "payment_remittances": make_rows(
        "payment_id currency_key total_local_currency",
        *[(payment_id, 7, 6.0) for payment_id in (1, 1, 2, 3)],
    ),
    "fx_rates": make_rows(
        "conv_rate_key currency_key date_key usd_conv_rate",
        *[
            (rate_key, 7, 20240304, rate)
            for rate_key, rate in [(1, 2.0), (2, 3.0), (2, 4.0), (None, 9.0)]
        ],
        (3, 7, 20240306, None),
        (4, 7, 20240308, 3.5),
        (5, None, 20240304, 1.0),
    ),
    "currencies": make_rows(
        "currency_key usd_conv_rate last_updated_at",
        *[(7, 5.0, MARCH), (7, 6.0, None), (7, None, APRIL), (None, 1.0, None)],
    ),
}

# Customer 1 has continuous coverage through January and February, with two subscriptions overlapping from
# January 20. Coverage lapses in March and resumes in April.
SUBSCRIPTION_TABLES = {
    "src_subscriptions": [
        subscription(5, "2024-1-1", "2024-2-1", monthly_price_usd=31.0),
        subscription(
            4, "2024-2-1", "2024-1-20", monthly_price_usd=62.0, status="Paused"
        ),
        subscription(6, "2024-2-1", "2024-3-1", monthly_price_usd=29.0),
        subscription(7, "2024-4-1", None, plan=None),
        subscription(8, None, "2024-4-1", monthly_price_usd=1000.0),
        subscription(9, "2024-3-1", "2024-3-1", customer_id=None),
    ],
    "src_customers": [
        customer(1),
        customer(1, acquisition_channel="Fair"),
        customer(2, acquisition_channel=None),
    ],
    "src_expenses": [expense(1, 90.0, category="marketing")],
}

CUSTOMER_TABLES = {
    "src_customers": [
        customer(1, registration_date="2024-11-30"),
        customer(
            1, registration_date="2024-12-1", segment="Large", acquisition_channel=None
        ),
        customer(
            2, registration_date="2024-11-1", segment=None, acquisition_channel="Fair"
        ),
        customer(3, registration_date="2023-12-31"),
        customer(3, registration_date="2024-11-1"),
    ],
    "src_transactions": [
        sale(1, 1.0, transaction_date="2024-10-31"),
        sale(2, 2.0, transaction_date="2024-11-1"),
        sale(3, 4.0, transaction_date="2024-11-2"),
        sale(4, 8.0, transaction_date="2024-11-2", customer_id=3),
        sale(5, 16.0, transaction_date="2024-12-31", customer_id=None),
        sale(6, 32.0, transaction_date="2025-1-1"),
    ],
    "src_expenses": [
        expense(1, 28.0, category=" marketing"),
        expense(2, category="Marketing", expense_date="2025-1-1"),
    ],
}

CASES = {
    "fx_current_rate": Case(
        FX_TABLES,
        "transaction_key usd_conv_rate total_usd_equivalent",
        [
            ("3", 5.0, None),
            ("3", 6.0, None),
            ("3", None, None),
            ("4", 5.0, 50.0),
            ("4", 6.0, 60.0),
            ("4", None, None),
        ],
        "transaction_key > '2'",
    ),
    "fx_historical_rate": Case(
        FX_TABLES,
        "transaction_key total_usd",
        [("2", 20.0), ("2", 30.0), ("2", 40.0), ("2", 90.0), ("3", None)],
    ),
    "fx_latest_known_rate": Case(
        FX_TABLES,
        "transaction_id rate_date_key converted_usd",
        [
            (2, 20240304, 40.0),
            (3, 20240304, None),
            *[(transaction_id, None, None) for transaction_id in (1, 4, 5, 6)],
        ],
    ),
    "fx_revaluation": Case(
        FX_TABLES,
        "currency_key sales local_total revalued_usd ratio",
        [(7, 2, 20.0, 100.0, 0.5), (8, 1, 10.0, None, None)],
    ),
    "build_multicurrency_facts": Case(
        FX_TABLES,
        "kind row_key rate_source total_usd_normalized",
        [
            *[("sale", row_key, "current", 50.0) for row_key in "14"],
            ("sale", "2", "historical", 40.0),
            ("sale", "3", "historical", None),
            *[("sale", row_key, None, None) for row_key in "56"],
            *[("payment", row_key, "historical", 21.0) for row_key in "13"],
            ("payment", "2", "current", 30.0),
            ("payment", "4", None, None),
        ],
    ),
    "realised_fx_result": Case(
        FX_TABLES,
        "payment_id sale_rate payment_rate fx_result_usd",
        [
            (1, 4.0, 3.5, -3.0),
            (2, 4.0, None, None),
            (3, None, 3.5, None),
            (4, None, None, None),
        ],
    ),
    "payment_reconciliation": Case(
        {
            "src_transactions": [
                sale(1, 0.1),
                sale(1, 0.2),
                sale(2),
                sale(3),
                sale(4),
                sale(5, 0.0),
            ],
            "src_payments": [
                *[payment(1, 1, 0.3), payment(2, 2, 99.99), payment(3, 3, 50.0)] * 2,
                payment(3, 3, 50.01, payment_date=None),
                payment(4, 5, payment_date="soon"),
                payment(5, None),
            ],
        },
        "transaction_id payments last_payment_date status",
        [
            (1, 1, MARCH, "paid"),
            (2, 1, MARCH, "short"),
            (3, 2, MARCH, "overpaid"),
            (4, 0, None, "unpaid"),
            (5, 1, None, "orphan"),
        ],
    ),
    "collections_by_method": Case(
        {
            "src_transactions": [
                sale(1, transaction_date=day) for day in ("2024-3-3", "2024-3-20", None)
            ],
            "src_payments": [
                *[
                    payment(day, 1, payment_date=f"2024-3-{day}")
                    for day in range(1, 11)
                ],
                payment(11, 404),
                payment(12, None, payment_method=None),
            ],
        },
        "payment_method payments matched median_days p90_days",
        [("CARD", 11, 10, 2, 6), (None, 1, 0, None, None)],
    ),
    "late_restatement": Case(
        {
            "src_transactions": [
                sale(
                    1,
                    1.0,
                    transaction_date="2024-12-31",
                    received_at=datetime(2025, 1, 5, 23, 59, 59, 999_999),
                ),
                sale(
                    2,
                    2.0,
                    transaction_date="2024-12-1",
                    received_at=datetime(2025, 1, 6),
                ),
            ],
            "src_expenses": [expense(1, 4.0, expense_date="2024-1-31")],
        },
        "kind month_start at_close_usd late_usd late_rows",
        [("revenue", DECEMBER, 1.0, 2.0, 1), ("spend", JANUARY, 0.0, 4.0, 1)],
    ),
    "budget_variance": Case(
        {
            "src_transactions": [sale(1, 150.0), sale(2, 5.0, country=None)],
            "src_expenses": [expense(1, 30.0)],
            "budget_lines": make_rows(
                "budget_line_id budget_month country kind category planned_usd",
                *[(1, "2024-3-31", "norland", " revenue", "Rent", 60.0)] * 2,
                (1, "2024-3-1", "Norland", "Revenue", None, 40.0),
                (2, "2024-3-1", " ", "Spend", "Rent", 8.0),
                (3, "2024-3-1", "Norland", "Capital", "Rent", 9.0),
                (None, "2024-3-1", "Norland", "Spend", "Rent", 9.0),
            ),
        },
        "kind country category variance_usd variance_pct",
        [
            ("REVENUE", "NORLAND", None, 50.0, 50.0),
            ("REVENUE", None, None, 5.0, None),
            ("SPEND", "NORLAND", "RENT", 30.0, None),
            ("SPEND", "", "RENT", -8.0, -100.0),
        ],
    ),
    # The linear trend fitted to 50, 30 and 10 forecasts -10 and -30, floored at 0.
    # Actual revenue is 0 in November and 4 in December.
    "forecast_backtest": Case(
        {
            "src_transactions": [
                sale(month, amount_usd, transaction_date=f"2024-{month}-9")
                for month, amount_usd in [(1, 50.0), (5, 30.0), (10, 10.0), (12, 4.0)]
            ]
        },
        "horizon forecasts mae_usd naive_mae_usd",
        [(1, 1, 0.0, 10.0), (2, 1, 4.0, 6.0)],
    ),
    "revenue_cube": Case(
        CUSTOMER_TABLES,
        "totalled segment sales buyers revenue_usd",
        [
            (6, "LARGE", 3, 1, 7.0),
            (6, "SMALL", 1, 1, 8.0),
            (6, None, 1, 0, 16.0),
            (7, None, 5, 2, 31.0),
        ],
        "totalled >= 6",
    ),
    "revenue_by_segment_at_sale": Case(
        {
            "src_customers": [customer(1)],
            "src_transactions": [
                sale(day, 2.0**day, transaction_date=f"2024-3-{day}")
                for day in (1, 2, 3, 4)
            ],
            "customer_updates": make_rows(
                "update_id customer_id segment updated_at",
                (3, 1, "Large", datetime(2024, 3, 2)),
                (2, 1, "Medium", datetime(2024, 3, 2)),
                (1, 1, None, datetime(2024, 3, 3, 0, 0, 0, 1)),
            ),
        },
        "segment revenue_usd",
        [("SMALL", 2.0), ("LARGE", 12.0), (None, 16.0)],
    ),
    "channel_payback": Case(
        CUSTOMER_TABLES,
        "acquisition_channel cost_usd cumulative_revenue_usd recovered",
        [("WEB", 14.0, 7.0, 0.5), ("FAIR", 14.0, 0.0, 0.0)],
        "month(month_start) = 12",
    ),
    "cohort_retention": Case(
        CUSTOMER_TABLES,
        "cohort_month months_since cohort_size buyers revenue_usd retention",
        [(NOVEMBER, 0, 2, 1, 6.0, 0.5), (NOVEMBER, 1, 2, 0, 0.0, 0.0)],
    ),
    "mrr_movements": Case(
        SUBSCRIPTION_TABLES,
        "month_start new_usd contraction_usd churn_usd closing_usd churned_customers",
        [
            (JANUARY, 31.0, 0.0, 0.0, 31.0, 0),
            (FEBRUARY, 0.0, 2.0, 0.0, 29.0, 0),
            (MARCH, 0.0, 0.0, 29.0, 0.0, 1),
            (APRIL, 10.0, 0.0, 0.0, 10.0, 0),
        ],
        "month(month_start) <= 4",
    ),
    # The customer is at risk of churn in February, March and from May onward, and churns in March.
    # Opening MRR for those months sums to 31 + 29 + 8 * 10 USD.
    "customer_lifetime_value": Case(
        SUBSCRIPTION_TABLES,
        "acquisition_channel customer_months churned average_mrr_usd lifetime_value_usd cac_usd",
        [("FAIR", 10, 1, 14.0, 140.0, 45.0)],
    ),
    "daily_mrr": Case(
        SUBSCRIPTION_TABLES,
        "date_day plan open_ended mrr_usd",
        [
            (date(2024, 1, 31), "BASIC", 0, 31.0),
            (FEBRUARY, "BASIC", 0, 29.0),
            (APRIL, None, 1, 10.0),
        ],
        "string(date_day) IN ('2024-01-31', '2024-02-01', '2024-03-01', '2024-03-31', '2024-04-01')",
    ),
    "prorated_subscription_revenue": Case(
        SUBSCRIPTION_TABLES,
        "month_start subscriptions running_days earned_usd",
        [(JANUARY, 2, 43, 55.0), (FEBRUARY, 1, 29, 29.0), (APRIL, 1, 30, 10.0)],
        "month(month_start) <= 4",
    ),
    "subscription_coverage_spans": Case(
        SUBSCRIPTION_TABLES,
        "span_start span_end subscriptions peak",
        [(JANUARY, MARCH, 3, 2), (APRIL, None, 1, 1)],
    ),
    "subscription_renewal_chains": Case(
        SUBSCRIPTION_TABLES,
        "subscription_id chain_id chain_size chain_start",
        [
            *[(sub_id, 4, 3, JANUARY) for sub_id in (4, 5, 6)],
            (7, 7, 2, APRIL),
            (8, 7, 2, APRIL),
            (9, 9, 1, MARCH),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Future]:
    """Return a future of each case's result rows. Cases run concurrently because one query leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("cases")

    def run_case(name: str, case: Case) -> list:
        result_df = discover_queries()[name](
            spark, write_tables(base_dir / name, **case.tables)
        )
        return result_df.filter(case.where).select(case.columns.split()).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name, case) for name, case in CASES.items()}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), CASES[name].expected)
