"""Tests for finance reports, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from ledgerloom.analysis.queries import (
    customer_revenue_forecast,
    projected_margin,
    projected_margin_by_country,
    revenue_bridge,
)
from ledgerloom.cash.queries import (
    credit_loss_allowance,
    receivables_aging,
    receivables_rollforward,
)
from ledgerloom.quality.queries import label_variants, sale_total_mismatches
from ledgerloom.spend.queries import expense_leading_digits
from ledgerloom.subscriptions.queries import (
    net_revenue_retention,
    subscription_backlog,
    subscription_survival,
)
from tests.support import (
    assert_rows_equal,
    customer,
    expense,
    payment,
    sale,
    subscription,
    write_tables,
)


def test_revenue_bridge_separates_volume_price_and_product_range_effects(
    spark, tmp_path
):
    january = {"transaction_date": "2024-1-9"}
    february = {"transaction_date": "2024-2-9"}
    sales = [
        sale(1, 100.0, product_id=1, quantity=10.0, **january),
        sale(2, 132.0, product_id=1, quantity=12.0, **february),
        sale(3, 7.0, product_id=2, **january),
        sale(4, 9.0, product_id=3, **february),
        sale(5, 5.0, product_id=1, quantity=0.0, **february),
    ]
    bridge_df = revenue_bridge(spark, write_tables(tmp_path, src_transactions=sales))
    assert_rows_equal(
        bridge_df.filter("month(month_start) = 2"),
        [(date(2024, 2, 1), 107.0, 20.0, 12.0, 9.0, -7.0, 5.0, 146.0)],
    )


@pytest.mark.parametrize(
    "query", [projected_margin, projected_margin_by_country, customer_revenue_forecast]
)
def test_forecast_covers_requested_horizon(spark, tmp_path, query):
    sales = [sale(month, transaction_date=f"2024-{month}-1") for month in (1, 2, 3)]
    forecast_df = query(
        spark, write_tables(tmp_path, src_transactions=sales), months_ahead=5
    )
    assert_rows_equal(
        forecast_df.select("periodo"),
        [(date(2024, month, 1),) for month in range(4, 9)],
    )


def test_receivables_opening_balance_carries_over_from_prior_years(spark, tmp_path):
    sales = [
        sale(1, 80.0, transaction_date="2022-5-5"),
        sale(2, 60.0, transaction_date="2024-4-30"),
    ]
    payments = [
        payment(1, 1, 30.0, payment_date="2023-1-1"),
        payment(2, None, 20.0, payment_date="2024-4-1"),
    ]
    rollforward_df = receivables_rollforward(
        spark, write_tables(tmp_path, src_transactions=sales, src_payments=payments)
    )
    expected = [
        (50.0, 60.0, 0.0, 110.0, 20.0, 55.0),
        (110.0, 0.0, 0.0, 110.0, 20.0, None),
    ]
    assert_rows_equal(
        rollforward_df.filter("month(month_start) IN (4, 5)").drop("month_start"),
        expected,
    )


def test_cash_is_unapplied_until_sale_is_billed(spark, tmp_path):
    sales = [
        sale(1, 100.0, transaction_date="2024-2-2"),
        sale(2, -5.0),
        sale(3, 9.0, transaction_date=None),
    ]
    cases = [
        (1, 40.0, "2024-1-31"),
        (2, 5.0, "2024-1-1"),
        (3, 9.0, "2024-1-1"),
        (1, 67.0, "2024-3-1"),
    ]
    payments = [
        payment(i, transaction_id, usd, payment_date=day)
        for i, (transaction_id, usd, day) in enumerate(cases)
    ]
    rollforward_df = receivables_rollforward(
        spark, write_tables(tmp_path, src_transactions=sales, src_payments=payments)
    )
    actual_df = rollforward_df.filter("month(month_start) <= 3").select(
        "collected_usd", "closing_usd", "unapplied_usd"
    )
    assert_rows_equal(
        actual_df, [(0.0, 0.0, 54.0), (40.0, 60.0, 14.0), (60.0, 0.0, 21.0)]
    )


def test_closing_balance_and_allowance_reconcile_with_aging(spark, sample_dir):
    aging_total = sum(
        sum(row[2:]) for row in receivables_aging(spark, sample_dir).collect()
    )
    assert max(
        receivables_rollforward(spark, sample_dir).collect()
    ).closing_usd == pytest.approx(aging_total, abs=0.005)
    assert sum(
        row.open_usd for row in credit_loss_allowance(spark, sample_dir).collect()
    ) == pytest.approx(aging_total)


def test_balance_older_than_loss_threshold_is_fully_provisioned(spark, tmp_path):
    sale_dates = ["2024-1-1"] * 4 + ["2024-7-4", "2024-7-5"]
    sales = [sale(i, transaction_date=day) for i, day in enumerate(sale_dates)]
    payments = [payment(i, i, payment_date="2024-5-1") for i in range(3)]
    allowance_df = credit_loss_allowance(
        spark, write_tables(tmp_path, src_transactions=sales, src_payments=payments)
    )
    assert_rows_equal(
        allowance_df.filter("open_usd > 0"),
        [("over_90", 100.0, 0.4, 40.0), ("lost", 200.0, 1.0, 200.0)],
    )


def test_loss_rate_rises_as_paid_sales_drop_out_of_aging_buckets(spark, tmp_path):
    sales = [sale(i, transaction_date="2024-1-1") for i in range(4)] + [
        sale(9, 40.0, transaction_date="2024-12-1")
    ]
    payments = [
        payment(i, i, payment_date=day)
        for i, day in enumerate(["2024-1-1", "2024-1-31", "2024-2-1"])
    ]
    allowance_df = credit_loss_allowance(
        spark, write_tables(tmp_path, src_transactions=sales, src_payments=payments)
    )
    expected = [
        ("days_0_30", 40.0, 0.25, 10.0),
        ("days_31_60", 0.0, 0.5, 0.0),
        ("days_61_90", 0.0, 1.0, 0.0),
        ("over_90", 0.0, 1.0, 0.0),
        ("lost", 100.0, 1.0, 100.0),
    ]
    assert_rows_equal(allowance_df, expected)


def test_expansion_offsets_churn_in_net_but_not_gross_retention(spark, tmp_path):
    subscriptions = [
        subscription(1, "2023-1-1", None, customer_id=1),
        subscription(2, "2023-9-1", None, customer_id=1, monthly_price_usd=15.0),
        subscription(3, "2023-1-1", "2024-1-1", customer_id=2),
        subscription(4, "2023-1-2", None, customer_id=3),
    ]
    retention_df = net_revenue_retention(
        spark, write_tables(tmp_path, src_subscriptions=subscriptions)
    )
    assert_rows_equal(
        retention_df.filter("month(month_start) = 1"),
        [(date(2024, 1, 1), 2, 1, 20.0, 25.0, 1.25, 0.5)],
    )


def test_backlog_prorates_months_and_excludes_open_ended_subscriptions(spark, tmp_path):
    subscriptions = [
        subscription(1, "2024-1-1", "2026-2-15"),
        subscription(2, "2024-1-1", None),
        subscription(3, "2024-1-1", "2025-1-1"),
    ]
    backlog_df = subscription_backlog(
        spark, write_tables(tmp_path, src_subscriptions=subscriptions)
    )
    assert_rows_equal(backlog_df, [("BASIC", 1, 120.0, 15.0, date(2026, 2, 15))])


def test_expired_subscription_is_not_counted_as_cancellation(spark, tmp_path):
    cases = [
        ("2024-1-11", "Cancelled"),
        ("2024-1-16", "Active"),
        ("2024-1-21", "Cancelled"),
        ("2025-6-1", "Cancelled"),
    ]
    subscriptions = [
        subscription(i, "2024-1-1", end, status=status)
        for i, (end, status) in enumerate(cases)
    ]
    survival_df = subscription_survival(
        spark, write_tables(tmp_path, src_subscriptions=subscriptions)
    )
    assert_rows_equal(
        survival_df, [("BASIC", 10, 4, 1, 0.75), ("BASIC", 20, 2, 1, 0.375)]
    )


def test_leading_digits_ignore_order_of_magnitude(spark, tmp_path):
    expenses = [
        expense(i, amount) for i, amount in enumerate([0.09, 9.5, 9e9, 999.999, 0.001])
    ]
    digits_df = expense_leading_digits(
        spark, write_tables(tmp_path, src_expenses=expenses)
    )
    assert_rows_equal(
        digits_df.select("digit", "share"),
        [(1, 0.25), *((digit, 0.0) for digit in range(2, 9)), (9, 0.75)],
    )


def test_leading_digits_handle_extreme_amounts(spark, tmp_path):
    expenses = [
        expense(i, amount)
        for i, amount in enumerate([1e17, 1e30, 7.5e30, 1.7e308, float("inf")])
    ]
    digits_df = expense_leading_digits(
        spark, write_tables(tmp_path, src_expenses=expenses)
    )
    assert_rows_equal(
        digits_df.filter("expenses > 0").select("digit", "expenses"), [(1, 3), (7, 1)]
    )


def test_label_variants_are_detected_across_feeds(spark, tmp_path):
    sales = [sale(1, country="Río Sur"), sale(2, country=" río sur")]
    customers = [customer(1, country="Rio Sur\t"), customer(2, segment="Rio Sur")]
    variants_df = label_variants(
        spark, write_tables(tmp_path, src_transactions=sales, src_customers=customers)
    )
    assert_rows_equal(variants_df, [("country", "RIO SUR\t", 1, "RÍO SUR")])


def test_sale_total_check_has_one_cent_tolerance(spark, tmp_path):
    sales = [
        sale(i, usd, quantity=3.0, unit_price_usd=3.33)
        for i, usd in enumerate([9.99, 10.0, 10.01, 9.0])
    ]
    mismatches_df = sale_total_mismatches(
        spark, write_tables(tmp_path, src_transactions=sales)
    )
    assert_rows_equal(
        mismatches_df.select("transaction_id", "difference_usd"),
        [(2, 0.02), (3, -0.99)],
    )
