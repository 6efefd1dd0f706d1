"""Tests for data mart edge cases, using datasets small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from ledgerloom.books import Books
from ledgerloom.cash.queries import country_cash_flow
from ledgerloom.functions.period import REPORTING_PERIOD, Period
from ledgerloom.mart import queries, star, views
from ledgerloom.mart.staging import stage_booked
from ledgerloom.sources.feeds import SUBSCRIPTIONS
from tests.support import (
    assert_rows_equal,
    customer,
    expense,
    sale,
    subscription,
    write_tables,
)


def test_calendar_numbers_weeks_from_first_monday_of_each_year(spark):
    period = Period.of(2016, 2027)
    days = [
        period.first_day + timedelta(offset)
        for offset in range((period.last_day - period.first_day).days + 1)
    ]
    expected = [
        (day, int(f"{day:%Y%m%d}"), int(f"{day:%W}"), int(day.weekday() > 4))
        for day in days
    ]
    assert_rows_equal(
        star.dim_calendar(spark, period).select(
            "date_day", "date_key", "week_of_year", "is_weekend"
        ),
        expected,
    )


def test_subscription_date_keys_are_ordered_and_require_end_date(spark, tmp_path):
    subscriptions = [
        subscription(1, "2024-5-1", "2024-2-1"),
        subscription(2, None, "2024-2-1"),
        subscription(3, "2024-2-1", None),
    ]
    fact_df = queries.fact_subscriptions(
        spark, write_tables(tmp_path, src_subscriptions=subscriptions)
    )
    expected = [("1", 20240201, 20240501), ("2", 20240201, 20240201), ("3", None, None)]
    assert_rows_equal(
        fact_df.select("subscription_key", "start_date_key", "end_date_key"), expected
    )


def test_mrr_counts_month_starts_before_end_date_once_per_customer_row(spark, tmp_path):
    subscriptions = [
        subscription(1, "2024-1-2", "2024-4-1"),
        subscription(2, "2024-1-1", "2024-9-1", customer_id=None),
    ]
    customers = [customer(1), customer(1, segment="Large"), customer(None)]
    mrr_df = queries.monthly_mrr(
        spark,
        write_tables(
            tmp_path, src_subscriptions=subscriptions, src_customers=customers
        ),
    )
    assert_rows_equal(
        mrr_df, [(2024, month, "NORLAND", "BASIC", 1, 20.0) for month in (2, 3)]
    )


@pytest.mark.parametrize(("keep_open_ended", "months"), [(False, []), (True, [11, 12])])
def test_mrr_includes_open_ended_subscriptions_only_when_enabled(
    spark, tmp_path, keep_open_ended, months
):
    subscriptions = [subscription(1, "2024-11-1", None)]
    feeds = Books(
        spark,
        write_tables(
            tmp_path, src_subscriptions=subscriptions, src_customers=[customer(1)]
        ),
    )
    fact_df = star.FACT_SUBSCRIPTIONS.from_staged(
        stage_booked(feeds.subscriptions(), SUBSCRIPTIONS, keep_open_ended)
    )
    mrr_df = views.monthly_mrr(
        fact_df, star.DIM_CUSTOMERS.from_books(feeds), REPORTING_PERIOD
    )
    assert_rows_equal(mrr_df.select("mes"), zip(months))


@pytest.mark.parametrize(("per_quarter", "counts"), [(False, [1, 2]), (True, [3])])
def test_new_customers_are_counted_at_monthly_or_quarterly_grain(
    spark, tmp_path, per_quarter, counts
):
    customers = [customer(1), customer(2), customer(3, registration_date="2024-3-1")]
    dim_df = star.DIM_CUSTOMERS.from_books(
        Books(spark, write_tables(tmp_path, src_customers=customers))
    )
    view_df = views.new_customers_by_channel(dim_df, REPORTING_PERIOD, per_quarter)
    assert_rows_equal(
        view_df, [(2024, "Q1", "NORLAND", "WEB", count) for count in counts]
    )


def test_null_channel_gets_cac_but_is_excluded_from_spend_split(spark, tmp_path):
    channels = ["Web", "Web", "Fair", None]
    customers = [
        customer(i, acquisition_channel=channel) for i, channel in enumerate(channels)
    ]
    data_dir = write_tables(
        tmp_path,
        src_customers=customers,
        src_expenses=[expense(1, 0.5, category="marketing")],
    )
    expected = [(2024, "WEB", 2, 0.13), (2024, "FAIR", 1, 0.25), (2024, None, 1, 0.25)]
    assert_rows_equal(queries.cac_by_channel(spark, data_dir), expected)


def test_top_country_breaks_rounded_revenue_ties_by_name_with_nulls_last(
    spark, tmp_path
):
    sales = [
        sale(1, 0.3, country=None),
        sale(2, 0.1, country="b"),
        sale(3, 0.2, country="b"),
        sale(4, 0.3, country="a"),
    ]
    assert_rows_equal(
        queries.top_revenue_country(
            spark, write_tables(tmp_path, src_transactions=sales)
        ),
        [("A", 2024, 0.3)],
    )


def test_multi_year_period_aggregates_each_year_separately(spark, tmp_path):
    days = ["2022-12-31", "2023-11-1", "2023-12-1", "2024-11-1", "2025-1-1"]
    data_dir = write_tables(
        tmp_path,
        src_transactions=[sale(i, transaction_date=day) for i, day in enumerate(days)],
    )
    period = Period.of(2023, 2024)
    revenue_df = queries.monthly_revenue(spark, data_dir, period).select("anio", "mes")
    ytd_df = country_cash_flow(spark, data_dir, period).select(
        "month_start", "ytd_fcf_usd"
    )
    assert_rows_equal(revenue_df, [(2023, 11), (2023, 12), (2024, 11)])
    assert_rows_equal(
        ytd_df,
        [
            (date(2023, 11, 1), 100.0),
            (date(2023, 12, 1), 200.0),
            (date(2024, 11, 1), 100.0),
        ],
    )
