"""Test sketch-based distinct buyer counts and quantiles against exact values."""

from collections import defaultdict

import pytest

from ledgerloom.customers import queries
from ledgerloom.customers.estimates import QUANTILES
from tests.support import run_sql_definition

pytestmark = pytest.mark.parametrize("tables", ["large_sample_dir", "messy_dir"])


def test_approx_buyer_counts_are_within_five_percent_at_every_level(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    buyers = defaultdict(list)
    for sale in (
        run_sql_definition("year_sales", data_dir)
        .select(["customer_id", "month_start", "country"])
        .to_pylist()
    ):
        buyer, month, country = sale.values()
        if buyer is not None:
            buyers["month_country", month, country].append(buyer)
            buyers["month", month, None].append(buyer)
            buyers["country", None, country].append(buyer)
            buyers["year", None, None].append(buyer)

    estimates = queries.approx_buyers(spark, data_dir).collect()

    assert len(estimates) == len(buyers)
    for row in estimates:
        ids = buyers[row.level, row.month_start, row.country]
        assert row.sales == len(ids)
        assert row.buyers == pytest.approx(len(set(ids)), rel=0.05)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    amounts_by_group = defaultdict(list)
    for sale in (
        run_sql_definition("year_sales", data_dir)
        .select(["month_start", "country", "total_usd"])
        .to_pylist()
    ):
        amounts_by_group[sale["month_start"], sale["country"]].append(sale["total_usd"])

    estimates = queries.approx_sale_quantiles(spark, data_dir).collect()

    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row.month_start, row.country]
        assert row.sales == len(amounts)
        assert min(amounts) <= row.p50_usd <= row.p90_usd <= row.p99_usd <= max(amounts)
        for name, quantile in QUANTILES.items():
            assert (
                sum(amount < row[name] for amount in amounts)
                <= (quantile + 0.005) * len(amounts) + 1
            )
            assert (
                sum(amount <= row[name] for amount in amounts)
                >= (quantile - 0.005) * len(amounts) - 1
            )
