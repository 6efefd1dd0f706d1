"""Tests that compare spend reports without a SQL definition against brute-force reference implementations."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ledgerloom.operators import ordered
from ledgerloom.sources import scratch
from ledgerloom.spend import providers, queries
from tests.brute_force import connected_groups, one_edit_apart
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    run_sql_definition,
    expense,
    write_tables,
)


def reference_sigma_clip(data_dir: str) -> list[tuple]:
    by_category, outliers = defaultdict(list), []
    for row in run_sql_definition("booked_expenses", data_dir).to_pylist():
        by_category[row["category"]].append((row["expense_id"], row["amount_usd"]))
    for category, remaining in by_category.items():
        iteration, previous_size = 0, None
        while (
            len(remaining) != previous_size
            and len({amount for _, amount in remaining}) > 1
        ):
            iteration, previous_size = iteration + 1, len(remaining)
            distribution = statistics.NormalDist.from_samples(
                [math.log(amount) for _, amount in remaining]
            )
            scored = [
                (key, amount, distribution.zscore(math.log(amount)))
                for key, amount in remaining
            ]
            outliers += [
                (key, category, amount, iteration, z_score)
                for key, amount, z_score in scored
                if abs(z_score) > 3
            ]
            remaining = [
                (key, amount) for key, amount, z_score in scored if abs(z_score) <= 3
            ]
    return outliers


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_outliers_match_reference_sigma_clipping(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows_equal(
        queries.expense_outliers(spark, data_dir), reference_sigma_clip(data_dir)
    )


@pytest.mark.parametrize("summary_rows", [100, 0])
def test_iterative_clipping_detects_outliers_masked_by_extreme_values(
    spark, tmp_path, monkeypatch, summary_rows
):
    monkeypatch.setattr(scratch, "SUMMARY_ROWS", summary_rows)
    rows = [
        expense(i, amount, category=None)
        for i, amount in enumerate([1e30, 1e-3, 101.0, *[100.0] * 30])
    ]
    rows += [expense(i, category="same") for i in range(20)] + [
        expense(99, category="single")
    ]
    data_dir = write_tables(tmp_path, src_expenses=rows)
    outliers = queries.expense_outliers(spark, data_dir).collect()
    assert sorted((row.expense_id, row.flagged_in) for row in outliers) == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]
    assert_rows_equal(outliers, reference_sigma_clip(data_dir))


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_provider_name_groups_match_pairwise_comparison(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    amounts = defaultdict(list)
    expected = []
    for row in run_sql_definition("booked_expenses", data_dir).to_pylist():
        if name := (row["provider"] or "").strip(" ").upper():
            amounts[name].append(row["amount_usd"])
    for group in connected_groups(
        amounts, (pair for pair in combinations(amounts, 2) if one_edit_apart(*pair))
    ):
        canonical_name = min(group, key=lambda name: (-len(amounts[name]), name))
        group_spend = sum(sum(amounts[name]) for name in group)
        expected += [
            (name, len(amounts[name]), canonical_name, len(group), group_spend)
            for name in group
        ]
    assert_rows_equal(queries.provider_name_groups(spark, data_dir), expected)


def assert_frequent_items(frequent_rows, exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {row.provider: row.expenses for row in frequent_rows}
    assert {row.total_expenses for row in frequent_rows} == {total}
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    assert all(exact_counts[name] >= 0.004 * total for name in estimates)
    assert all(
        abs(estimate - exact_counts[name]) <= 0.001 * total
        for name, estimate in estimates.items()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_frequent_providers_are_found(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    names = (
        run_sql_definition("booked_expenses", data_dir)["provider"]
        .drop_null()
        .to_pylist()
    )
    frequent_rows = queries.approx_frequent_providers(spark, data_dir).collect()
    assert_frequent_items(
        frequent_rows, Counter(name.strip(" ").upper() for name in names)
    )


def test_sketch_error_bounds_hold_when_cardinality_exceeds_capacity(spark):
    provider_expr = "CASE WHEN id % 200 = 0 THEN 'JUST IN' WHEN id % 251 = 1 THEN 'JUST OUT' WHEN id % 3 = 0 THEN 'HOT' END"
    expenses_df = spark.range(300_000).selectExpr(
        f"coalesce({provider_expr}, string(id)) AS provider"
    )
    exact_counts = Counter(expenses_df.toArrow()["provider"].to_pylist())
    assert_frequent_items(
        providers.find_frequent_providers(expenses_df).collect(), exact_counts
    )


@pytest.mark.parametrize(
    "query", [queries.double_booked_expenses, queries.expense_audit_sample]
)
def test_audit_results_are_unchanged_when_rows_are_split_across_tasks(
    spark, messy_dir, configure, monkeypatch, query
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 2)
    assert_matches_definition(query(spark, messy_dir), query.__name__, messy_dir)
