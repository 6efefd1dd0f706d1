from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnotnull, lit, pmod

from ledgerloom.books import Books
from ledgerloom.cash.orphans import propose_sale_matches
from ledgerloom.cash.queries import match_orphan_payments
from ledgerloom.operators import ordered
from ledgerloom.operators.joins import union_all
from tests.support import (
    assert_rows_equal,
    run_sql_definition,
    payment,
    sale,
    write_tables,
)


def proposals(spark, base_dir, sales, payments):
    data_dir = write_tables(base_dir, src_transactions=sales, src_payments=payments)
    return match_orphan_payments(spark, data_dir).select(
        "payment_id", "proposed_transaction_id", "candidates"
    )


def test_payments_match_latest_unmatched_sale_without_reuse(spark, tmp_path):
    sales = [
        sale(i, transaction_date=day)
        for i, day in enumerate(["2024-2-1", "2024-2-20", "2024-6-1"], 1)
    ]
    payments = [
        payment(i, stated_id, payment_date=f"2024-3-{i}")
        for i, stated_id in enumerate([None, 404, None], 1)
    ]
    assert_rows_equal(
        proposals(spark, tmp_path, sales, payments),
        [(1, 2, 2), (2, 1, 2), (3, None, 0)],
    )


def test_payment_must_equal_outstanding_balance(spark, tmp_path):
    payments = [
        payment(1, 1, 60.0),
        payment(2, 2, 40.0),
        payment(3, None, 40.0),
        payment(4, None, 100.0),
    ]
    assert_rows_equal(
        proposals(spark, tmp_path, [sale(1, 100.0), sale(2, 40.0)], payments),
        [(3, 1, 1), (4, None, 0)],
    )


def test_sale_outside_lookback_window_is_not_proposed(spark, tmp_path):
    assert_rows_equal(
        proposals(
            spark, tmp_path, [sale(1, transaction_date="2023-1-1")], [payment(1, None)]
        ),
        [(1, None, 0)],
    )


def test_lookback_window_is_120_days(spark, tmp_path):
    sales = [
        sale(i, transaction_date=day)
        for i, day in enumerate(["2023-12-31", "2024-1-1", "2024-4-30"], 1)
    ]
    assert_rows_equal(
        proposals(spark, tmp_path, sales, [payment(1, None, payment_date="2024-4-30")]),
        [(1, 3, 2)],
    )


def test_matches_are_unchanged_when_skewed_amount_is_split_across_tasks(
    spark, tmp_path, monkeypatch, configure
):
    sales = [
        sale(i, transaction_date=f"2024-{i % 12 + 1}-{i % 5 + 1}") for i in range(60)
    ]
    payments = [
        payment(i, None, payment_date=f"2024-{i % 9 + 1}-{i % 7 + 1}")
        for i in range(50)
    ]
    data_dir = write_tables(tmp_path, src_transactions=sales, src_payments=payments)
    baseline_rows = match_orphan_payments(spark, data_dir).collect()
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 20)
    assert_rows_equal(
        match_orphan_payments(spark, data_dir), list(map(tuple, baseline_rows))
    )


def test_unmatched_sales_are_not_reshuffled_for_every_rule(spark, tmp_path, moved):
    sales = [
        sale(0, transaction_date="2024-2-20"),
        *(sale(i, transaction_date="2024-2-1") for i in range(1, 5000)),
    ]
    payments = [payment(1, None), payment(2, None, 99.5)]
    assert_rows_equal(
        proposals(spark, tmp_path, sales, payments), [(1, 0, 5000), (2, None, 0)]
    )
    assert 0 < moved("shuffleRecordsWritten") < 5 * len(sales)


def test_matches_are_correct_when_skewed_date_is_split_across_tasks(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 20)
    matches_df = proposals(
        spark,
        tmp_path,
        [sale(i) for i in range(60)],
        [payment(i, None) for i in range(50)],
    )
    assert_rows_equal(matches_df, [(i, 59 - i, 60) for i in range(50)])


def test_advance_instalment_and_near_payments_match_by_their_own_rules(spark, tmp_path):
    sales = [
        sale(i, usd)
        for i, usd in enumerate([100.0, 300.01, 20.0, 5000.0, 900.0, 700.0, 701.0], 1)
    ]
    cases = [
        (100.0, "2024-2-23"),
        (150.0, "2024-3-5"),
        (150.01, "2024-4-5"),
        (19.0, "2024-3-2"),
        (5020.0, "2024-3-2"),
    ]
    too_early = (900.0, "2024-2-22")
    unpaired_instalment = (450.0, "2024-3-2")
    ambiguous = (700.5, "2024-3-2")
    cases += [too_early, unpaired_instalment, ambiguous]
    payments = [
        payment(i, None, usd, payment_date=day) for i, (usd, day) in enumerate(cases)
    ]
    matches_df = match_orphan_payments(
        spark, write_tables(tmp_path, src_transactions=sales, src_payments=payments)
    )
    expected = [
        (1, "advance"),
        (2, "instalment"),
        (2, "instalment"),
        (3, "near"),
        (4, "near"),
        *[(None, None)] * 3,
    ]
    assert (
        matches_df.orderBy("payment_id")
        .select("proposed_transaction_id", "rule")
        .collect()
        == expected
    )


def test_payment_for_rejected_sale_is_not_an_orphan(spark, tmp_path):
    assert_rows_equal(
        proposals(spark, tmp_path, [sale(1, -100.0), sale(2)], [payment(1, 1)]), []
    )


def test_undated_rows_fall_back_to_received_date(spark, tmp_path):
    matches_df = proposals(
        spark,
        tmp_path,
        [sale(1, transaction_date=None)],
        [payment(1, None, payment_date="soon")],
    )
    assert_rows_equal(matches_df, [(1, 1, 1)])


def test_each_orphan_in_messy_data_is_listed_once(spark, messy_dir):
    sale_ids = set(
        run_sql_definition("distinct_sales", messy_dir)["transaction_id"]
        .drop_null()
        .to_pylist()
    )
    payments = run_sql_definition("booked_payments", messy_dir).to_pylist()
    orphans = [row for row in payments if row["transaction_id"] not in sale_ids]
    matches = match_orphan_payments(spark, messy_dir).collect()
    proposal_counts = Counter(
        (row.proposed_transaction_id, row.rule) for row in matches if row.rule
    )
    assert sorted(row.payment_id for row in matches) == sorted(
        row["payment_id"] for row in orphans
    )
    assert len(proposal_counts) == len(dict(proposal_counts.keys())) > 0
    assert all(
        count == (2 if rule == "instalment" else 1)
        for (_, rule), count in proposal_counts.items()
    )


def test_recovers_most_held_out_transaction_ids(spark, sample_dir):
    feeds = Books(spark, sample_dir)
    payments_df = feeds.payments().join(feeds.sales(), "transaction_id", "semi")
    is_holdout = pmod(F.hash("payment_id"), lit(50)) == 0

    matches = propose_sale_matches(
        payments_df.where(is_holdout), feeds.sales(), payments_df.where(~is_holdout)
    ).toPandas()

    is_correct = matches.proposed_transaction_id == matches.stated_transaction_id
    is_proposed = matches.proposed_transaction_id.notna()
    assert is_correct.mean() > 0.65
    assert is_correct[matches.rule == "exact"].mean() > 0.7
    assert (
        is_correct[
            is_proposed & (matches.rule == "exact") & (matches.candidates == 1)
        ].mean()
        > 0.95
    )


@pytest.fixture(scope="module")
def planted(spark, sample_dir):
    """Return proposed matches for synthetic advances, instalments and underpayments that replace some real payments."""
    feeds = Books(spark, sample_dir)
    bucket = pmod(F.hash("transaction_id"), lit(120))
    half_total = F.round(col("total_usd") / 2, 2)
    payment_schedules = [
        [(col("total_usd"), -3)],
        [(half_total, 5), (col("total_usd") - half_total, 25)],
        [(col("total_usd") - 0.37, 4)],
    ]
    orphans_df = union_all(
        feeds.sales()
        .where((bucket == i) & isnotnull("transaction_date"))
        .withColumns(
            {
                "payment_id": bucket,
                "amount_usd": usd,
                "payment_date": date_add("transaction_date", offset_days),
            }
        )
        for i, schedule in enumerate(payment_schedules)
        for usd, offset_days in schedule
    )
    matches = propose_sale_matches(
        orphans_df,
        feeds.sales(),
        feeds.payments().where(bucket >= len(payment_schedules)),
    ).toPandas()
    matches["way"] = matches.payment_id.map(
        dict(enumerate(["advance", "instalment", "near"]))
    )
    return matches.assign(
        is_right=matches.proposed_transaction_id == matches.stated_transaction_id
    )


# Recall thresholds are low because many sample sales share a price, so an older open sale often matches too.
@pytest.mark.parametrize(
    "rule, recall, precision",
    [("advance", 0.4, 0.9), ("instalment", 0.35, 0.8), ("near", 0.07, 0.65)],
)
def test_fallback_rules_meet_recall_and_precision_thresholds(
    planted, rule, recall, precision
):
    assert planted.is_right[planted.way == rule].mean() > recall
    assert planted.is_right[planted.rule == rule].mean() > precision
