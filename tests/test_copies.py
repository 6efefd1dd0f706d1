"""Tests for deduplication that first finds candidate rows by id. All rows are synthetic."""

import random
from collections import Counter

import pytest

from ledgerloom.operators import copies
from ledgerloom.operators.copies import count_duplicates, find_duplicates, deduplicate
from ledgerloom.plans import onboarding
from ledgerloom.plans.extract import extract
from ledgerloom.plans.onboarding import onboard
from ledgerloom.sources.tables import create_small_df
from tests.support import assert_rows_equal, write_delivery


@pytest.mark.parametrize(
    "key, words", [("id", copies.BITMAP_WORDS), ("id", 1), ("a.b", 4), ("absent", 1)]
)
def test_duplicate_counts_are_exact_for_any_key_and_bitmap_size(
    spark, monkeypatch, key, words
):
    monkeypatch.setattr(copies, "BITMAP_WORDS", words)
    rng = random.Random(1)
    rows = [
        (rng.choice([None, rng.randrange(300)]), rng.choice([None, *"ab"]))
        for _ in range(500)
    ]
    counts_df = count_duplicates(
        create_small_df(spark, rows, "id bigint, `a.b` string"), key
    )
    assert_rows_equal(
        counts_df, [(*row, count) for row, count in Counter(rows).items()]
    )


def test_normalizes_negative_zero_in_unique_and_duplicate_rows(spark):
    df = create_small_df(
        spark, [(1, -0.0), (2, -0.0), (2, 0.0)], "id bigint, usd double"
    )
    assert [str(row.usd) for row in deduplicate(df, "id").collect()] == ["0.0", "0.0"]


def test_onboarding_shuffles_full_rows_only_for_duplicate_ids(
    warehouse, tmp_path, moved
):
    rng = random.Random(1)
    lines = [
        f"{i},25/03/2024,{rng.randbytes(500).hex()},Rent,5,Norland\n"
        for i in range(2000)
    ]
    text = "expense_id,expense_date,provider,category,amount_usd,country\n" + "".join(
        lines + lines[:20]
    )
    report = onboard(write_delivery(tmp_path / "in", expenses=text), warehouse)
    actual_df = report.filter("table_name = 'src_expenses'").select(
        "layout", "parsed", "ids"
    )
    assert_rows_equal(actual_df, [("d/M/yyyy", 2000, 2000)])
    assert warehouse.read("fact_expenses").count() == 2000
    assert 0 < moved("shuffleBytesWritten") < len(text) / 4
    # The CSV lines and the raw, staging and fact tables each contain every provider value.
    assert moved("bytesWritten") < 3 * len(text)


@pytest.mark.parametrize("words", [copies.BITMAP_WORDS, 1])
@pytest.mark.parametrize(
    "rows, ids, least_id",
    [
        pytest.param([], 0, None, id="no rows"),
        pytest.param(
            [(None, "a"), (None, "a"), (None, None)], 0, None, id="only null ids"
        ),
        pytest.param([(10, "a"), (9, "a"), (None, "a")], 2, "9", id="no repeats"),
        pytest.param(
            [(i % 150, "a" if i % 4 else None) for i in range(200)],
            150,
            "0",
            id="copies and conflicts",
        ),
    ],
)
def test_find_duplicates_returns_duplicates_and_id_statistics(
    spark, monkeypatch, words, rows, ids, least_id
):
    monkeypatch.setattr(copies, "BITMAP_WORDS", words)
    df = create_small_df(spark, rows, "id bigint, `a.b` string")
    duplicates = find_duplicates(df, "id")
    assert (duplicates.ids, duplicates.least_id) == (ids, least_id)
    assert_rows_equal(
        count_duplicates(df, "id", duplicates),
        [(*row, count) for row, count in Counter(rows).items()],
    )


def test_onboarding_loads_same_rows_as_extract_with_one_extra_scan(
    warehouse, tmp_path, monkeypatch, moved
):
    monkeypatch.setattr(onboarding, "transform", lambda *_: None)
    lines = [
        f"{expense_id},2024-03-25,5\n" for expense_id in [*range(2000), 7, 7, "", ""]
    ]
    expenses = "expense_id,expense_date,amount_usd\n" + "".join(lines)
    delivery = write_delivery(
        tmp_path / "in", expenses=expenses, payments="payment_id,payment_date\n"
    )

    extract_report = extract(delivery, warehouse).drop("columns_with_nulls").collect()
    extract_records_read = moved("recordsRead")
    report = onboard(delivery, warehouse)
    onboarding_records_read = moved("recordsRead") - extract_records_read

    assert onboarding_records_read < extract_records_read + 1.1 * len(lines)
    assert_rows_equal(
        warehouse.read("load_report").drop("columns_with_nulls"), extract_report
    )
    actual_df = report.filter("column_name IN ('expense_date', 'payment_date')").select(
        "parsed", "ids", "least_id"
    )
    assert_rows_equal(actual_df, [(2001, 2000, "0"), (0, 0, None)])
