"""Tests for extracting CSV files into raw tables. The files are synthetic, and some are deliberately malformed."""

import logging
import math
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerloom.plans.extract import LOAD_REPORT, extract
from ledgerloom.quality import validation
from ledgerloom.quality.validation import load_raw_table, apply_ingest_rules
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.feeds import (
    EXPENSES,
    FEEDS,
    PAYMENTS,
    SUBSCRIPTIONS,
    TRANSACTIONS,
)
from ledgerloom.sources.tables import nan_as_null
from ledgerloom.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, expense, frame, sale, write_delivery


def read_csv(spark, folder, feed, text, **options):
    (folder / feed.file_name).write_bytes(text.encode())
    return Delivery(str(folder), **options).read(spark, feed)


def test_missing_folder_error_includes_path(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        extract(Delivery(str(tmp_path / "nowhere")), warehouse)


def test_missing_file_is_reported_before_loading_any_table(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="subscriptions.csv"):
        extract(write_delivery(tmp_path / "in", subscriptions=None), warehouse)
    assert warehouse.tables() == []


def test_extract_rerun_overwrites_raw_tables(warehouse, tmp_path):
    delivery = write_delivery(tmp_path / "in")
    first_report = extract(delivery, warehouse).collect()
    assert_rows_equal(extract(delivery, warehouse), first_report)
    assert set(warehouse.tables()) == {LOAD_REPORT, *(feed.name for feed in FEEDS)}
    assert all(
        warehouse.read(row.feed).count() == row.rows_loaded > 0 for row in first_report
    )


def test_invalid_file_leaves_raw_table_unchanged(spark, warehouse, tmp_path):
    extract(write_delivery(tmp_path / "good"), warehouse)
    original_rows = warehouse.read(PAYMENTS.name).collect()
    with pytest.raises(PySparkException, match="payment_id is not a bigint"):
        extract(
            write_delivery(
                tmp_path / "bad", payments="payment_id,amount_usd\nfirst,5\n"
            ),
            warehouse,
        )
    assert_rows_equal(
        Warehouse(spark, warehouse.root).read(PAYMENTS.name), original_rows
    )


def test_write_error_fails_job(spark, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Py4JJavaError):
        extract(
            write_delivery(tmp_path / "in"), Warehouse(spark, str(tmp_path / "file"))
        )


def test_maps_columns_by_header_and_parses_null_markers(spark, tmp_path):
    text = (
        '﻿amount_usd,method,payment_id,note.1\r\n1.5, card ,1,x\r\nNaN,"N/A",NULL,\r\n'
    )
    df = read_csv(spark, tmp_path, PAYMENTS, text)
    assert df.columns == ["amount_usd", "payment_method", "payment_id", "note.1"]
    assert_rows_equal(df, [(1.5, " card ", 1, "x"), (None, None, None, None)])


def test_type_mismatch_raises_instead_of_casting_to_null(spark, tmp_path):
    with pytest.raises(PySparkException, match="payment_id is not a bigint: P-1"):
        read_csv(spark, tmp_path, PAYMENTS, "payment_id\nP-1\n").collect()
    assert_rows_equal(
        read_csv(spark, tmp_path, PAYMENTS, "payment_id\nP-1\n", text_ids=True),
        [("P-1",)],
    )


def test_parses_dates_with_custom_format(warehouse, tmp_path):
    payments = "payment_id,payment_date\n1,10/03/2024 02:30\n2,30/02/2024 10:00\n3,2024-03-10\n"
    folder = write_delivery(tmp_path / "in", payments=payments).folder
    extract(Delivery(folder, date_format="dd/MM/yyyy HH:mm"), warehouse)
    assert_rows_equal(
        warehouse.read(PAYMENTS.name), [(1, date(2024, 3, 10)), (2, None), (3, None)]
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    providers = [
        ' a, "b" ',
        "two\nlines",
        "cr\rlf\r\n",
        "back\\",
        '\\"',
        "#1",
        "\t",
        "é𝒜",
        '"',
        "x" * 100_000,
        None,
    ]
    providers += ["lone\r", '\0"\0']
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        expense(2**63 - 1 - i, math.pi * 10**i, provider=name, received_at=timestamp)
        for i, name in enumerate(providers)
    ]
    original_df = frame(spark, EXPENSES, [*rows, {}])
    delivery = Delivery(str(tmp_path))
    delivery.write(original_df, EXPENSES)
    assert set(delivery.read(spark, EXPENSES).collect()) == set(original_df.collect())


def test_applies_per_column_date_formats_and_warns_on_unparseable_dates(
    spark, warehouse, tmp_path, caplog
):
    header = "subscription_id,start_date,end_date\n"
    df = read_csv(
        spark,
        tmp_path,
        SUBSCRIPTIONS,
        header + "1,2024-3-1,2/4/2024\n2,,2024-4-2\n3,1/3/2024,soon\n",
    )
    with caplog.at_level(logging.WARNING):
        load_raw_table(df, SUBSCRIPTIONS, warehouse, {"end_date": "d/M/yyyy"})
    expected = [
        (1, date(2024, 3, 1), date(2024, 4, 2)),
        (2, None, None),
        (3, None, None),
    ]
    assert_rows_equal(warehouse.read(SUBSCRIPTIONS.name), expected)
    assert "lost unreadable dates in start_date (1), end_date (2)" in caplog.text


def test_skips_rules_for_missing_columns(spark, warehouse, tmp_path):
    df = read_csv(
        spark,
        tmp_path,
        TRANSACTIONS,
        "date,quantity,a.b\n2024-1-2,1,x\nsoon,2,\n2024-01-03,-1,z\n",
    )
    load_raw_table(df, TRANSACTIONS, warehouse)
    assert_rows_equal(
        warehouse.read(TRANSACTIONS.name),
        [(date(2024, 1, 2), 1.0, "x"), (None, 2.0, None)],
    )


def test_deduplicates_on_raw_values(spark):
    rows = [
        sale(1),
        sale(1),
        sale(1, transaction_date="2024-3-1"),
        sale(1, country="NORLAND"),
    ]
    rows += [sale(None, None), sale(None, math.nan)]
    assert (
        apply_ingest_rules(
            nan_as_null(frame(spark, TRANSACTIONS, rows), TRANSACTIONS), TRANSACTIONS
        ).count()
        == 4
    )


@pytest.mark.parametrize("first_negatives", [100, 1])
@pytest.mark.parametrize(
    ("rows", "survivors"),
    [
        pytest.param(
            [sale(1, None), sale(2, 0.0)], [1, 2], id="nulls stay without a negative"
        ),
        pytest.param(
            [sale(1, None), sale(2, 0.0), sale(3, -1.0)],
            [2],
            id="a negative takes the nulls with it",
        ),
        pytest.param(
            [sale(1, quantity=None), sale(2, -1.0, quantity=-1.0)],
            [1],
            id="a dropped row enforces nothing",
        ),
        pytest.param(
            [sale(1, -1.0), sale(2, None, quantity=-1.0), sale(3, quantity=None)],
            [3],
            id="nor a null one",
        ),
        pytest.param(
            [sale(1, -1.0), sale(2, quantity=-1.0), sale(3, quantity=None)],
            [],
            id="two columns in turn",
        ),
    ],
)
def test_non_negative_rules_are_applied_sequentially(
    spark, warehouse, monkeypatch, rows, survivors, first_negatives
):
    monkeypatch.setattr(validation, "FIRST_NEGATIVES", first_negatives)
    stats = load_raw_table(frame(spark, TRANSACTIONS, rows), TRANSACTIONS, warehouse)
    assert (
        sorted(
            row.transaction_id for row in warehouse.read(TRANSACTIONS.name).collect()
        )
        == survivors
    )
    assert (stats.rows_read, stats.amount_dropped) == (
        len(rows),
        len(rows) - len(survivors),
    )


def test_validation_warns_on_nulls_duplicates_and_negatives(spark, warehouse, caplog):
    rows = [expense(1), expense(1), expense(2, -5.0), expense(3, provider=None)]
    with caplog.at_level(logging.WARNING):
        load_raw_table(frame(spark, EXPENSES, rows), EXPENSES, warehouse)
    assert caplog.messages == [
        "src_expenses: nulls in provider (1)",
        "src_expenses: dropped 1 repeated rows",
        "src_expenses: negative amounts in amount_usd (1); dropped 1 rows",
    ]


@pytest.mark.parametrize(
    ("lines", "counts"),
    [
        pytest.param("", (0, 0, 0, {}), id="no rows"),
        pytest.param("1,soon,-1\n2,2024-1-2,\n", (2, 0, 0, {}), id="all dropped"),
        pytest.param(",,\n,,\n", (2, 1, 1, {}), id="only nulls"),
        pytest.param(
            "1,soon,5\n1,soon,5\n1,,5\n2,2024-1-2,5\n3,late,-1\n",
            (5, 3, 2, {"expense_date": 1}),
            id="mixed",
        ),
    ],
)
def test_row_and_date_counts_match_stored_table(
    spark, warehouse, tmp_path, lines, counts
):
    df = read_csv(spark, tmp_path, EXPENSES, "expense_id,date,amount_usd\n" + lines)
    stats = load_raw_table(df, EXPENSES, warehouse)
    assert (
        stats.rows_read,
        stats.rows_loaded,
        stats.null_dates,
        stats.lost_dates,
    ) == counts
    assert warehouse.read(EXPENSES.name).count() == stats.rows_loaded


def test_row_count_does_not_rescan_raw_table(spark, warehouse, moved):
    df = frame(spark, EXPENSES, [expense(i, i - 1.0) for i in range(1000)]).coalesce(1)
    assert (
        load_raw_table(
            warehouse.write("delivered", df), EXPENSES, warehouse
        ).rows_loaded
        == 999
    )
    # One scan checks for negative amounts, and deduplication takes three more.
    assert moved("recordsRead") == 4 * 1000
