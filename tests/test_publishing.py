"""Tests for jobs that write derived tables: converted facts, the pseudonymised mart, the export audit and onboarding."""

import hmac
import json
import logging
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.cli import main
from ledgerloom.incremental.audit import ExportAudit
from ledgerloom.mart import pseudonyms, star
from ledgerloom.mart.conversion import CONVERSION_COLUMNS, CONVERTED_REVENUE_TABLE
from ledgerloom.mart.queries import (
    SECRET_ENV_VAR,
    build_multicurrency_facts,
    publish_pseudonymised_mart,
)
from ledgerloom.plans.onboarding import ONBOARDING_REPORT, detect_date_formats
from ledgerloom.sources.feeds import CUSTOMERS, SUBSCRIPTIONS
from ledgerloom.sources.warehouse import Warehouse
from tests.support import (
    CLEAN_CSV,
    assert_rows_equal,
    customer,
    frame,
    payment,
    sale,
    write_delivery,
    write_tables,
)

# Dummy secret used only in tests.
SECRET = "made-up-secret"


def test_converted_facts_are_written_to_separate_tables_and_exposed_in_view(
    spark, warehouse, tmp_path
):
    sales = [sale(1, currency_key=7, total_local_currency=10.0), sale(2)]
    currencies = [{"currency_key": 7, "usd_conv_rate": 3.0}]
    data_dir = write_tables(
        tmp_path / "in", src_transactions=sales, currencies=currencies
    )
    warehouse.write("fact_transactions", spark.range(1))
    build_multicurrency_facts(spark, data_dir, warehouse_dir=warehouse.root)
    assert warehouse.read("fact_transactions").columns == ["id"]
    for table in (star.FACT_TRANSACTIONS, star.FACT_PAYMENTS):
        assert warehouse.read(f"{table.name}_converted").columns == [
            *table.columns,
            *CONVERSION_COLUMNS,
        ]
    assert_rows_equal(
        spark.table(CONVERTED_REVENUE_TABLE), [(2024, 3, "NORLAND", 2, 30.0, 1)]
    )


def test_published_tables_use_hmac_join_keys_and_lookup_is_stored_separately(
    spark, warehouse, tmp_path
):
    def hash_id(kind: str, source_id: int) -> str:
        return hmac.new(
            SECRET.encode(), f"{kind}:{source_id}".encode(), "sha256"
        ).hexdigest()[:32]

    sales = [sale(1), sale(1), sale(1, 5.0, customer_id=None)]
    payments = [payment(1, 1), payment(2, 404)]
    data_dir = write_tables(
        tmp_path / "in",
        src_transactions=sales,
        src_payments=payments,
        src_customers=[customer(1)],
    )
    counts = [
        ("customer", 1, 1, 1),
        ("transaction", 1, 2, 1),
        ("transaction", 404, 0, 1),
    ]
    counts += [("payment", 1, 1, 0), ("payment", 2, 1, 0)]
    expected = [
        (kind, source_id, hash_id(kind, source_id), *row_counts)
        for kind, source_id, *row_counts in counts
    ]
    assert_rows_equal(
        publish_pseudonymised_mart(spark, data_dir, warehouse.root, SECRET), expected
    )

    published = Warehouse(spark, warehouse.path("published"))
    assert published.tables() == sorted(table.name for table in star.TABLES)
    assert Warehouse(spark, warehouse.path("restricted")).tables() == [
        pseudonyms.LOOKUP_TABLE
    ]
    sales_df = published.read("fact_transactions").select(
        "transaction_key", "customer_key", "total_usd"
    )
    assert_rows_equal(
        sales_df,
        [
            (hash_id("transaction", 1), hash_id("customer", 1), 100.0),
            (hash_id("transaction", 1), None, 5.0),
        ],
    )


def test_publishing_does_not_shuffle_full_rows_or_string_pseudonyms(
    spark, tmp_path, configure, moved
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sales = [sale(i, (i + 1) ** 0.5) for i in range(20_000)]
    actual = publish_pseudonymised_mart(
        spark, write_tables(tmp_path, src_transactions=sales), secret=SECRET
    ).collect()
    expected = [
        ("customer", 1, 0, len(sales)),
        *(("transaction", i, 1, 0) for i in range(len(sales))),
    ]
    assert_rows_equal(
        [(row.kind, row.source_id, row.own_rows, row.referring_rows) for row in actual],
        expected,
    )
    assert 0 < moved("shuffleBytesWritten") < 64 * len(sales)


def test_secret_and_derived_keys_do_not_leak_into_query_plan(spark, plan):
    long_secret = SECRET.encode() * 9
    for secret in (SECRET.encode(), long_secret):
        df = spark.range(1).select(
            pseudonyms.Pseudonymiser(spark, secret).of(
                lit("a"), col("id").cast("string")
            )
        )
        assert df.collect()[0][0] == hmac.new(secret, b"a:0", "sha256").hexdigest()[:32]
        assert not any(
            fragment in plan(df, "extended") for fragment in (SECRET, "3636", "5C5C")
        )


def test_publishing_to_warehouse_requires_secret(
    spark, warehouse, empty_dir, monkeypatch
):
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=SECRET_ENV_VAR):
        publish_pseudonymised_mart(spark, empty_dir, warehouse.root)


def test_audit_detects_each_change_type_and_is_idempotent(spark, warehouse):
    def make_duplicate_key_rows(segment_a: str, segment_b: str) -> list[dict]:
        return [
            customer(5, country="A", segment=segment_a),
            customer(5, country="B", segment=segment_b),
        ]

    old = [
        customer(1),
        customer(2),
        customer(3),
        *make_duplicate_key_rows("x", "y"),
        customer(None),
    ]
    new = [
        customer(1, country=" NORLAND", registration_date="2024-1-15"),
        customer(1),
        customer(4),
        *make_duplicate_key_rows("y", "x"),
    ]
    new.append(customer(2, segment=None, country="Sudland"))
    audit = ExportAudit(warehouse)
    exports = {CUSTOMERS: (frame(spark, CUSTOMERS, old), frame(spark, CUSTOMERS, new))}
    expected = [
        (2, "changed", 1, 1, "country,segment"),
        (3, "removed", 1, 0, None),
        (4, "added", 0, 1, None),
    ]
    for _ in range(2):
        assert_rows_equal(
            audit.compare(exports).drop("feed"), [*expected, (5, "changed", 2, 2, "")]
        )
        assert audit.trail.read().count() == 8
    rows = audit.trail.read().filter("record_id = 2").collect()
    assert {entry.side: json.loads(entry.row)["segment"] for entry in rows} == {
        "old": "SMALL",
        "new": None,
    }


def test_detects_first_date_format_with_most_exact_matches(spark):
    start_dates = ["1/2/2024", "3/4/2024", "2024-1-1", None, None, None]
    end_dates = [
        "2024-1-2 23:59:59",
        "2024-1-2 24:00:00",
        "2024-1-2 9:00:00",
        "2024-001-2 10:00:00",
        "13/13/2024",
        None,
    ]
    df = frame(
        spark,
        SUBSCRIPTIONS,
        [
            {"start_date": start, "end_date": end}
            for start, end in zip(start_dates, end_dates)
        ],
    )
    assert detect_date_formats(df, SUBSCRIPTIONS) == {
        "start_date": ("M/d/yyyy", 2, 1, date(2024, 1, 2), date(2024, 3, 4)),
        "end_date": ("yyyy-M-d HH:mm:ss", 1, 4, date(2024, 1, 2), date(2024, 1, 2)),
    }


def test_onboarding_builds_mart_with_detected_or_declared_date_formats(
    spark, warehouse, tmp_path, caplog
):
    header = CLEAN_CSV["transactions"].splitlines()[0]
    sales = [
        f"T{i},C1,P1,{day},Norland,1,1,10"
        for i, day in enumerate(["13/01/2024", "02/03/2024", "soon"], 9)
    ]
    expenses = "expense_id,date,amount_usd\nE1,02/03/2024,4\n"
    delivery = write_delivery(
        tmp_path / "in", transactions="\n".join([header, *sales]), expenses=expenses
    )
    options = [
        "--delivery",
        delivery.folder,
        "--text-ids",
        "--date-format",
        "expense_date=d/M/yyyy",
    ]
    with caplog.at_level(logging.WARNING):
        assert main(["onboard", *options, "--warehouse", warehouse.root], spark) == 0
    assert (
        "src_transactions.transaction_date: 1 dates do not fit the layout d/M/yyyy"
        in caplog.text
    )
    report_row = (
        warehouse.read(ONBOARDING_REPORT)
        .filter("column_name = 'transaction_date'")
        .first()
    )
    assert report_row[2:] == (
        "d/M/yyyy",
        2,
        1,
        date(2024, 1, 13),
        date(2024, 3, 2),
        3,
        "T10",
    )
    assert_rows_equal(
        warehouse.read("monthly_free_cash_flow").select("mes", "fcf_usd"),
        [(1, 10.0), (3, 6.0)],
    )
