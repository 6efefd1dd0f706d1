"""Tests for warehouse tables, and for reports that read them or CSV exports instead of feed tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from ledgerloom.books import Books
from ledgerloom.catalog import discover_queries
from ledgerloom.functions.period import Period
from ledgerloom.plans.extract import extract, load_feeds
from ledgerloom.sources import files as files_module
from ledgerloom.sources.warehouse import Warehouse
from tests.support import (
    CLEAN_CSV,
    assert_matches_definition,
    assert_rows_equal,
    write_delivery,
)

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def raw_dir(spark, messy_dir, tmp_path_factory) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("raw")))
    load_feeds(Books(spark, messy_dir).delivered, warehouse)
    return warehouse.root


@pytest.mark.parametrize(
    "name",
    [
        "projected_margin",
        "payment_reconciliation",
        "payroll_by_month",
        "daily_mrr",
        "revenue_bridge",
    ],
)
def test_reports_on_raw_tables_match_reports_on_source_feeds(
    spark, raw_dir, messy_dir, name
):
    assert_matches_definition(QUERIES[name](spark, raw_dir), name, messy_dir)


def test_report_on_raw_tables_prunes_partitions_and_shuffles_only_aggregates(
    spark, raw_dir, plan
):
    plan_text = plan(QUERIES["monthly_revenue"](spark, raw_dir))
    assert re.search(r"PartitionFilters: \[[^]]*booking_year#\d+ >= 2024", plan_text)
    assert plan_text.count("Exchange") == 1
    assert "product_id" not in plan_text


def test_overwrite_removes_stale_year_partitions(spark, warehouse, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse.write("days", spark.range(20200101, 20250101, 10000), day="id")
    assert_rows_equal(
        warehouse.read("days", Period.of(2021, 2022)), [(20210101,), (20220101,)]
    )
    assert_rows_equal(
        warehouse.write("days", spark.range(20240101, 20240102), day="id"),
        [(20240101,)],
    )


@pytest.mark.parametrize("rows", [0, 2])
def test_table_without_dated_rows_is_readable_after_reopening(spark, warehouse, rows):
    warehouse.write(
        "undated",
        spark.range(rows).withColumn("day", lit(None).cast("date")),
        day="day",
    )
    reopened = Warehouse(spark, warehouse.root)
    assert_rows_equal(reopened.read("undated").drop("day"), zip(range(rows)))
    assert_rows_equal(reopened.read("undated", Period.of(2024)), [])


def test_failed_write_leaves_previous_version_readable(spark, warehouse):
    warehouse.write("numbers", spark.range(3))
    failing_df = spark.range(80, numPartitions=8).select(
        when(col("id") == 79, raise_error("disk full")).otherwise(1)
    )
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.write("numbers", failing_df.toDF("id"))
    assert_rows_equal(Warehouse(spark, warehouse.root).read("numbers"), zip(range(3)))
    (orphaned_path,) = warehouse.obsolete()
    assert orphaned_path != warehouse.location("numbers")


def test_transactions_are_sorted_by_date_within_files(spark, raw_dir):
    files = list(
        Path(Warehouse(spark, raw_dir).location("src_transactions")).glob(
            "booking_year=2024/*.parquet"
        )
    )
    dates_per_file = [
        pq.read_table(file)["transaction_date"].to_pylist() for file in files
    ]
    assert dates_per_file and all(
        len(set(dates)) > 1 and dates == sorted(dates) for dates in dates_per_file
    )


def test_cleanup_removes_only_current_run_versions_and_lists_others_as_obsolete(
    spark, warehouse, monkeypatch
):
    warehouse.write("numbers", spark.range(1))
    previous_run_path = warehouse.location("numbers")
    monkeypatch.setattr(files_module, "_own_paths", set())
    for count in range(2, 7):
        warehouse.write("numbers", spark.range(count))
    assert len(list(Path(warehouse.path("numbers")).glob("rows-*"))) == 3
    assert list(warehouse.obsolete()) == [
        warehouse.path("numbers/_versions/0000000001.json"),
        previous_run_path,
    ]


def test_delivery_config_sets_text_ids_and_date_formats(spark, tmp_path):
    header = CLEAN_CSV["subscriptions"].splitlines()[0]
    subscription_lines = [
        "S2,C1,,2024-1-1,1/2/2024,,1",
        "S1,C1,,2024-2-1,,,1",
        "S3,C2,,2024-2-1,,,1",
    ]
    sales_csv = CLEAN_CSV["transactions"] + "T4,C1,P9,2024-04-10,Sudland,1,1,177\n"
    write_delivery(
        tmp_path,
        subscriptions="\n".join([header, *subscription_lines]),
        transactions=sales_csv,
    )
    (tmp_path / "delivery.json").write_text(
        '{"text_ids": true, "date_format": {"end_date": "d/M/yyyy"}}'
    )
    chains_df = QUERIES["subscription_renewal_chains"](spark, str(tmp_path)).drop(
        "chain_start"
    )
    assert_rows_equal(chains_df, [("S1", "S1", 2), ("S2", "S1", 2), ("S3", "S3", 1)])
    merged_df = QUERIES["upsert_fact_transactions"](spark, str(tmp_path), batches=2)
    assert_rows_equal(merged_df.select("transaction_id"), zip(["1", "2", "3", "T4"]))


def test_upserts_and_streams_respect_delivery_config(spark, tmp_path):
    header = CLEAN_CSV["transactions"].splitlines()[0]
    write_delivery(
        tmp_path,
        transactions=f"{header}\nT1,C1,P1,2/3/2024,Norland,1,1,7\nT2,C1,P1,2024-3-2,Norland,1,1,9",
    )
    (tmp_path / "delivery.json").write_text(
        '{"text_ids": true, "date_format": "d/M/yyyy"}'
    )
    merged_df = QUERIES["upsert_fact_transactions"](spark, str(tmp_path), batches=1)
    assert_rows_equal(
        merged_df.select("transaction_id", "date_key"), [("T1", 20240302), ("T2", None)]
    )
    assert_rows_equal(
        QUERIES["stream_monthly_revenue"](spark, str(tmp_path)),
        [(2024, 3, "NORLAND", 1, 7.0)],
    )


def test_columns_missing_from_export_are_null_in_reports(spark, warehouse, tmp_path):
    extract(write_delivery(tmp_path / "in"), warehouse)
    cash_flow_df = QUERIES["country_cash_flow"](spark, warehouse.root).filter(
        "month(month_start) = 3"
    )
    assert_rows_equal(
        cash_flow_df.select("country", "ytd_fcf_usd"),
        [("NORLAND", 150.0), ("SUDLAND", 300.0)],
    )


def test_deduplication_includes_undeclared_columns_in_exports_and_raw_tables(
    spark, warehouse, tmp_path
):
    header, line, *_ = CLEAN_CSV["transactions"].splitlines()
    delivery = write_delivery(
        tmp_path / "in",
        transactions=f"{header},till.no\n{line},1\n{line},1\n{line},2\n",
    )
    extract(delivery, warehouse)
    for data_dir in (delivery.folder, warehouse.root):
        assert_rows_equal(
            QUERIES["monthly_revenue"](spark, data_dir),
            [(2024, 1, "NORLAND", 2, 200.0)],
        )
    reconciliation_df = QUERIES["feed_reconciliation"](spark, delivery.folder).filter(
        "feed = 'src_transactions'"
    )
    assert_rows_equal(
        reconciliation_df.drop("feed"), [("reported", 2, 200.0), ("repeat", 1, 100.0)]
    )
