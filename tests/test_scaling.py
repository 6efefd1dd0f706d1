"""Tests for physical plan properties that affect scalability but do not show up in run times on small inputs."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ledgerloom.books import Books
from ledgerloom.catalog import discover_queries
from ledgerloom.functions.period import REPORTING_PERIOD
from ledgerloom.mart import currency, star
from ledgerloom.models.risk import settlements
from ledgerloom.operators.joins import with_group_totals
from ledgerloom.operators.ordered import prepare_ordered_scan
from ledgerloom.operators.skew import distinct_by
from ledgerloom.quality.expectations import STAR_CHECKS
from ledgerloom.quality.screening import find_failing_rows
from ledgerloom.sources import scratch
from ledgerloom.sources.feeds import TRANSACTIONS

QUERIES = discover_queries()


def test_year_and_amount_filters_are_pushed_down(spark, sample_dir, plan):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]", plan(QUERIES["monthly_revenue"](spark, sample_dir))
    )
    assert "GreaterThan(total_usd,0.0)" in pushed_filters
    assert "GreaterThanOrEqual(transaction_date,2024)" in pushed_filters


def test_month_filter_is_pushed_down(spark, sample_dir, plan):
    assert "StringStartsWith(transaction_date,2024-12-)" in plan(
        QUERIES["free_cash_flow_of_month"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("receivables_aging", "LessThan(payment_date,2025)"),
        ("new_customers_of_quarter", "StringStartsWith(registration_date,2024-03-)"),
    ],
)
def test_cutoff_date_and_quarter_filters_are_pushed_down(
    spark, sample_dir, plan, name, pushed
):
    assert pushed in plan(QUERIES[name](spark, sample_dir))


def test_dates_are_parsed_once(spark, sample_dir, plan):
    assert (
        plan(QUERIES["monthly_revenue"](spark, sample_dir), "formatted").count("RLIKE")
        == 1
    )


def test_quality_checks_scan_sales_once_and_do_not_shuffle_valid_rows(
    spark, sample_dir, plan
):
    feeds = Books(spark, sample_dir)
    dimensions = {
        star.DIM_CUSTOMERS.name: star.DIM_CUSTOMERS.from_books(feeds),
        star.CALENDAR_TABLE: star.dim_calendar(spark, REPORTING_PERIOD),
    }
    failing_df = find_failing_rows(
        feeds.delivered(TRANSACTIONS), star.FACT_TRANSACTIONS, STAR_CHECKS, dimensions
    )
    plan_above_scan, _ = re.split(r"FileScan .*src_transactions", plan(failing_df))
    assert re.search(
        r"Filter .*isnull\(customer_key", plan_above_scan.rpartition("Exchange")[2]
    )


@pytest.mark.parametrize("name", ["check_not_null", "check_relationships"])
def test_failures_are_counted_without_rescanning_sales_feed(
    spark, sample_dir, plan, name
):
    assert TRANSACTIONS.name not in plan(QUERIES[name](spark, sample_dir))


def test_top_providers_limit_is_applied_before_shuffle(spark, sample_dir, plan):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan(QUERIES["top_providers"](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "monthly_mrr",
        "cac_by_channel",
        "sales_with_customers",
        "fx_historical_rate",
        "channel_payback",
        "revenue_cube",
    ],
)
def test_plans_have_no_cartesian_joins_forced_broadcasts_or_python_udfs(
    spark, sample_dir, plan, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Cartesian|Broadcast|Python", plan(QUERIES[name](spark, sample_dir))
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(330_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


@pytest.fixture
def small_skew_thresholds(configure) -> None:
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def test_group_totals_join_splits_skewed_partition(skewed, plan, small_skew_thresholds):
    joined_df = with_group_totals(skewed, ["key"], count("*").alias("rows")).select(
        F.sum("id"), F.max("rows")
    )
    assert joined_df.collect()[0][1] == 110_000
    assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize(
    "join",
    [star.sales_with_customers, currency.at_current_rate, currency.at_same_day_rate],
)
def test_customer_and_currency_joins_split_skewed_partition(
    skewed, plan, small_skew_thresholds, join
):
    shared_exprs = [
        "key AS currency_key",
        "string(key) AS customer_key",
        "20240301 AS date_key",
        "'NORLAND' AS country",
    ]
    amount_exprs = [
        "double(id) AS total_usd",
        "1D AS total_local_currency",
        "DATE '2024-03-01' AS transaction_date",
    ]
    id_exprs = [
        "id AS transaction_id",
        "string(id) AS transaction_key",
        "key AS customer_id",
    ]
    sales_df = skewed.selectExpr(*id_exprs, *shared_exprs, *amount_exprs)
    lookup_df = skewed.filter("key = id").selectExpr(
        "'SMALL' AS segment", "'AAA' AS code", "2D AS usd_conv_rate", *shared_exprs
    )
    joined_df = join(sales_df, lookup_df).select(count("*"), F.max("transaction_key"))
    assert joined_df.collect()[0][0] == 330_000
    assert "skew=true" in plan(joined_df)


def test_deduplication_and_payment_join_share_one_shuffle_per_feed(
    spark, sample_dir, plan
):
    settlements_df = settlements(*Books(spark, sample_dir).sales_and_their_payments())
    assert plan(settlements_df).count("Exchange hashpartitioning") == 2


def test_distinct_by_does_not_partition_by_hot_key(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partition_counts = (
        distinct_by(skewed.union(skewed), "key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 330_000
    assert max(row["count"] for row in partition_counts) < 330_000 / 8 * 1.5


def test_ordered_scan_splits_skewed_group_evenly(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    slice_counts = (
        prepare_ordered_scan(skewed, ["id"], ["key"])
        .frame.groupBy("_slice")
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_counts) < 330_000 / 8 * 1.5


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get("spark.checkpoint.dir") in uri for uri in files)


def test_scratch_folder_deletes_only_its_own_files_on_exit(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    with scratch.scratch_folder(spark, "numbers") as scratch_dir:
        materialized_df.write.parquet(f"{scratch_dir}/copy")
    assert not Path(scratch_dir).exists()
    assert materialized_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
