"""Tests for data quality checks that share table scans. All rows are synthetic."""

import pytest

from ledgerloom.quality.checks import (
    NOT_NULL,
    RELATIONSHIP,
    UNIQUE,
    Check,
    offending_values,
    run_checks,
)
from ledgerloom.sources.tables import create_small_df
from tests.support import assert_rows_equal

SCHEMA = "id string, day int, customer string, usd double"

CHECKS = [
    Check("fact", "id", UNIQUE),
    Check("fact", "day", RELATIONSHIP, "days", "day_key"),
    Check("fact", "customer", RELATIONSHIP, "customers", "customer_key"),
    *(Check("fact", name, NOT_NULL) for name in ("id", "customer", "usd")),
]


@pytest.fixture
def parents(spark) -> dict:
    return {
        "days": create_small_df(spark, [(1,), (2,)], "day_key int"),
        "customers": create_small_df(
            spark, [("7",), ("7",), (None,)], "customer_key string"
        ),
    }


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_checks_count_nulls_duplicates_and_orphans_independently(
    spark, parents, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rows = [
        ("a", 1, "7", 1.0),
        ("a", 7, "1", None),
        ("a", 7, "", 1.0),
        (None, None, None, None),
        (None, 2, "07", 1.0),
    ]
    assert_rows_equal(
        run_checks(
            parents | {"fact": create_small_df(spark, rows, SCHEMA)}, CHECKS
        ).drop("table_name"),
        [
            ("id", UNIQUE, None, 1, 3, 1),
            ("day", RELATIONSHIP, "days", 2, 2, 1),
            ("customer", RELATIONSHIP, "customers", 3, 3, 3),
            ("id", NOT_NULL, None, 2, 2, 0),
            ("customer", NOT_NULL, None, 1, 1, 0),
            ("usd", NOT_NULL, None, 2, 2, 0),
        ],
    )


def test_empty_table_passes_all_checks(spark, parents):
    results = run_checks(
        parents | {"fact": create_small_df(spark, [], SCHEMA)}, CHECKS
    ).collect()
    assert [row.failures for row in results] == [0] * len(CHECKS)


def test_unique_check_ignores_null_keys(spark):
    tables = {
        "fact": create_small_df(spark, [(None,), (None,), ("a",), ("a",)], "id string")
    }
    assert_rows_equal(
        offending_values(tables, CHECKS[:1]), [("fact", "id", UNIQUE, "a", 2)]
    )


def test_relationship_check_allows_wider_parent_key_type(spark):
    tables = {
        "fact": spark.sql("SELECT explode(array(1, 2)) AS day"),
        "days": spark.sql("SELECT 1D AS day_key"),
    }
    assert_rows_equal(run_checks(tables, CHECKS[1:2]).select("failures"), [(1,)])


@pytest.mark.parametrize(
    "columns, passes", [(["id"], 1), (["id", "day", "customer", "usd"], 2)]
)
def test_scans_table_once_for_key_and_once_for_other_columns(
    spark, warehouse, parents, moved, columns, passes
):
    rows = [
        (str(i), 1, "7", 1.0) if i % 2 else (None, 3, "8", None) for i in range(1000)
    ]
    tables = parents | {
        "fact": warehouse.write("fact", create_small_df(spark, rows, SCHEMA))
    }
    run_checks(tables, [check for check in CHECKS if check.column in columns]).collect()
    assert moved("recordsRead") == passes * len(rows)


def test_skewed_keys_are_aggregated_before_shuffle(spark, parents, configure, moved):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = spark.range(10_000, numPartitions=2).selectExpr(
        "1 AS day", "'8' AS customer"
    )
    assert_rows_equal(
        run_checks(parents | {"fact": fact_df}, CHECKS[1:3]).select("failures"),
        [(0,), (10_000,)],
    )
    assert moved("shuffleRecordsWritten") < 50
