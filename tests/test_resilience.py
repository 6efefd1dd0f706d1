"""Fault-tolerance tests for jobs that collect row-count metrics, number rows or upsert while Spark recomputes stages."""

import pytest

from ledgerloom.catalog import discover_queries
from tests.support import assert_matches_definition


@pytest.mark.parametrize(
    "name", ["feed_reconciliation", "revenue_concentration", "upsert_fact_transactions"]
)
def test_results_stay_exact_when_shuffle_output_is_lost(
    spark, sample_dir, losing_shuffles, name
):
    assert_matches_definition(
        discover_queries()[name](spark, sample_dir), name, sample_dir
    )
