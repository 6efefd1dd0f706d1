"""Run fact table checks directly on the source feeds, without building the full tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from ledgerloom.mart.staging import stage_booked
from ledgerloom.mart.star import StarTable
from ledgerloom.operators.cleaning import is_valid_row, clean_table
from ledgerloom.operators.joins import join_skewed
from ledgerloom.quality.checks import (
    NOT_NULL,
    RELATIONSHIP,
    Check,
    Tables,
    filter_by_kind,
)


def find_failing_rows(
    source_df: DataFrame, fact: StarTable, checks: Sequence[Check], dimensions: Tables
) -> DataFrame:
    """Return the fact rows derived from `source_df` that fail a not-null or relationship check.

    Those checks give the same results on these rows as on the full fact table. Deduplication runs last, so it
    does not shuffle the rows that pass.
    """
    fact_checks = [check for check in checks if check.table == fact.name]
    valid_df = source_df.filter(is_valid_row(fact.feed)).withColumn(
        "as_written", struct("*")
    )
    fact_df = fact.from_staged(
        stage_booked(clean_table(valid_df, fact.feed), fact.feed), "as_written"
    )

    failure_conditions = [
        f"{check.column} IS NULL" for check in filter_by_kind(fact_checks, NOT_NULL)
    ]
    for check in filter_by_kind(fact_checks, RELATIONSHIP):
        match_col = f"{check.column}_is_known"
        parent_keys_df = (
            dimensions[check.parent]
            .selectExpr(f"{check.parent_column} AS {check.column}")
            .distinct()
        )
        fact_df = join_skewed(
            fact_df,
            parent_keys_df.withColumn(match_col, lit(True)),
            [check.column],
            "left",
        )
        failure_conditions.append(
            f"({check.column} IS NOT NULL AND {match_col} IS NULL)"
        )
    return (
        fact_df.filter(" OR ".join(failure_conditions) or "FALSE")
        .distinct()
        .select(*fact.columns)
    )
