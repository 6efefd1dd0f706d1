"""Data quality checks on named tables: uniqueness, not null, referential integrity and column types.

Each table is scanned once per unique key and at most once more for its other checks, and a single aggregation
counts all violations. Values are pre-aggregated before the shuffle, so heavily skewed values add no extra
cost.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import DoubleType

from ledgerloom.operators.joins import union_all
from ledgerloom.sources.tables import create_small_df

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIP = "relationships"
IS_DOUBLE = "is_double"

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality check on a column. Relationship checks also specify the `parent` table and `parent_column`."""

    table: str
    column: str
    kind: str
    parent: str | None = None
    parent_column: str | None = None


def filter_by_kind(checks: Iterable[Check], kind: str) -> list[Check]:
    return [check for check in checks if check.kind == kind]


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its `parent`, `failures`, `offending_rows` and distinct `offending_values`.

    `failures` counts duplicated values for `unique`, rows for `not_null` and `relationships`, and the column
    itself for `is_double`. It is 0 for a passing check.
    """
    checks_df = create_small_df(
        tables[checks[0].table].sparkSession,
        [
            (
                check.table,
                check.column,
                check.kind,
                check.parent,
                _has_type_mismatch(tables, check),
            )
            for check in checks
        ],
        "table_name string, column_name string, check_name string, parent string, is_mistyped boolean",
    ).selectExpr("*", "string(NULL) AS value", "0L AS occurrences")
    n_rows = F.sum("occurrences")
    n_values = count("value")
    kind = col("check_name")
    failures = (
        when(kind == UNIQUE, n_values)
        .when(kind == IS_DOUBLE, count_if("is_mistyped"))
        .otherwise(n_rows)
    )
    return (
        union_all([checks_df, *_find_violations(tables, checks)])
        .groupBy("table_name", "column_name", "check_name", "parent")
        .agg(
            failures.alias("failures"),
            n_rows.alias("offending_rows"),
            n_values.alias("offending_values"),
        )
    )


def offending_values(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return each `value` that violates a row-level check, as a string or null, with its `occurrences`."""
    return union_all(_find_violations(tables, checks))


def _find_violations(tables: Tables, checks: Sequence[Check]) -> Iterator[DataFrame]:
    """Yield a DataFrame of violations per table scan. Not-null checks share another check's scan where possible.

    Each unique key is scanned alone: it produces one group per row, and extra columns would add memory to each.
    """
    checks_by_table = defaultdict(list)
    for check in checks:
        checks_by_table[check.table].append(check)
    for table, table_checks in checks_by_table.items():
        not_null_checks = {
            check.column: check for check in filter_by_kind(table_checks, NOT_NULL)
        }
        for check in filter_by_kind(table_checks, UNIQUE):
            yield _find_duplicate_values(
                tables,
                check,
                with_null=not_null_checks.pop(check.column, None) is not None,
            )
        if fk_checks := filter_by_kind(table_checks, RELATIONSHIP):
            yield _find_orphaned_values(tables, fk_checks, not_null_checks.values())
        elif not_null_checks:
            yield _count_nulls(tables, table, list(not_null_checks))


def _find_duplicate_values(tables: Tables, check: Check, with_null: bool) -> DataFrame:
    counts_df = _value_counts(tables, check)
    violations_df = counts_df.filter(
        "count > 1 OR value IS NULL" if with_null else "count > 1 AND value IS NOT NULL"
    )
    return _label_violations(
        violations_df.withColumn("column_name", lit(check.column)), check.table, UNIQUE
    )


def _find_orphaned_values(
    tables: Tables, fk_checks: Sequence[Check], not_null_checks: Iterable[Check]
) -> DataFrame:
    """Find a table's orphaned foreign key values and its not-null violations in a single scan."""
    checks = [*fk_checks, *not_null_checks]
    child_df = tables[checks[0].table]

    def to_string(column: str, check: Check) -> Column:
        # Cast both sides to their common type first, so that 1 still matches 1.0.
        union_df = child_df.select(check.column).union(
            tables[check.parent].select(check.parent_column)
        )
        return col(column).cast(union_df.schema[0].dataType).cast("string")

    value_exprs = [
        (
            to_string(check.column, check)
            if check.kind == RELATIONSHIP
            else when(isnotnull(check.column), "filled")
        )
        for check in checks
    ]
    is_candidate = when(col("check") < len(fk_checks), isnotnull("value")).otherwise(
        isnull("value")
    )
    candidates_df = child_df.select(
        posexplode(array(value_exprs)).alias("check", "value")
    ).filter(is_candidate)
    parents_df = union_all(
        tables[check.parent].select(
            to_string(check.parent_column, check).alias("value"),
            lit(index).alias("check"),
        )
        for index, check in enumerate(fk_checks)
    )
    unmatched_df = (
        union_all(
            [
                candidates_df.withColumn("is_known", lit(False)),
                parents_df.withColumn("is_known", lit(True)),
            ]
        )
        .groupBy("check", "value")
        .agg(count("*").alias("count"), bool_or("is_known").alias("is_known"))
        .filter(~col("is_known"))
    )
    metadata = {
        "column_name": [check.column for check in checks],
        "parent": [check.parent for check in checks],
    }
    violations_df = unmatched_df.withColumns(
        {name: get(lit(values), "check") for name, values in metadata.items()}
    )
    return _label_violations(violations_df, checks[0].table, RELATIONSHIP)


def _count_nulls(tables: Tables, table: str, columns: Sequence[str]) -> DataFrame:
    """Count nulls per column in a single scan, first filtering to rows that contain a null."""
    null_column_exprs = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    return (
        tables[table]
        .filter(" OR ".join(f"{column} IS NULL" for column in columns))
        .selectExpr(
            f"explode(array_compact(array({null_column_exprs}))) AS column_name"
        )
        .groupBy("column_name")
        .agg(count("*").alias("occurrences"))
        .selectExpr(
            f"'{table}' AS table_name",
            f"'{NOT_NULL}' AS check_name",
            "string(NULL) AS value",
            "*",
        )
    )


def _has_type_mismatch(tables: Tables, check: Check) -> bool:
    return (
        check.kind == IS_DOUBLE
        and tables[check.table].schema[check.column].dataType != DoubleType()
    )


def _value_counts(tables: Tables, check: Check) -> DataFrame:
    return tables[check.table].groupBy(col(check.column).alias("value")).count()


def _label_violations(counts_df: DataFrame, table: str, kind: str) -> DataFrame:
    """Label rows with a null `value` as `not_null` violations and all others as `kind` violations."""
    output_cols = {
        "table_name": lit(table),
        "column_name": col("column_name"),
        "check_name": when(isnull("value"), NOT_NULL).otherwise(kind),
        "value": col("value").cast("string"),
        "occurrences": col("count"),
    }
    parent_cols = ["parent"] if kind == RELATIONSHIP else []
    return counts_df.withColumns(output_cols).select(*output_cols, *parent_cols)
