"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.definitions import build_sql_definition
from ledgerloom.sources import feeds
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.feeds import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

NOON = datetime(2024, 3, 1, 12)

# A synthetic delivery that passes every check: revenue grows by 100 a month and spend stays at 50.
CLEAN_CSV = {
    "transactions": """\
transaction_id,customer_id,product_id,date,country,quantity,unit_price_usd,total_usd
1,1,9,2024-01-10,norland,1,100,100
2,1,9,2024-02-10, Norland,2,100,200
3,2,9,2024-03-10,Sudland,3,100,300
""",
    "payments": """\
payment_id,transaction_id,payment_date,method,amount_usd
1,1,2024-01-20,card,100
""",
    "expenses": """\
expense_id,date,provider,category,amount_usd,country
1,2024-01-05,Acme,marketing,50,Norland
2,2024-02-05,Acme,marketing,50,Norland
3,2024-03-05,Hall,rent,50,Norland
""",
    "customers": """\
customer_id,country,acquisition_channel,segment,registration_date
1,Norland,web,small,2024-01-02
2,Sudland,fair,large,2024-02-02
""",
    "employees": """\
employee_id,area,salary_usd,country,hire_date
1,sales,3000,Norland,2023-05-01
""",
    "subscriptions": """\
subscription_id,customer_id,plan,start_date,end_date,status,monthly_price_usd
1,1,basic,2024-01-01,2024-04-01,active,10
""",
}


def sale(
    transaction_id: int | None, total_usd: float | None = 100.0, **columns
) -> dict:
    defaults = {
        "customer_id": 1,
        "transaction_date": "2024-03-01",
        "country": "Norland",
        "received_at": NOON,
    }
    amounts = {"quantity": 1.0, "unit_price_usd": 1.0, "total_usd": total_usd}
    return {"transaction_id": transaction_id, **defaults, **amounts, **columns}


def payment(
    payment_id: int | None,
    transaction_id: int | None,
    amount_usd: float | None = 100.0,
    **columns,
) -> dict:
    defaults = {
        "payment_date": "2024-03-01",
        "payment_method": "Card",
        "received_at": NOON,
    }
    return {
        "payment_id": payment_id,
        "transaction_id": transaction_id,
        "amount_usd": amount_usd,
        **defaults,
        **columns,
    }


def expense(
    expense_id: int | None, amount_usd: float | None = 100.0, **columns
) -> dict:
    defaults = {
        "expense_date": "2024-03-01",
        "provider": "Acme",
        "category": "Rent",
        "received_at": NOON,
    }
    return {
        "expense_id": expense_id,
        "amount_usd": amount_usd,
        "country": "Norland",
        **defaults,
        **columns,
    }


def customer(customer_id: int | None, **columns) -> dict:
    defaults = {
        "country": "Norland",
        "acquisition_channel": "Web",
        "segment": "Small",
        "registration_date": "2024-01-15",
    }
    return {"customer_id": customer_id, **defaults, **columns}


def employee(
    employee_id: int | None, salary_usd: float | None = 3000.0, **columns
) -> dict:
    defaults = {"area": "Sales", "country": "Norland", "hire_date": "2024-01-15"}
    return {"employee_id": employee_id, "salary_usd": salary_usd, **defaults, **columns}


def subscription(
    subscription_id: int | None, start_date: str | None, end_date: str | None, **columns
) -> dict:
    defaults = {
        "customer_id": 1,
        "plan": "Basic",
        "status": "Active",
        "monthly_price_usd": 10.0,
    }
    return {
        "subscription_id": subscription_id,
        "start_date": start_date,
        "end_date": end_date,
        **defaults,
        **columns,
    }


def arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema. Columns missing from a row are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.schema)


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write every input table as Parquet and return the folder. Pass rows by table name; other tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in feeds.TABLES:
        pq.write_table(
            arrow_table(table, rows.pop(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    assert not rows, f"No such tables: {list(rows)}"
    return str(folder)


def write_delivery(folder: Path, **overrides: str | None) -> Delivery:
    """Write the `CLEAN_CSV` files with optional per-file content overrides. An override of None omits the file."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in (CLEAN_CSV | overrides).items():
        if text is not None:
            (folder / f"{name}.csv").write_text(text)
    return Delivery(str(folder))


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run a SQL definition in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        # Unicode uppercases ß to SS, but DuckDB uses one-to-one case mapping and would return ẞ.
        connection.execute(
            "CREATE MACRO upper(label) AS ucase(replace(label, 'ß', 'ss'))"
        )
        for table in feeds.TABLES:
            # Parquet statistics exclude NaN, so DuckDB would otherwise assume there are no NaN values.
            scan_sql = (
                f"read_parquet('{data_dir}/{table.name}.parquet', can_have_nan = true)"
            )
            connection.execute(f"CREATE VIEW {table.name} AS FROM {scan_sql}")
        return connection.sql(build_sql_definition(name)).to_arrow_table()


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that the result has the same columns, types and rows as the SQL definition's output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql_definition(name, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"Found {row}, expected {other}"
    assert len(actual_rows) == len(expected_rows)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, int | float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-6)
    return value == other
