import pyarrow.parquet as pq

from ledgerloom.catalog import discover_queries
from ledgerloom.cli import main
from ledgerloom.sources.feeds import SUBSCRIPTION_UPDATES
from ledgerloom.streaming.totals import CurrentMrr
from tests.support import (
    CLEAN_CSV,
    NOON,
    arrow_table,
    assert_rows_equal,
    sale,
    subscription,
    write_delivery,
    write_tables,
)


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_describe_prints_query_grain(capsys):
    assert main(["describe", "receivables_aging"]) == 0
    assert "One row per customer" in capsys.readouterr().out


def test_run_with_text_ids_can_be_queried_with_sql(spark, warehouse, tmp_path, capsys):
    transactions = (
        CLEAN_CSV["transactions"] + "T-4,C-1,P-9,2024-04-10,Sudland,1,1,177\n"
    )
    delivery = write_delivery(tmp_path / "in", transactions=transactions)
    warehouse_options = ["--warehouse", warehouse.root]
    options = [
        "--delivery",
        delivery.folder,
        "--text-ids",
        "--announce",
        "builtins:print",
    ]
    assert main(["run", *options, *warehouse_options], spark) == 0
    assert (
        main(
            [
                "sql",
                "SELECT sum(ingresos_usd) FROM monthly_revenue",
                *warehouse_options,
            ],
            spark,
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "Finance run completed: extract, transform, analysis" in stdout
    assert "777.0" in stdout


def test_failed_run_returns_exit_code_one(spark, warehouse):
    assert (
        main(
            [
                "run",
                "--step",
                "analysis",
                "--retry-wait-seconds",
                "0",
                "--warehouse",
                warehouse.root,
            ],
            spark,
        )
        == 1
    )


def test_query_accepts_only_supported_options(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path / "in", src_transactions=[sale(1, transaction_date="2021-2-3")]
    )
    options = [
        "--data-dir",
        data_dir,
        "--years",
        "2021",
        "--month",
        "2",
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["query", "monthly_revenue", *options], spark) == 1
    assert "monthly_revenue takes no month" in caplog.text
    assert main(["query", "free_cash_flow_of_month", *options], spark) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), [("2021-02", 100.0, 0.0, 100.0)]
    )


def test_stream_processes_available_data_and_stops(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", src_subscriptions=[subscription(1, "2024-1-1", "2024-9-1")]
    )
    update = subscription(
        2, "2024-2-1", None, update_id=1, is_deleted=False, updated_at=NOON
    )
    (tmp_path / SUBSCRIPTION_UPDATES.name).mkdir()
    pq.write_table(
        arrow_table(SUBSCRIPTION_UPDATES, [update]),
        tmp_path / SUBSCRIPTION_UPDATES.name / "1.parquet",
    )
    options = [
        "--landing",
        str(tmp_path),
        "--data-dir",
        data_dir,
        "--as-of",
        "2024-06-01",
    ]
    assert (
        main(
            ["stream", CurrentMrr.name, "--warehouse", warehouse.root, *options], spark
        )
        == 0
    )
    assert_rows_equal(CurrentMrr(warehouse).result(), [("BASIC", 2, 20.0)])
