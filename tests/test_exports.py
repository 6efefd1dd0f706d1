"""Tests for the CSV export that jobs generate from a folder of feed tables. All rows are synthetic."""

from datetime import date

from ledgerloom.plans.queries import daily_full_run
from ledgerloom.sources import delivery as delivery_module
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.feeds import EXPENSES
from tests.support import assert_rows_equal, expense, frame, write_tables


def test_compressed_export_limits_rows_per_file_and_round_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delivery_module, "ROWS_PER_COMPRESSED_FILE", 2)
    providers = [' a, "b" ', "two\nlines", "cr\rlf\r\n", "é𝒜", None]
    source_df = frame(
        spark, EXPENSES, [expense(i, provider=name) for i, name in enumerate(providers)]
    )
    delivery = Delivery(str(tmp_path))
    delivery.write(source_df.coalesce(1), EXPENSES, compressed=True)
    assert len(list(tmp_path.glob("expenses.csv/*.csv.gz"))) == 3
    assert_rows_equal(delivery.read(spark, EXPENSES), source_df.collect())


def test_daily_run_on_long_strings_writes_and_shuffles_less_than_uncompressed_size(
    spark, tmp_path, moved
):
    provider = "Acme and Partners " * 100
    data_dir = write_tables(
        tmp_path, src_expenses=[expense(i, 5.0, provider=provider) for i in range(2000)]
    )
    assert_rows_equal(
        daily_full_run(spark, data_dir),
        [("gastos", date(2024, 3, 1), "actual", 10_000.0)],
    )
    assert (
        0
        < moved("bytesWritten") + moved("shuffleBytesWritten")
        < 2000 * len(provider) / 4
    )
