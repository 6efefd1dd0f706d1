"""Tests for streaming jobs with cross-batch duplicates, out-of-order rows, restarts and crashes."""

import re
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.books import Books
from ledgerloom.sources import versioned
from ledgerloom.sources.feeds import (
    PAYMENTS,
    SUBSCRIPTION_UPDATES,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    Table,
)
from ledgerloom.streaming import logs
from ledgerloom.streaming.ingest import ExpenseIngest
from ledgerloom.streaming.matching import PaymentMatching
from ledgerloom.streaming.totals import (
    CurrentMrr,
    DailyCashFlow,
    FeedMonitor,
    MonthlyRevenue,
)
from tests.messy import generate_messy_rows
from tests.support import (
    NOON,
    arrow_table,
    assert_matches_definition,
    assert_rows_equal,
    frame,
    payment,
    sale,
    subscription,
)

JOBS = {
    "stream_expense_ingest": ExpenseIngest,
    "stream_monthly_revenue": MonthlyRevenue,
    "stream_daily_cash_flow": DailyCashFlow,
    "stream_payment_matching": PaymentMatching,
    "stream_current_mrr": CurrentMrr,
    "stream_feed_monitor": FeedMonitor,
}


def write_landing_rows(landing_dir: Path, table: Table, rows: list[dict]) -> str:
    (landing_dir / table.name).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows), landing_dir / table.name / f"{uuid4().hex}.parquet"
    )
    return str(landing_dir)


def make_crash_after_write_job(job_cls):
    class CrashingJob(job_cls):
        def process(self, batch_id, *dfs):
            super().process(batch_id, *dfs)
            raise RuntimeError("power cut")

    return CrashingJob


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_despite_out_of_order_rows_and_crash(
    spark, warehouse, tmp_path, messy_dir, name
):
    job_cls = JOBS[name]
    landing_dir = tmp_path / "landing"
    rows_by_table = generate_messy_rows()
    if job_cls is CurrentMrr:
        job_cls(warehouse).subscriptions.start_from(
            Books(spark, messy_dir).delivered(SUBSCRIPTIONS)
        )
    for batch_index in range(3):
        for table in job_cls.inputs:
            write_landing_rows(
                landing_dir, table, rows_by_table[table.name][batch_index::3]
            )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="power cut"):
                make_crash_after_write_job(job_cls)(warehouse).follow(str(landing_dir))
        else:
            job_cls(warehouse).follow(str(landing_dir))
    assert_matches_definition(job_cls(warehouse).result(), name, messy_dir)


def test_summary_is_updated_after_each_batch(warehouse, tmp_path):
    job = MonthlyRevenue(warehouse)
    assert_rows_equal(job.result(), [])
    job.follow(write_landing_rows(tmp_path, TRANSACTIONS, [sale(1)]))
    assert_rows_equal(job.result(), [(2024, 3, "NORLAND", 1, 100.0)])
    job.follow(
        write_landing_rows(
            tmp_path,
            TRANSACTIONS,
            [sale(1), sale(2, 5.0, received_at=NOON + timedelta(900))],
        )
    )
    assert_rows_equal(job.result(), [(2024, 3, "NORLAND", 2, 105.0)])


def test_deduplicating_late_rows_reads_only_files_for_their_dates(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(logs, "ROWS_PER_FILE", 12)
    monkeypatch.setattr(logs, "SMALL_FILES", 4)
    deduplicator = logs.StreamDeduplicator(warehouse, TRANSACTIONS)

    def make_sale(day: int, hour_offset: int) -> dict:
        return sale(
            10 * day + hour_offset, received_at=NOON + timedelta(day, hours=hour_offset)
        )

    future_sale = sale(-1, received_at=NOON + timedelta(9000))
    for day in range(30):
        rows = [make_sale(day, hour_offset) for hour_offset in (0, 2, 4)] + [
            future_sale
        ] * (day == 0)
        deduplicator.append(day, frame(spark, TRANSACTIONS, rows))
    files = [Path(urlparse(uri).path) for uri in deduplicator.read().inputFiles()]
    assert len(files) <= 10 and len(list(Path(warehouse.root).rglob("*.parquet"))) <= 14

    def read_days(file: Path) -> set[int]:
        return {
            transaction_id // 10
            for transaction_id in pq.read_table(file)["transaction_id"].to_pylist()
        }

    unrelated_files = {
        file: file.read_bytes() for file in files if not read_days(file) & {5, 22}
    }
    for file in unrelated_files:
        file.write_bytes(b"deliberately unreadable")
    batch_df = frame(
        spark,
        TRANSACTIONS,
        [make_sale(5, 2), make_sale(22, 0), make_sale(22, 1), make_sale(30, 0)],
    )
    assert_rows_equal(
        deduplicator.append(30, batch_df).select("transaction_id"), [(221,), (300,)]
    )
    for file, content in unrelated_files.items():
        if file.exists():
            file.write_bytes(content)
    assert len(unrelated_files) == len(files) - 2 and deduplicator.read().count() == 93


def test_rows_with_null_timestamp_are_deduplicated(spark, warehouse):
    deduplicator = logs.StreamDeduplicator(warehouse, TRANSACTIONS)
    for batch_id in range(2):
        deduplicator.append(
            batch_id,
            frame(
                spark,
                TRANSACTIONS,
                [sale(7, received_at=None), sale(batch_id, received_at=None)],
            ),
        )
    assert_rows_equal(deduplicator.read().select("transaction_id"), [(0,), (1,), (7,)])


def test_mrr_is_updated_incrementally_from_changed_subscriptions(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "KEYS_PER_PART", 10)
    job = CurrentMrr(warehouse)
    job.subscriptions.start_from(
        frame(
            spark, SUBSCRIPTIONS, [subscription(i, "2025-1-1", None) for i in range(40)]
        )
    )

    def write_update(update_id: int, **overrides) -> str:
        defaults = {"update_id": update_id, "is_deleted": False, "updated_at": NOON}
        return write_landing_rows(
            tmp_path / "in",
            SUBSCRIPTION_UPDATES,
            [subscription(1, "2025-1-1", None, **defaults | overrides)],
        )

    job.follow(write_update(1, plan="Gold", monthly_price_usd=0.1))
    assert_rows_equal(job.result(), [("BASIC", 39, 390.0), ("GOLD", 1, 0.1)])
    for file in Path(warehouse.root).glob(
        "live_mrr/current_subscriptions/*/part=[123]/*.parquet"
    ):
        file.write_bytes(b"deliberately unreadable")
    job.follow(write_update(2, is_deleted=True))
    assert_rows_equal(job.result(), [("BASIC", 39, 390.0)])


def test_unpaid_sales_are_stored_flagged_when_overdue_and_cleared_when_paid(
    warehouse, tmp_path, plan
):
    job = PaymentMatching(warehouse)

    def ingest_payment_and_get_overdue(
        payment_id: int, transaction_id: int, delay: timedelta
    ):
        job.follow(
            write_landing_rows(
                tmp_path,
                PAYMENTS,
                [payment(payment_id, transaction_id, received_at=NOON + delay)],
            )
        )
        return job.overdue().select("transaction_id")

    job.follow(write_landing_rows(tmp_path, TRANSACTIONS, [sale(1), sale(2)]))
    assert_rows_equal(job.unpaid.read().select("transaction_id"), [(1,), (2,)])
    assert_rows_equal(ingest_payment_and_get_overdue(7, 1, timedelta(60)), [])
    assert_rows_equal(
        ingest_payment_and_get_overdue(8, 2, timedelta(60, microseconds=1)), [(2,)]
    )
    assert_rows_equal(
        job.result().select("transaction_id", "payment_id"), [(1, 7), (2, None)]
    )

    assert_rows_equal(ingest_payment_and_get_overdue(9, 2, timedelta(-7)), [])
    assert_rows_equal(
        job.result().select("transaction_id", "payment_id"), [(1, 7), (2, 9)]
    )
    assert not re.search("Join|Exchange", plan(job.result()))


def test_missing_landing_dir_raises_error_with_path(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        MonthlyRevenue(warehouse).follow(str(tmp_path / "nowhere"))
