"""Tests for the transform and analysis jobs and the daily run."""

from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from ledgerloom.analysis import briefing
from ledgerloom.plans import analysis, daily
from ledgerloom.plans.daily import DailyRun, RunFailedError
from ledgerloom.plans.extract import extract
from ledgerloom.plans.queries import analysis_narrative
from ledgerloom.plans.transform import BUILD_STATUS, CHECK_REPORT, transform
from ledgerloom.quality.checks import IS_DOUBLE, Check, run_checks
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.warehouse import UnreadableTableError, Warehouse
from tests.support import (
    CLEAN_CSV,
    assert_rows_equal,
    expense,
    write_delivery,
    write_tables,
)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse populated by a daily run on clean input with the quality gate enabled."""
    base_dir = tmp_path_factory.mktemp("daily")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    DailyRun(warehouse, write_delivery(base_dir / "in"), gate=True, retries=0).run()
    return warehouse


def test_clean_delivery_passes_all_quality_checks(built):
    assert [row.failures for row in built.read(CHECK_REPORT).collect()] == [0] * 60
    assert {row.status for row in built.read(BUILD_STATUS).collect()} == {"passed"}


def test_all_layers_are_materialized(built):
    layers = [name.split("_")[0] for name in built.tables()]
    assert [layers.count(layer) for layer in ("src", "stg", "dim", "fact")] == [
        6,
        6,
        3,
        4,
    ]
    assert dict(built.read("stg_transactions").dtypes)["product_id"] == "string"


def test_views_are_queryable_in_new_session(spark, built):
    session = spark.newSession()
    Warehouse(session, built.root).attach()
    assert_rows_equal(
        session.sql("SELECT mes, fcf_usd FROM monthly_free_cash_flow"),
        [(1, 50.0), (2, 150.0), (3, 250.0)],
    )
    assert_rows_equal(
        session.sql("SELECT * FROM cac_by_channel"),
        [(2024, "WEB", 1, 50.0), (2024, "FAIR", 1, 50.0)],
    )


def test_outlook_extends_actuals_with_forecast(built):
    revenue_df = (
        built.read(analysis.OUTLOOK).filter("series = 'ingresos'").drop("series")
    )
    expected = [
        (date(2024, month, 1), "actual" if month <= 3 else "forecast", month * 100.0)
        for month in range(1, 7)
    ]
    assert_rows_equal(revenue_df, expected)


def test_individual_steps_and_reruns_produce_same_report(spark, built, tmp_path):
    for step in ("extract", "transform", "analysis", "analysis"):
        warehouse = Warehouse(spark.newSession(), str(tmp_path / "warehouse"))
        DailyRun(
            warehouse,
            write_delivery(tmp_path / "in") if step == "extract" else None,
            retries=0,
        ).run(step)
    assert_rows_equal(
        warehouse.read(analysis.REPORT), built.read(analysis.REPORT).collect()
    )


def test_quality_gate_skips_only_downstream_models_and_keeps_previous_versions(
    spark, warehouse, tmp_path
):
    warehouse.write("monthly_mrr", spark.range(1))
    duplicate_customer_csv = CLEAN_CSV["customers"] + "1,Norland,web,large,2024-01-02\n"
    invalid_date_csv = CLEAN_CSV["payments"] + "2,1,soon,card,5\n"
    extract(
        write_delivery(
            tmp_path / "in", customers=duplicate_customer_csv, payments=invalid_date_csv
        ),
        warehouse,
    )

    build = transform(warehouse, gate=True)

    skipped = {name for name in build.models if build.status(name) == "skipped"}
    assert build.failed_checks == {"src_customers": 1, "fact_payments": 1}
    assert skipped == {
        "dim_customers",
        "new_customers_by_channel",
        "monthly_mrr",
        "cac_by_channel",
    }
    assert {"fact_payments", "monthly_free_cash_flow"} <= set(warehouse.tables())
    assert warehouse.read("monthly_mrr").columns == ["id"]
    skipped_checks_df = warehouse.read(CHECK_REPORT).filter(
        "table_name = 'fact_transactions' AND failures IS NULL"
    )
    assert_rows_equal(
        skipped_checks_df.select("column_name", "check_name"),
        [("customer_key", "relationships")],
    )


def test_gated_run_fails_fast_on_failed_check(warehouse, tmp_path):
    delivery = write_delivery(
        tmp_path / "in",
        employees=CLEAN_CSV["employees"] + ",sales,1,Norland,2024-01-01\n",
    )
    with pytest.raises(RunFailedError, match="checks failed on src_employees"):
        DailyRun(warehouse, delivery, gate=True).run()
    assert analysis.REPORT not in warehouse.tables()


def test_non_double_amount_column_fails_type_check(spark):
    tables = {"fact": spark.sql("SELECT 1.5D AS good, 1.5F AS bad")}
    results_df = run_checks(
        tables, [Check("fact", name, IS_DOUBLE) for name in ("good", "bad")]
    )
    assert_rows_equal(
        results_df.select("column_name", "failures"), [("good", 0), ("bad", 1)]
    )


def test_analysis_error_names_unreadable_view(warehouse, built):
    for name in ("monthly_revenue", "monthly_expenses"):
        warehouse.write(name, built.read(name))
    with pytest.raises(UnreadableTableError, match="monthly_mrr"):
        analysis.run_analysis(warehouse)


@pytest.fixture
def flaky_run(warehouse, monkeypatch):
    """Return a factory for (run, attempts, notifications), where the run's extract fails a given number of times."""

    def make_run(failures: int):
        attempts, notifications = [], []

        def flaky_extract(*_):
            attempts.append("extract")
            if len(attempts) <= failures:
                raise OSError("storage is away")

        monkeypatch.setattr(daily, "extract", flaky_extract)
        run = DailyRun(
            warehouse,
            Delivery("unused"),
            retry_wait_seconds=0,
            announce=notifications.append,
        )
        return run, attempts, notifications

    return make_run


def test_run_retries_failed_step_and_notifies_on_completion(flaky_run):
    run, attempts, notifications = flaky_run(failures=2)
    run.run("extract")
    assert len(attempts) == 3
    assert notifications[0].startswith("Finance run completed: extract")


def test_run_fails_when_retries_are_exhausted(flaky_run):
    run, attempts, notifications = flaky_run(failures=3)
    with pytest.raises(RunFailedError):
        run.run()
    assert len(attempts) == 3
    assert notifications == ["Finance run failed: extract: storage is away"]


def test_run_rejects_unknown_step_or_missing_delivery(flaky_run):
    run, attempts, _ = flaky_run(failures=0)
    with pytest.raises(ValueError, match="Unknown step"):
        run.run("load")
    with pytest.raises(ValueError, match="needs a delivery"):
        replace(run, delivery=None).run()
    assert not attempts


def test_narrative_prompts_llm_and_saves_parsed_response(built, warehouse):
    prompts = []

    def fake_model(prompt: str) -> str:
        prompts.append(prompt)
        # Synthetic response, not real model output.
        return "In short:\n1. **Conclusion:** Revenue grows.\n- RISK: One plan\nonly.\nRecommendation: Add a plan."

    narrative_df = analysis.write_narrative(
        built.read(analysis.REPORT), warehouse, fake_model
    )

    expected = [
        (1, "commentary", "In short:", "model"),
        (2, "conclusion", "Revenue grows.", "model"),
        (3, "risk", "One plan\nonly.", "model"),
        (4, "recommendation", "Add a plan.", "model"),
    ]
    assert_rows_equal(narrative_df, expected)
    assert ["MARKETING", "100.00", "66.67", "2"] in [
        line.split() for line in prompts[0].splitlines()
    ]
    assert (
        "Recommendation: Add a plan."
        in Path(warehouse.path(analysis.REPORT_TEXT_FILE)).read_text()
    )


@pytest.mark.parametrize("items_per_part, parts", [(200, 1), (12, 3)])
def test_prompts_and_text_report_include_all_categories(
    spark, warehouse, tmp_path, monkeypatch, items_per_part, parts
):
    monkeypatch.setattr(briefing, "ITEMS_PER_PART", items_per_part)
    categories = [f"KIND {i:02}" for i in range(30)]
    prompts = []
    expenses = [
        expense(i, 100.0 - i, category=category)
        for i, category in enumerate(categories)
    ]

    def fake_model(prompt: str) -> str:
        prompts.append(prompt)
        # Synthetic response, not real model output.
        return f"CONCLUSION: Read {len(prompts)} so far."

    data_dir = write_tables(tmp_path / "in", src_expenses=expenses)
    started_at = datetime.now(timezone.utc)
    narrative_df = analysis_narrative(
        spark, data_dir, warehouse_dir=warehouse.root, language_model=fake_model
    )

    assert_rows_equal(
        narrative_df, [(1, "conclusion", f"Read {parts} so far.", "model")]
    )
    assert all(f"Read {i} so far." in prompt for i, prompt in enumerate(prompts[1:], 1))
    for text in (
        "".join(prompts),
        Path(warehouse.path(analysis.REPORT_TEXT_FILE)).read_text(),
    ):
        assert [
            line[:7] for line in text.splitlines() if line.startswith("KIND")
        ] == categories
        days = (started_at, datetime.now(timezone.utc))
        assert any(
            f"for 2024-01-01 to 2024-12-31, made on {day:%Y-%m-%d}" in text
            for day in days
        )


def unreachable_model(prompt: str) -> str:
    raise ConnectionError("no route to the model")


@pytest.mark.parametrize(
    "model",
    [None, unreachable_model, lambda prompt: " "],
    ids=["none", "failing", "silent"],
)
def test_narrative_falls_back_to_rules_without_llm_response(built, warehouse, model):
    points = analysis.write_narrative(
        built.read(analysis.REPORT), warehouse, model
    ).collect()
    assert {point.author for point in points} == {"rules"}
    assert {point.kind for point in points} == {"conclusion", "risk", "recommendation"}
    assert "Revenue averaged $200 a month and changed by +200.0% over 3 months." in [
        point.text for point in points
    ]
