"""Tests that compare models with simple baselines on held-out data, or with reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from ledgerloom.functions.period import REPORTING_PERIOD
from ledgerloom.models import queries
from ledgerloom.models.odds import OddsModel
from ledgerloom.subscriptions.queries import plan_mix_projection
from tests.support import (
    assert_rows_equal,
    customer,
    run_sql_definition,
    expense,
    payment,
    sale,
    subscription,
    write_tables,
)


def table(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql_definition(name, data_dir).to_pandas(date_as_object=False)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def group_rate_auc(
    train: pd.DataFrame, test: pd.DataFrame, group_cols: list[str]
) -> float:
    rates = (
        train.groupby(group_cols, dropna=False)
        .outcome.mean()
        .rename("rate")
        .reset_index()
    )
    scored = test.merge(rates, on=group_cols, how="left").fillna(
        {"rate": train.outcome.mean()}
    )
    return roc_auc(scored.outcome, scored.rate)


def test_category_accuracy_meets_provider_mode_baseline(spark, large_sample_dir):
    expenses = table("booked_expenses", large_sample_dir)
    expenses["provider"] = expenses.provider.str.strip(" ").str.upper()
    has_category = expenses.category.fillna("") != ""
    is_train = has_category & (expenses.expense_date < "2024-10-01")
    train = expenses[is_train]
    test = expenses[has_category & ~is_train]
    mode_by_provider = train.groupby("provider").category.agg(
        lambda categories: categories.mode()[0]
    )
    baseline = (
        test.provider.map(mode_by_provider).fillna(train.category.mode()[0])
        == test.category
    ).mean()

    predictions = queries.expense_category_model(spark, large_sample_dir).toPandas()

    labelled = predictions[predictions.category.fillna("") != ""]
    assert sorted(predictions.expense_id) == sorted(expenses[~is_train].expense_id)
    assert predictions.predicted_category.isin(train.category).all()
    assert (labelled.predicted_category == labelled.category).mean() >= baseline


def test_unseen_providers_are_classified_by_amount_without_label_leakage(
    spark, tmp_path
):
    rows = [expense(i, 9000.0, provider="Hall", category="Rent") for i in range(30)]
    rows += [expense(i, 20.0, provider="Cab", category="Travel") for i in range(30, 50)]
    test_fields = {"expense_date": "2024-11-01", "category": "Legal", "country": None}
    rows += [
        expense(50, 21.0, provider=None, **test_fields),
        expense(51, 9100.0, provider="New", **test_fields),
    ]
    predictions_df = queries.expense_category_model(
        spark, write_tables(tmp_path, src_expenses=rows)
    )
    assert_rows_equal(
        predictions_df.select("expense_id", "predicted_category"),
        [(50, "TRAVEL"), (51, "RENT")],
    )


def many_categories() -> tuple[list[tuple], list[tuple]]:
    rows = [(f"Provider {i % 300}", f"Category {i % 300}", 100.0) for i in range(7500)]
    return rows[:6000], rows[6000:]


def known_providers_at_unusual_amounts() -> tuple[list[tuple], list[tuple]]:
    train = [(f"Hall {i}", "Rent", 9000.0) for i in range(750)] + [
        (f"Cab {i}", "Travel", 20.0) for i in range(750)
    ]
    return train, [
        (name, category, usd if i % 5 else 9020.0 - usd)
        for i, (name, category, usd) in enumerate(train)
    ]


def a_hot_unseen_provider() -> tuple[list[tuple], list[tuple]]:
    train = [("Hall", "Rent", 9000.0)] * 900 + [("Cab", "Travel", 20.0)] * 600
    return train, train[::3] + [("Lockers", "Rent", 20.0)] * 1000


@pytest.mark.parametrize(
    "case", [many_categories, known_providers_at_unusual_amounts, a_hot_unseen_provider]
)
def test_category_is_correct_when_determined_by_provider_or_majority_class(
    spark, tmp_path, case
):
    rows = [
        expense(i, usd, provider=provider, category=category, expense_date=day)
        for day, expenses in zip(("2024-3-1", "2024-11-1"), case())
        for i, (provider, category, usd) in enumerate(expenses)
    ]
    predictions = queries.expense_category_model(
        spark, write_tables(tmp_path, src_expenses=rows)
    ).toPandas()
    assert (
        len(predictions) == 1500
        and (predictions.predicted_category == predictions.category).all()
    )


@pytest.mark.parametrize("channel_weight", [0.0, 0.7])
def test_cancellation_model_handles_high_cardinality_channels_and_nulls(
    spark, tmp_path, channel_weight
):
    rng = random.Random(1)
    plans = [None, *"ABCD"]
    channels = [None, *(f"AD {i}" for i in range(599))]
    rate_by_channel = {channel: rng.random() for channel in channels}
    subscriptions = pd.DataFrame(
        (customer_id, plan, channel, start, rng.random() < rate)
        for customer_id, channel in enumerate(channels)
        for plan in plans
        for rate in [
            channel_weight * rate_by_channel[channel]
            + (1 - channel_weight) * rng.random()
        ]
        for start in ["2024-1-1", "2024-8-1"] * (200 if channel is None else 8)
    ).set_axis(["customer_id", "plan", "channel", "start", "outcome"], axis="columns")
    rows = [
        subscription(
            i,
            start,
            None,
            customer_id=customer_id,
            plan=plan,
            status="Cancelled" if outcome else "Active",
        )
        for i, customer_id, plan, _, start, outcome in subscriptions.itertuples()
    ]
    customers = [
        customer(customer_id, acquisition_channel=channel)
        for customer_id, channel in enumerate(channels)
    ]
    data_dir = write_tables(tmp_path, src_subscriptions=rows, src_customers=customers)

    predictions = queries.subscription_cancellation_model(spark, data_dir).toPandas()

    is_test = subscriptions.start == "2024-8-1"
    baseline = group_rate_auc(
        subscriptions[~is_test], subscriptions[is_test], ["plan", "channel"]
    )
    assert roc_auc(predictions.cancelled, predictions.probability) >= baseline - 0.005


def test_category_model_returns_no_rows_without_training_data(spark, tmp_path):
    rows = [expense(1, category=" "), expense(2, expense_date="2024-10-01")]
    assert (
        queries.expense_category_model(
            spark, write_tables(tmp_path, src_expenses=rows)
        ).collect()
        == []
    )


def test_cancellation_auc_meets_plan_and_channel_baseline(spark, large_sample_dir):
    subscriptions = table("booked_subscriptions", large_sample_dir).query(
        "status in ('ACTIVE', 'CANCELLED')"
    )
    subscriptions = subscriptions.merge(
        table("customer_profiles", large_sample_dir), on="customer_id", how="left"
    )
    subscriptions["outcome"] = subscriptions.status == "CANCELLED"
    train = subscriptions[subscriptions.start_date < "2024-07-01"]
    test = subscriptions[subscriptions.start_date >= "2024-07-01"]

    predictions = queries.subscription_cancellation_model(
        spark, large_sample_dir
    ).toPandas()

    baseline = group_rate_auc(train, test, ["plan", "acquisition_channel"])
    assert sorted(zip(predictions.subscription_id, predictions.cancelled)) == sorted(
        zip(test.subscription_id, test.outcome)
    )
    assert roc_auc(predictions.cancelled, predictions.probability) >= baseline
    assert predictions.probability.mean() == pytest.approx(
        predictions.cancelled.mean(), abs=0.02
    )


def test_late_payment_auc_meets_segment_baseline(spark, large_sample_dir):
    sales = table("booked_sales", large_sample_dir).groupby("transaction_id")
    sales = sales.agg(
        {"total_usd": "sum", "transaction_date": "min", "customer_id": "min"}
    )
    payments = table("booked_payments", large_sample_dir).join(
        sales, on="transaction_id"
    )
    on_time_payments = payments[
        (payments.payment_date - payments.transaction_date).dt.days <= 30
    ]
    paid_usd = (
        on_time_payments.groupby("transaction_id")
        .amount_usd.sum()
        .reindex(sales.index, fill_value=0)
    )
    sales["outcome"] = paid_usd.round(2) < sales.total_usd.round(2)
    sales = sales.reset_index().merge(
        table("customer_profiles", large_sample_dir), on="customer_id", how="left"
    )
    train = sales[sales.transaction_date.between("2024-01-01", "2024-08-31")]
    test = sales[sales.transaction_date.between("2024-10-01", "2024-12-31")]

    predictions = queries.late_payment_model(spark, large_sample_dir).toPandas()

    assert sorted(zip(predictions.transaction_id, predictions.late)) == sorted(
        zip(test.transaction_id, test.outcome)
    )
    assert roc_auc(predictions.late, predictions.probability) >= group_rate_auc(
        train, test, ["segment"]
    )
    assert predictions.probability.mean() == pytest.approx(
        predictions.late.mean(), abs=0.02
    )


def test_payments_after_training_cutoff_change_label_but_not_score(spark, tmp_path):
    days = ["2024-8-31", "2024-9-1", "2024-10-1"]
    sales = [sale(i, transaction_date=day) for i, day in enumerate(days)]
    payments = [payment(i, i, payment_date="2024-10-1") for i in range(3)]
    unpaid_df, paid_df = (
        queries.late_payment_model(
            spark,
            write_tables(tmp_path / name, src_transactions=sales, src_payments=rows),
        )
        for name, rows in (("unpaid", []), ("paid", payments))
    )
    ((_, is_late, probability),) = unpaid_df.collect()
    assert is_late
    assert_rows_equal(paid_df, [(2, False, probability)])


def test_cancellation_probability_is_one_half_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, src_subscriptions=[subscription(1, "2024-7-1", None)]
    )
    assert_rows_equal(
        queries.subscription_cancellation_model(spark, data_dir), [(1, 1, False, 0.5)]
    )


@pytest.mark.parametrize(
    "model", [queries.subscription_cancellation_model, queries.late_payment_model]
)
def test_probabilities_are_valid_for_messy_data(spark, messy_dir, model):
    probabilities = model(spark, messy_dir).toPandas().probability
    assert len(probabilities) and probabilities.between(0, 1).all()


def reference_daily_fit(data_dir: str) -> list[tuple]:
    """Return (country, day, revenue, least-squares fitted value, RMSE) for 2024 and the following 31 days."""
    revenue, rows = defaultdict(Counter), []
    for row in run_sql_definition("year_sales", data_dir).to_pylist():
        revenue[row["country"]][row["transaction_date"]] += row["total_usd"]
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366 + 31)]
    design_matrix = np.array(
        [[offset, *np.eye(7)[day.weekday()]] for offset, day in enumerate(days)]
    )
    for country in revenue.keys() - {None}:
        coeffs, (squared_error,), *_ = np.linalg.lstsq(
            design_matrix[:366], [revenue[country][day] for day in days[:366]]
        )
        rmse = np.sqrt(squared_error / 366)
        rows += [
            (country, day, revenue[country][day], fitted, rmse)
            for day, fitted in zip(days, design_matrix @ coeffs)
        ]
    return rows


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_daily_forecast_matches_least_squares_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (country, day, max(fitted, 0.0), rmse)
        for country, day, _, fitted, rmse in reference_daily_fit(data_dir)
        if day.year == 2025
    ]
    assert_rows_equal(queries.daily_revenue_forecast(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_revenue_anomalies_match_least_squares_outliers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (country, day, revenue, fitted, (revenue - fitted) / rmse)
        for country, day, revenue, fitted, rmse in reference_daily_fit(data_dir)
        if day.year == 2024 and abs(revenue - fitted) > 3 * rmse
    ]
    assert expected
    assert_rows_equal(queries.unusual_revenue_days(spark, data_dir), expected)


def test_anomaly_detection_flags_missing_day_but_not_constant_sales(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    sales = [sale(1, 0.1, transaction_date=str(day), country="Steady") for day in days]
    sales += [
        sale(2, transaction_date=str(day)) for day in days if day != date(2024, 5, 6)
    ]
    anomalies_df = queries.unusual_revenue_days(
        spark, write_tables(tmp_path, src_transactions=sales)
    )
    assert_rows_equal(
        anomalies_df.select("country", "date_day", "revenue_usd"),
        [("NORLAND", date(2024, 5, 6), 0.0)],
    )


def test_odds_model_recovers_rates_from_large_training_set(spark):
    train_df = spark.range(3_000_000).selectExpr(
        "id % 2 AS kind", "id DIV 2 % 10 < if(id % 2 = 0, 1, 7) AS outcome"
    )
    model = OddsModel.fit(train_df, [["kind"]], "outcome")
    predictions_df = (
        model.with_probability(spark.range(2).toDF("kind"))
        .orderBy("kind")
        .select("probability")
    )
    assert [row[0] for row in predictions_df.collect()] == pytest.approx(
        [0.1, 0.7], abs=0.001
    )


def test_clusters_converge_with_inertia_no_worse_than_revenue_bands(spark, sample_dir):
    customer_sales = table("year_sales", sample_dir).groupby("customer_id")
    recency = (
        pd.Timestamp("2024-12-31") - customer_sales.transaction_date.max()
    ).dt.days
    expected = zip(
        map(int, recency.index),
        recency,
        customer_sales.size(),
        customer_sales.total_usd.sum(),
    )

    assignments = (
        queries.customer_clusters(spark, sample_dir)
        .orderBy("revenue_usd", "customer_id")
        .toPandas()
    )

    features = np.column_stack(
        [
            assignments.recency_days,
            np.log(assignments.sales),
            np.log(assignments.revenue_usd),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[assignments.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_cluster = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    baseline_inertia = sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in np.array_split(features, 5)
    )
    assert_rows_equal(
        assignments.drop(columns="cluster").itertuples(index=False), expected
    )
    assert (nearest_cluster == assignments.cluster).mean() >= 0.97
    assert ((features - centroids[assignments.cluster]) ** 2).sum() <= baseline_inertia
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_customers_with_identical_features_share_cluster(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, src_transactions=[sale(i, customer_id=i) for i in range(3)]
    )
    assert_rows_equal(
        queries.customer_clusters(spark, data_dir),
        [(i, 305, 1, 100.0, 0) for i in range(3)],
    )


def test_fewer_customers_than_clusters_yields_singleton_clusters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        src_transactions=[sale(1, 900.0, customer_id=1), sale(2, 5.0, customer_id=2)],
    )
    assert_rows_equal(
        queries.customer_clusters(spark, data_dir).select("customer_id", "cluster"),
        [(1, 1), (2, 0)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_plan_mix_projection_matches_reference_markov_chain(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    active_plans = defaultdict(lambda: defaultdict(list))
    for row in run_sql_definition("booked_subscriptions", data_dir).to_pylist():
        if None not in (row["customer_id"], row["plan"], row["start_date"]):
            start, end = sorted([row["start_date"], row["end_date"] or date.max])
            for month in filter(
                lambda month: start <= month < end, REPORTING_PERIOD.months
            ):
                active_plans[row["customer_id"]][month].append(
                    (-row["monthly_price_usd"], row["plan"])
                )
    histories = [
        [
            min(by_month[month], default=(0, None))[1]
            for month in REPORTING_PERIOD.months
        ]
        for by_month in active_plans.values()
    ]
    plans = list({plan for history in histories for plan in history})
    transitions = Counter(
        transition for history in histories for transition in pairwise(history)
    )
    matrix = np.array(
        [[transitions[source, target] for target in plans] for source in plans]
    )
    matrix += np.diag(matrix.sum(axis=1) == 0)
    mix, expected = (
        np.array([sum(history[-1] == plan for history in histories) for plan in plans]),
        [],
    )
    for step in range(1, 13):
        mix = mix @ (matrix / matrix.sum(axis=1, keepdims=True))
        expected += [(step, plan, customers) for plan, customers in zip(plans, mix)]
    assert_rows_equal(plan_mix_projection(spark, data_dir), expected)
