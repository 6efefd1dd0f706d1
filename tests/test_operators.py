import random
from collections import defaultdict
from datetime import date
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, last

from ledgerloom.operators import components, ordered, series
from ledgerloom.operators.asof import join_asof
from ledgerloom.operators.joins import greatest_per_key, with_group_totals
from ledgerloom.operators.markov import project_states
from ledgerloom.operators.similarity import one_edit_links
from ledgerloom.sources import scratch
from ledgerloom.sources.tables import create_small_df
from tests.brute_force import connected_groups, one_edit_apart
from tests.support import assert_rows_equal

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(
    ("group", "rows_per_task", "is_sliced"),
    [([], 999, True), (["g"], 50, True), (["g"], 999, False)],
)
def test_ordered_scans_match_window_functions(
    spark, configure, monkeypatch, group, rows_per_task, is_sliced
):
    configure(NO_COALESCE_CONF)
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(1)
    # The mark column is sparse enough that some slices have no non-null value to propagate.
    data = [
        (
            rng.choice([None, None, None, "a", "b"]),
            i,
            rng.randint(-5, 9),
            i if rng.random() < 0.02 else None,
        )
        for i in [None, *range(500)]
    ]
    df = create_small_df(spark, data, "g string, at int, amount int, mark int")

    prepared = ordered.prepare_ordered_scan(df, ["at"], group)
    scanned = prepared.with_running_totals(so_far=col("amount")).with_previous(
        before=col("mark")
    )
    scanned = scanned.with_next(after=col("mark"))

    window = Window.partitionBy(*group).orderBy("at")
    expected_df = df.select(
        "*",
        F.sum("amount").over(window),
        last("mark", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        first("mark", ignorenulls=True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert prepared.is_sliced == is_sliced
    assert_rows_equal(scanned.rows(), expected_df.collect())


def collect_components(components_df) -> set[frozenset]:
    members = defaultdict(set)
    for node, component in components_df.collect():
        members[component].add(node)
    assert all(component in nodes for component, nodes in members.items())
    return set(map(frozenset, members.values()))


GRAPHS = {
    "long path": list(pairwise(range(1500))),
    "star": [(7, leaf) for leaf in range(-800, 800)],
    "scattered": [
        tuple(random.Random(seed).sample(range(1200), 2)) for seed in range(700)
    ],
    "extreme ids": [(2**63 - 1, -(2**63)), (5, 5), (1, 2), (2, 1)],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_are_exact_when_edges_span_chunks(
    spark, configure, monkeypatch, shape
):
    configure(
        {**NO_COALESCE_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    )
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 2)
    edges = GRAPHS[shape]
    components_df = components.connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_components(components_df) == connected_groups(
        {node for edge in edges for node in edge}, edges
    )


def test_one_edit_links_produce_same_components_as_brute_force(spark):
    rng = random.Random(1)
    text = "".join(rng.choices("abc ", k=3000))
    names = {"".join(rng.choices("abé𝒜\n", k=rng.randint(1, 7))) for _ in range(400)}
    names = sorted(
        names
        | {
            text,
            text[1:],
            text + "x",
            text[:1500] + "!" + text[1501:],
            "?" + text[1:-1] + "?",
        }
    )

    edges = one_edit_links(
        create_small_df(spark, enumerate(names), "id bigint, name string")
    ).collect()

    ids = range(len(names))
    all_edges = [
        (a, b) for a, b in combinations(ids, 2) if one_edit_apart(names[a], names[b])
    ]
    assert {(edge.a, edge.b) for edge in edges} <= set(all_edges)
    assert connected_groups(ids, edges) == connected_groups(ids, all_edges)


@pytest.mark.parametrize("summary_rows", [100, 1])
def test_projection_applies_transitions_and_treats_states_without_exits_as_absorbing(
    spark, monkeypatch, summary_rows
):
    monkeypatch.setattr(scratch, "SUMMARY_ROWS", summary_rows)
    transitions = [
        ("old", None, 1, 0),
        (None, "a", 2, 2),
        ("a", "a", 2, 2),
        ("a", None, 1, 0),
        ("a", "new", 1, 1),
    ]
    projected_df = project_states(
        create_small_df(
            spark, transitions, "source string, target string, seen long, arrived long"
        ),
        2,
    )
    first_step = [(1, "old", 0.0), (1, None, 1.0), (1, "a", 2.0), (1, "new", 2.0)]
    second_step = [(2, "old", 0.0), (2, None, 0.5), (2, "a", 2.0), (2, "new", 2.5)]
    assert_rows_equal(projected_df, first_step + second_step)


def test_asof_join_uses_latest_value_even_if_null(spark):
    points_df = create_small_df(
        spark, [(1, 1), (1, 2), (1, 3), (1, 9), (2, 9), (None, 9)], "key int, day int"
    )
    changes_df = create_small_df(
        spark, [(1, 2, "x"), (1, 5, None)], "key int, day int, value string"
    )
    expected = [
        (1, 1, None),
        (1, 2, "x"),
        (1, 3, "x"),
        (1, 9, None),
        (2, 9, None),
        (None, 9, None),
    ]
    assert_rows_equal(join_asof(points_df, changes_df, "key", "day"), expected)


def test_null_keys_form_a_group_and_null_values_rank_lowest(spark):
    df = create_small_df(
        spark, [(None, None), (None, 2), ("a", 1)], "key string, n int"
    )
    assert_rows_equal(greatest_per_key(df, ["key"], ["n"]), [(None, 2), ("a", 1)])
    assert_rows_equal(
        with_group_totals(df, ["key"], count("*")),
        [(None, None, 2), (None, 2, 2), ("a", 1, 1)],
    )


def make_monthly_series(spark, **values: dict[int, float]):
    rows = [
        (name, date(2024, month, 1), float(usd))
        for name, months in values.items()
        for month, usd in months.items()
    ]
    return create_small_df(spark, rows, "name string, periodo date, value_usd double")


def test_linear_forecast_ignores_gaps_clips_at_zero_and_requires_three_months(spark):
    series_df = make_monthly_series(
        spark,
        gaps={1: 10, 2: 20, 11: 30},
        falling={1: 35, 2: 25, 3: 15},
        short={1: 1, 2: 2},
    )
    expected = [
        ("gaps", date(2024, 12, 1), 3, 40.0),
        ("gaps", date(2025, 1, 1), 3, 50.0),
        ("falling", date(2024, 4, 1), 3, 5.0),
        ("falling", date(2024, 5, 1), 3, 0.0),
    ]
    assert_rows_equal(
        series.linear_forecast(series_df, ["name"], months_ahead=2), expected
    )


def test_linear_forecast_matches_least_squares_fit(spark):
    values = np.random.default_rng(1).uniform(900, 1100, 12)
    forecast_df = series.linear_forecast(
        make_monthly_series(spark, noisy=dict(enumerate(values, 1))), ["name"]
    ).orderBy("periodo")
    fitted_line = np.polynomial.Polynomial.fit(range(12), values, 1)
    assert [row.forecast_usd for row in forecast_df.collect()] == pytest.approx(
        fitted_line(np.arange(12, 15))
    )


def test_trend_handles_zero_values_and_short_series(spark):
    series_df = make_monthly_series(
        spark,
        plain={1: 100, 2: 110, 3: 99},
        from_zero={1: 0, 2: 10, 3: 20, 4: 30},
        to_zero={1: 10, 2: 20, 3: 0, 4: 0},
        pair={1: 10, 2: 15},
        single={1: 5},
    )
    expected = [
        ("plain", 103.0, 110.0, 99.0, -1.0, 14.1, 3),
        ("from_zero", 15.0, 30.0, 0.0, 0.0, None, 4),
        ("to_zero", 7.5, 20.0, 0.0, -100.0, 141.4, 4),
        ("pair", 12.5, 15.0, 10.0, 50.0, None, 2),
    ]
    assert_rows_equal(series.trend(series_df, ["name"]), expected)


def test_shares_round_half_even_and_are_null_for_zero_total(spark):
    def compute_shares(*amounts):
        return series.with_share(
            create_small_df(spark, zip(amounts), "usd double"), "usd"
        )

    assert_rows_equal(compute_shares(1.0, 799.0), [(1.0, 0.12), (799.0, 99.88)])
    assert_rows_equal(compute_shares(0.0), [(0.0, None)])
