"""Markov chain projection of a population from its observed state transitions."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from ledgerloom.operators.joins import join_null_safe, union_all, with_group_totals
from ledgerloom.sources import scratch
from ledgerloom.sources.tables import create_small_df


def project_states(transitions: DataFrame, steps: int) -> DataFrame:
    """Project the `expected` population of each `state` after each `step`, using the observed transition rates.

    `transitions` has one row per `source` and `target` state (nullable strings). `seen` is the transition count,
    and `arrived` is the current population whose latest transition it was. A state with no observed outgoing
    transitions is absorbing. A table of up to `scratch.SUMMARY_ROWS` rows is projected on the driver;
    a larger one takes a join per step.
    """
    collected = transitions.take(scratch.SUMMARY_ROWS + 1)
    if len(collected) > scratch.SUMMARY_ROWS:
        return _project_by_joins(scratch.materialize(transitions, "moves"), steps)
    return create_small_df(
        transitions.sparkSession,
        _project_on_driver(collected, steps),
        "step int, state string, expected double",
    )


def _project_on_driver(transitions: list[Row], steps: int) -> list[tuple]:
    if not transitions:
        return []
    states = list(
        dict.fromkeys(
            state for row in transitions for state in (row.source, row.target)
        )
    )
    state_index = {state: i for i, state in enumerate(states)}
    source, target, counts, arrivals = np.array(
        [
            (state_index[row.source], state_index[row.target], row.seen, row.arrived)
            for row in transitions
        ]
    ).T
    outgoing_counts, population = np.bincount(source, counts, len(states)), np.bincount(
        target, arrivals, len(states)
    )
    rows = []
    for step in range(1, steps + 1):
        inflow = np.bincount(
            target, population[source] * counts / outgoing_counts[source], len(states)
        )
        population = inflow + population * (outgoing_counts == 0)
        rows += [
            (step, *pair) for pair in zip(states, population.tolist(), strict=True)
        ]
    return rows


def _project_by_joins(transitions: DataFrame, steps: int) -> DataFrame:
    probabilities = with_group_totals(
        transitions, ["source"], F.sum("seen").alias("leaving")
    ).select(
        col("source").alias("state"),
        "target",
        (col("seen") / col("leaving")).alias("chance"),
    )
    probabilities = scratch.materialize(probabilities, "chances")

    def sum_inflows(
        flows: DataFrame, source_col: str, target: Column, amount: Column
    ) -> DataFrame:
        # Emit a zero row for the source so that states with no remaining population stay in the output.
        entries = [(col(source_col), lit(0.0)), (target, amount)]
        inflows = flows.select(
            inline(
                array(
                    [
                        struct(state.alias("state"), n.alias("part"))
                        for state, n in entries
                    ]
                )
            )
        )
        return scratch.materialize(
            inflows.groupBy("state").agg(F.sum("part").alias("expected")), "population"
        )

    population = sum_inflows(
        transitions, "source", col("target"), col("arrived").cast("double")
    )
    next_state = when(isnull("chance"), col("state")).otherwise(col("target"))
    expected_flow = col("expected") * coalesce("chance", lit(1.0))
    projected = []
    for step in range(1, steps + 1):
        population = sum_inflows(
            join_null_safe(population, probabilities, ["state"], "left"),
            "state",
            next_state,
            expected_flow,
        )
        projected.append(
            population.select(lit(step).alias("step"), "state", "expected")
        )
    return union_all(projected)
