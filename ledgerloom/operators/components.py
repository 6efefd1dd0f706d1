"""Connected components of a graph of any size and diameter."""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    monotonically_increasing_id,
)

from ledgerloom.operators.joins import join_skewed
from ledgerloom.sources.scratch import materialize

# Number of Arrow batches a task holds in memory at once: two million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 200

# 2^64 divided by the square of the golden ratio: multiplying by it spreads consecutive ids evenly.
_ODD_MULTIPLIER = 0x61C8864680B583EB


def with_component(
    rows: DataFrame, node: str, links: DataFrame, near: str = "b"
) -> DataFrame:
    """Add the `component` of each row's `node`, which may be of any type. An isolated node is its own component."""
    find_components = (
        connected_components
        if dict(links.dtypes)["a"] == "bigint"
        else _components_by_surrogate_id
    )
    components = find_components(links, near).withColumnRenamed("node", node)
    return rows.join(components, node, "left").withColumn(
        "component", coalesce("component", node)
    )


def _components_by_surrogate_id(links: DataFrame, near: str) -> DataFrame:
    """Run `connected_components` on non-bigint nodes by assigning them temporary surrogate ids."""
    nodes = links.select(explode(array("a", "b")).alias("name")).distinct()
    nodes = materialize(
        nodes.withColumn("number", monotonically_increasing_id()), "nodes"
    )

    def map_node_ids(
        df: DataFrame, columns: list[str], source_col: str, target_col: str
    ) -> DataFrame:
        for column in columns:
            joined = join_skewed(
                df, nodes.withColumnRenamed(source_col, column), [column]
            )
            df = joined.withColumn(column, col(target_col)).drop(target_col)
        return df

    components = connected_components(
        map_node_ids(links, ["a", "b"], "name", "number"), near
    )
    return map_node_ids(components, ["node", "component"], "number", "name")


def connected_components(links: DataFrame, near: str = "b") -> DataFrame:
    """Label each node in the bigint edge list (`a`, `b`) with its `component`, the id of one of the member nodes.

    Each task contracts bounded chunks of edges into star graphs. A node that occurs in several chunks connects
    their star centres, and that smaller graph is contracted in turn. Centres are chosen by hash, so a path
    shrinks by a constant factor per level regardless of node numbering. Edges are initially partitioned by the
    `near` column, which reduces the number of levels but is not required for correctness.
    """
    levels = []
    while not levels or not links.isEmpty():
        rebalanced = links.hint("rebalance", near).select("a", "b")
        contract_partition = _make_contraction_fn(len(levels), BATCHES_PER_CHUNK)
        stars = materialize(
            rebalanced.mapInArrow(contract_partition, "node bigint, centre bigint"),
            "stars",
        )
        assignments = stars.groupBy("node").agg(F.min("centre").alias("component"))
        levels.append(assignments)
        conflicts = stars.join(assignments, "node").filter(
            col("centre") != col("component")
        )
        links = conflicts.select(
            col("component").alias("a"), col("centre").alias("b")
        ).distinct()
        links, near = materialize(links, "links"), "b"

    components = levels.pop()
    for level in reversed(levels):
        merged = components.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        components = join_skewed(level, merged, ["component"], "left").select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def _make_contraction_fn(level: int, batches_per_chunk: int) -> Callable:
    """Build the `mapInArrow` function. Closures are pickled by value, so executors need not import this package."""

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            np.concatenate([chunk["a"], chunk["b"]]), return_inverse=True
        )
        hashes = (nodes + level) * _ODD_MULTIPLIER
        hash_order = np.argsort(
            (hashes ^ (hashes >> 32)) * _ODD_MULTIPLIER, kind="stable"
        )
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "centre": nodes[parent]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            yield contract_chunk(pa.Table.from_batches(chunk))

    return contract_partition
