"""Balance shards by byte size using Karmarkar-Karp differencing, keeping identical texts in the same shard.

Each group starts as a partial partition with one non-empty subset. The two partial partitions with the largest
spread between their largest and smallest subsets are merged, pairing the largest subset of one with the smallest
of the other, until one remains. Each task does this for a bounded bucket of groups. It also offsets its share of
the existing shard imbalance, so the skew from one huge group is corrected by all buckets rather than just its own.
"""

import heapq
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from ledgerloom.llm.documents import text_or_empty
from ledgerloom.operators.joins import union_all
from ledgerloom.operators.ordered import prepare_ordered_scan
from ledgerloom.sources.scratch import materialize

# Target average number of groups per shard in a single differencing task.
GROUPS_PER_PART = 1024

# A group is heavy if its size exceeds this multiple of the mean. With a factor of N, at most 1/N of groups are heavy.
_HEAVY_GROUP_FACTOR = 16


def build_shard_manifest(docs: DataFrame, shards: int) -> DataFrame:
    """Return `doc_id`, `group`, `size`, `text_crc32`, `shard` and `slot` (position in the shard) for each input row.

    `size` is the text's UTF-8 byte length plus one for a separator; null is treated as empty. Identical texts,
    including duplicate rows, form a `group` and share a shard, even if that makes it oversized. Slots are
    consecutive from 0, ordered by `doc_id` (nulls first) and then by group. Some shards stay empty if there are
    fewer groups than shards. Other columns are ignored.
    """
    text = text_or_empty()
    doc_sizes = docs.select(
        "doc_id",
        xxhash64(text).alias("group"),
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        monotonically_increasing_id().alias("row"),
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    assignments = assign_groups_to_shards(
        doc_sizes.groupBy("group").agg(F.sum("size").alias("size")), shards
    )
    sharded = materialize(
        doc_sizes.join(assignments.drop("size"), "group"), "document-shards"
    )
    numbered = (
        prepare_ordered_scan(sharded, ["doc_id", "group", "row"], ["shard"])
        .with_running_totals(number=lit(1))
        .rows()
    )
    slot = (col("number") - 1).cast("bigint")
    return numbered.select(
        "doc_id", "group", "size", "text_crc32", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, manifest: DataFrame, folder: str) -> None:
    """Write the documents as Parquet to a new `folder`, partitioned by their shard in `manifest` (`shard=<n>`)."""
    source = docs.drop("shard")
    assignments = manifest.select("group", "shard").distinct()
    joined = source.join(
        assignments, xxhash64(text_or_empty()).eqNullSafe(assignments["group"])
    )
    joined.select(source["*"], assignments["shard"]).write.partitionBy("shard").parquet(
        folder
    )


def assign_groups_to_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Assign each `group`, a unique bigint with a positive `size`, to a single `shard`.

    Heavy groups are assigned first, recursively. The rest are assigned in buckets, with one bucket processed last
    to correct the remaining imbalance. The result depends only on the groups, not on the input partitioning.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    groups = materialize(groups.select("group", "size"), "groups")
    n_groups, mean_size, max_size = groups.select(
        F.count("*"), expr("sum(size) div count(*)"), F.max("size")
    ).first()
    n_buckets = n_groups // (GROUPS_PER_PART * shards) + 1
    assignments = []
    if n_buckets > 1 and max_size > _HEAVY_GROUP_FACTOR * mean_size:
        assignments.append(
            assign_groups_to_shards(
                groups.filter(col("size") > _HEAVY_GROUP_FACTOR * mean_size), shards
            )
        )
        groups = groups.filter(col("size") <= _HEAVY_GROUP_FACTOR * mean_size)
    groups = groups.withColumn("bucket", pmod(xxhash64("group"), lit(n_buckets)))
    if n_buckets > 1:
        unassigned_bytes = groups.select(F.sum("size")).first()[0]
        assignments.append(
            _assign_buckets(
                groups.filter("bucket > 0"),
                _compute_shard_loads(assignments, shards),
                unassigned_bytes,
            )
        )
    assignments.append(
        _assign_buckets(
            groups.filter("bucket = 0"), _compute_shard_loads(assignments, shards)
        )
    )
    return union_all(assignments)


def _compute_shard_loads(assignments: list[DataFrame], shards: int) -> list[int]:
    bytes_by_shard = (
        dict(union_all(assignments).groupBy("shard").sum("size").collect())
        if assignments
        else {}
    )
    return [bytes_by_shard.get(shard, 0) for shard in range(shards)]


def _assign_buckets(
    groups: DataFrame, loads: list[int], unassigned_bytes: int | None = None
) -> DataFrame:
    """Balance each bucket against the shard `loads`, scaled by the bucket's share of `unassigned_bytes` if given."""

    def assign_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        bucket = bucket.select(["group", "size"]).sort_by("group")
        sizes = bucket["size"].to_pylist()
        share = sum(sizes) / unassigned_bytes if unassigned_bytes else 1
        # Rotate the shard order per bucket so that remainders do not all land on the same shard.
        shard_ids = np.roll(np.arange(len(loads), dtype=np.int32), key[0].as_py())
        subset_indices = partition_by_differencing(
            sizes, [round(loads[shard_id] * share) for shard_id in shard_ids]
        )
        return bucket.append_column("shard", pa.array(shard_ids[subset_indices]))

    return materialize(
        groups.groupBy("bucket").applyInArrow(
            assign_bucket, "group bigint, size bigint, shard int"
        ),
        "placed",
    )


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Return the subset index assigned to each item in `sizes`, given the subsets' initial `loads`."""
    # A subset is (load, union-find root), rooted at its lowest node. Nodes index `loads` first, then `sizes`.
    n_subsets = len(loads)
    parents = np.arange(n_subsets + len(sizes))
    heap, tiebreaker = [], count()

    def push(subsets: list[tuple[int, int]]) -> None:
        subsets.sort(reverse=True)
        min_load = subsets[-1][0] if len(subsets) == n_subsets else 0
        heapq.heappush(heap, (min_load - subsets[0][0], next(tiebreaker), subsets))

    push([(load, node) for node, load in enumerate(loads)])
    for node, size in enumerate(sizes, n_subsets):
        push([(size, node)])
    while len(heap) > 1:
        left = heapq.heappop(heap)[2]
        right = heapq.heappop(heap)[2]
        # Empty subsets are not stored. With the two sides in opposite order, both are non-empty only in this range.
        for i in range(n_subsets - len(right), len(left)):
            (load, node), (other_load, other_node) = left[i], right.pop()
            parents[max(node, other_node)] = min(node, other_node)
            left[i] = (load + other_load, min(node, other_node))
        push(left + right)
    while parents.max() >= n_subsets:
        parents = parents[parents]
    return parents[n_subsets:]
