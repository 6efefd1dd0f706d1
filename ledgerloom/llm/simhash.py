"""SimHash near-duplicate detection: group documents whose 64-bit fingerprints are within a small Hamming distance.

Fingerprints are deduplicated before the search. Distinct fingerprints that share a Golay key form candidate pairs,
which are then verified. The grouping is exact, however many near duplicates a text has.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnull, lit, struct, when

from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    broadcast_if_small,
    join_on_key,
    key_columns,
    map_texts,
)
from ledgerloom.llm.golay import MAX_DISTANCE, generate_search_keys
from ledgerloom.operators.components import with_component
from ledgerloom.operators.joins import join_skewed, union_all, with_group_totals
from ledgerloom.sources.scratch import materialize

# Keys with more fingerprints than this are hot. They skip the self-join and are handled by `_find_hot_key_edges`.
MAX_JOINED_PER_KEY = 16

# Maximum number of hot-key fingerprints that one task compares in memory.
COMPARED_AT_ONCE = 2048

_FINGERPRINTS_PER_TASK = 20_000
_HASHES_PER_BATCH = 65_535


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's fingerprint as a signed bigint: a bit is 1 if it is set in over half of the shingle hashes.

    Words are split on ASCII whitespace, with A to Z lower-cased. Shingles are joined by spaces, hashed by XXH64
    with seed 42 and weighted by frequency. A text shorter than `shingle_words` is a single shingle; a null text or
    one with no words returns 0.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))]
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    return map_texts(
        text,
        lambda texts: [compute_fingerprint(content) for content in texts],
        "bigint",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` for each input row.

    Fingerprints that differ in at most `max_distance` bits share an edge, and each connected component is a group.
    `component_id` is the group's minimum `doc_id`, or null if all its ids are null. `is_first` flags that document
    and its duplicate rows, with ties broken by text hash. Null texts and texts with no words have fingerprint 0 and
    are matched like any other. Other columns are ignored.
    """
    hashed_docs = docs.select(
        *key_columns(), simhash(col("text"), shingle_words).alias("fingerprint")
    )
    hashed_docs = materialize(hashed_docs, "simhashes")
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
    vertices = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("least")),
        "simhash-classes",
    )
    components = with_component(
        vertices,
        "fingerprint",
        find_near_duplicate_edges(vertices.select("fingerprint"), max_distance),
    )
    representatives = with_group_totals(
        components, ["component"], F.min("least").alias("leader")
    ).select("fingerprint", "leader")
    return join_skewed(hashed_docs, representatives, ["fingerprint"]).select(
        *hashed_docs.columns,
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep a single copy of the first document in each of the `near_duplicate_groups`, preserving all columns."""
    doc_counts = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
    )
    duplicate_keys = materialize(
        doc_counts.filter(~col("is_first") | (col("count") > 1)), "surplus-documents"
    )
    has_exact_duplicates = not duplicate_keys.filter("is_first").isEmpty()
    duplicate_keys = broadcast_if_small(duplicate_keys)
    deduplicated = join_on_key(docs, duplicate_keys.select(*DOCUMENT_KEY), "left_anti")
    if has_exact_duplicates:
        exact_duplicates = join_on_key(
            docs, duplicate_keys.filter("is_first").select(*DOCUMENT_KEY), "left_semi"
        )
        deduplicated = deduplicated.union(
            exact_duplicates.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) giving distinct fingerprints the same components as all pairs within `max_distance`."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The Golay keys cover distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    n_partitions = fingerprints.count() // _FINGERPRINTS_PER_TASK + 1
    keyed = fingerprints.repartition(n_partitions, "fingerprint").mapInArrow(
        _explode_search_keys, "key bigint, fingerprint bigint"
    )
    shared_keys = (
        keyed.groupBy("key").agg(count("*").alias("members")).filter("members > 1")
    )
    candidates = materialize(
        keyed.join(broadcast_if_small(materialize(shared_keys, "shared-keys")), "key"),
        "key-members",
    )

    is_hot_key = col("members") > MAX_JOINED_PER_KEY
    left, right = (
        candidates.filter(~is_hot_key).select("key", col("fingerprint").alias(side))
        for side in "ab"
    )
    verified_edges = (
        left.join(right, "key")
        .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
    )
    hot_key_fingerprints = (
        candidates.filter(is_hot_key).select("fingerprint").distinct()
    )
    return union_all(
        [verified_edges, *_find_hot_key_edges(hot_key_fingerprints, max_distance)]
    ).distinct()


def _explode_search_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(generate_search_keys(batch["fingerprint"].to_numpy())),
            names=["key", "fingerprint"],
        )


def _find_hot_key_edges(
    fingerprints: DataFrame, max_distance: int
) -> Iterator[DataFrame]:
    """Yield edges that preserve exact connectivity for any number of fingerprints, using buckets of bounded size.

    Each bucket produces fewer edges than it has members. An oversized bucket is split by distributing its varying
    bits round-robin across `max_distance` + 1 masks. Two fingerprints within `max_distance` agree under at least
    one mask, so they share a smaller bucket in which fewer bits vary.
    """
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    masks = expr(f"""transform(sequence(0, {max_distance}), hand -> aggregate(
            filter({varying_bits}, (bit, turn) -> turn % {max_distance + 1} = hand),
            0L, (mask, bit) -> mask | shiftleft(1L, bit)))""")
    sub_bucket_ids = expr(
        "transform(masks, mask -> xxhash64(part, mask, fingerprint & mask))"
    )

    def build_bucket_edges(bucket: pa.Table) -> pa.Table:
        return _build_star_edges(bucket["fingerprint"].to_numpy(), max_distance)

    members = materialize(
        fingerprints.withColumn("part", lit(0).cast("bigint")), "crowd"
    )
    while not members.isEmpty():
        buckets = members.groupBy("part").agg(
            count("*").alias("size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
        )
        buckets = buckets.filter("size > 1").select(
            "part", when(col("size") > COMPARED_AT_ONCE, masks).alias("masks")
        )
        members_with_masks = members.join(
            broadcast_if_small(materialize(buckets, "crowd-parts")), "part"
        )
        small_buckets = members_with_masks.filter("masks IS NULL").select(
            "part", "fingerprint"
        )
        yield small_buckets.groupBy("part").applyInArrow(
            build_bucket_edges, "a bigint, b bigint"
        )
        members = materialize(
            members_with_masks.select(
                "fingerprint", explode(sub_bucket_ids).alias("part")
            ),
            "crowd",
        )


def _build_star_edges(fingerprints: np.ndarray, max_distance: int) -> pa.Table:
    """Return edges from the first fingerprint of each connected component to its other members."""
    bits = fingerprints.view(np.uint64)
    roots = np.full(len(fingerprints), -1)
    for root in range(len(fingerprints)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            unvisited = np.flatnonzero(roots < 0)
            frontier = unvisited[
                (
                    np.bitwise_count(bits[frontier, None] ^ bits[unvisited])
                    <= max_distance
                ).any(axis=0)
            ]
    is_leaf = roots != np.arange(len(fingerprints))
    return pa.table({"a": fingerprints[roots[is_leaf]], "b": fingerprints[is_leaf]})
