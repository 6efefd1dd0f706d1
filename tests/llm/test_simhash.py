import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledgerloom.llm import documents as shared
from ledgerloom.llm import simhash
from ledgerloom.llm.golay import find_nearby_codewords, generate_search_keys
from ledgerloom.sources.tables import create_small_df
from tests.llm.corpus import documents, edge_case_rows, generate_text


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            smaller, larger = sorted([groups[a], groups[b]], key=len)
            larger |= smaller
            groups.update(dict.fromkeys(smaller, larger))
    return groups


def all_close_pairs(values: list[int], distance: int = 3) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_each_word_has_one_or_six_nearby_codewords():
    counts = [len(set(row)) for row in find_nearby_codewords(np.arange(2048)).tolist()]
    assert (counts.count(1), counts.count(6)) == (277, 1771)


@pytest.mark.parametrize("value", [0, -1, 0x0123456789ABCDEF, -0x5DEECE66D1234567])
def test_values_within_hamming_distance_three_share_a_search_key(value):
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    neighbours = np.array(masks, np.uint64).view(np.int64) ^ value
    keys, fingerprints = generate_search_keys(neighbours)
    assert set(
        fingerprints[np.isin(keys, generate_search_keys(np.array([value]))[0])]
    ) == set(neighbours)


@pytest.mark.parametrize(
    "distance, compared_at_once, broadcast_entries",
    [(3, 2048, 10**6), (3, 150, 0), (1, 150, 0)],
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, distance, compared_at_once, broadcast_entries
):
    monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", compared_at_once)
    monkeypatch.setattr(shared, "BROADCAST_ENTRIES", broadcast_entries)
    rng = random.Random(4)

    def generate_cluster(size: int, num_variable_bits: int) -> set[int]:
        centre = rng.getrandbits(64)
        bits = rng.sample(range(64), num_variable_bits)
        masks = (
            sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 6)))
            for _ in range(size)
        )
        return {(centre ^ mask) - 2**63 for mask in masks}

    values = sorted(
        generate_cluster(1200, 24).union(*(generate_cluster(6, 8) for _ in range(60)))
    )
    edges = simhash.find_near_duplicate_edges(
        create_small_df(spark, zip(values), "fingerprint bigint"), distance
    ).collect()
    assert components(values, edges) == components(
        values, all_close_pairs(values, distance)
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        simhash.find_near_duplicate_edges(spark.range(1).toDF("fingerprint"), 4)


def rows_with_duplicates() -> list[tuple]:
    text = generate_text(5, 2000)
    return [
        *edge_case_rows(),
        (3, text),
        (4, text.replace("m", "M")),
        (2, f"{text} end"),
        (None, text),
        (9, "two words"),
    ]


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark):
    rows = rows_with_duplicates()
    hashes = [reference_simhash(text) for _, text in rows]
    groups = components(hashes, all_close_pairs(hashes))

    def get_min_doc_id(value: int) -> int | None:
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, hashes)
            if other in groups[value] and doc_id is not None
        ]
        return min(ids, default=None)

    results = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
    ]
    expected = [
        (doc_id, value, get_min_doc_id(value))
        for (doc_id, _), value in zip(rows, hashes)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = documents(spark, rows_with_duplicates())
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert ids == [None, 2, 9, 1000, 1003, 1004, 1005, 1006, 1007, 1008, 1008]
