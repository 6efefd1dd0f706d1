import hashlib

import pytest
import xxhash
from pyspark.sql.functions import array_repeat, col, lit

from ledgerloom.llm.multiset_hash import (
    LANES,
    as_hex,
    delete,
    fingerprint,
    add_paragraphs,
    tanimoto_similarity,
    total,
    with_fingerprint,
)
from tests.llm.corpus import (
    assert_keeps_rows_and_columns,
    documents,
    edge_case_rows,
    generate_text,
)

PARAGRAPHS = [generate_text(seed, 10) for seed in range(60)]


def reference_fingerprint(text: str | None) -> list[int]:
    digests = [
        hashlib.sha256(line).digest()
        for line in (text or "").encode().splitlines()
        if line
    ]
    seeds = [
        xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(LANES)
    ]
    return [
        sum(
            int.from_bytes(xxhash.xxh64_digest(digest, seed)[:2], "big", signed=True)
            for digest in digests
        )
        for seed in seeds
    ]


def of(paragraphs: list[str]):
    return fingerprint(lit("\n".join(paragraphs)))


def values(spark, *columns) -> list:
    return list(
        spark.range(1)
        .select(*[column.alias(f"c{i}") for i, column in enumerate(columns)])
        .first()
    )


def test_edge_case_fingerprints_equal_sum_of_paragraph_hashes(spark):
    rows = [*edge_case_rows(), (1, "\r\n".join(PARAGRAPHS * 2))]
    result_df = with_fingerprint(documents(spark, rows))
    result_rows = result_df.collect()
    assert_keeps_rows_and_columns(result_df, result_rows, rows)
    assert all(
        row.fingerprint == reference_fingerprint(row.text) for row in result_rows
    )


def test_fingerprint_ignores_order_but_not_duplicates(spark):
    original, reordered, duplicated = values(
        spark, of(PARAGRAPHS), of(PARAGRAPHS[::-1]), of(PARAGRAPHS + PARAGRAPHS[:1])
    )
    assert original == reordered != duplicated


def test_incremental_updates_in_any_order_match_full_recompute(spark):
    original = of(PARAGRAPHS[:40])
    removed = lit(PARAGRAPHS[:10])
    added = lit(PARAGRAPHS[40:])
    updated = add_paragraphs(delete(original, removed), added), delete(
        add_paragraphs(original, added), removed
    )
    delete_then_add, add_then_delete, recomputed = values(
        spark, *updated, of(PARAGRAPHS[10:])
    )
    assert delete_then_add == add_then_delete == recomputed


def test_lane_overflow_wraps_and_is_reversible(spark):
    max_fingerprint = array_repeat(lit(2**31 - 1), LANES)
    paragraphs = lit(PARAGRAPHS)
    wrapped, restored = values(
        spark,
        add_paragraphs(max_fingerprint, paragraphs),
        as_hex(delete(add_paragraphs(max_fingerprint, paragraphs), paragraphs)),
    )
    assert min(wrapped) < 0 and restored == "7fffffff" * LANES


def test_document_fingerprints_sum_to_corpus_fingerprint(spark):
    docs_df = with_fingerprint(documents(spark, enumerate(PARAGRAPHS)))
    assert docs_df.select(total(col("fingerprint"))).first()[
        0
    ] == reference_fingerprint("\n".join(PARAGRAPHS))
    assert docs_df.limit(0).select(total(col("fingerprint"))).first()[0] == [0] * LANES


def test_tanimoto_similarity_approximates_paragraph_overlap(spark):
    others = [PARAGRAPHS[:30], PARAGRAPHS[10:40], PARAGRAPHS[30:], []]
    similarities = [
        tanimoto_similarity(of(PARAGRAPHS[:30]), of(other)) for other in others
    ]
    identical, half_overlap, disjoint, one_empty, both_empty = values(
        spark, *similarities, tanimoto_similarity(of([]), of([]))
    )
    assert (identical, one_empty, both_empty) == (1, 0, 1)
    assert half_overlap == pytest.approx(0.5, abs=0.2) and 0 <= disjoint < 0.2
