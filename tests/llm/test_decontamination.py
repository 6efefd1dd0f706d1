import random
import re
from itertools import combinations

import numpy as np
import pytest

from ledgerloom.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    with_overlaps,
)
from ledgerloom.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_keeps_rows_and_columns,
    documents,
    edge_case_rows,
    generate_text,
)


def benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def overlaps_by_brute_force(text: str, item: str) -> bool:
    doc_words, item_words = (
        np.array(re.findall(r"[^\W_]+", value.lower()), str) for value in (text, item)
    )
    match_matrix = np.pad(doc_words[:, None] == item_words, (0, 13)).astype(int)
    window_counts = sum(
        match_matrix[i : i + len(doc_words), i : i + len(item_words)] for i in range(13)
    )
    return len(item_words) >= 7 and window_counts.max(initial=0) >= min(
        11, len(item_words)
    )


def find_leaks(spark, rows, items, config=OverlapConfig()) -> set[tuple]:
    result_rows = with_overlaps(
        documents(spark, rows), benchmark(spark, items), config
    ).collect()
    return {
        (row.doc_id, overlap.item_id) for row in result_rows for overlap in row.overlaps
    }


def test_13_gram_match_allows_any_two_substitutions_but_not_three(spark):
    words = [f"w{i}" for i in range(13)]
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in edits
    ]
    assert find_leaks(spark, enumerate(texts), [(7, " ".join(words))]) == {
        (doc_id, 7) for doc_id in range(78)
    }


@pytest.mark.parametrize("block_words", [1_000_000, 150])
def test_seed_search_matches_brute_force_alignment(spark, block_words):
    rng = random.Random(6)
    items = [
        generate_text(100 + length, length)
        for length in (3, 6, 7, 9, 11, 12, 13, 14, 20, 40, 60, 90)
    ]

    def make_contaminated_text(seed: int) -> str:
        passage = rng.choice(items).split()[rng.choice([0, 0, 3]) :]
        edited = ["other" if rng.random() < 0.15 else word for word in passage]
        return " ".join(
            [
                generate_text(seed, seed % 7),
                ",\n".join(edited).upper(),
                generate_text(-seed, seed % 5),
            ]
        )

    texts = [make_contaminated_text(seed) for seed in range(1000, 1300)]
    pairs = ((doc, item) for doc in enumerate(texts) for item in enumerate(items))
    expected = {
        (doc[0], item[0])
        for doc, item in pairs
        if overlaps_by_brute_force(doc[1], item[1])
    }
    assert 100 < len(expected) < 250
    assert (
        find_leaks(
            spark,
            enumerate(texts),
            enumerate(items),
            OverlapConfig(block_words=block_words),
        )
        == expected
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_text(50, 20)
    benchmark_df = benchmark(
        spark,
        [
            (5, item),
            (4, item.upper()),
            (4, item),
            (6, None),
            (7, ""),
            (None, generate_text(51, 20)),
        ],
    )
    contaminated_rows = [
        (1, f"{generate_text(1, 30_000)} {item}"),
        (2, item),
        (2, item),
        (None, item),
        (3, generate_text(51, 20)),
    ]
    clean_rows = [*edge_case_rows(), (2, "another text under the same id")]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    result_df = with_overlaps(docs_df, benchmark_df)
    result_rows = result_df.collect()
    assert_keeps_rows_and_columns(
        result_df, result_rows, contaminated_rows + clean_rows
    )
    full_match = (13, 0, 13)
    expected = [
        (1, 4, 13, 30_000, 30_013),
        (2, 4, *full_match),
        (2, 4, *full_match),
        (3, None, *full_match),
        (None, 4, *full_match),
    ]
    assert (
        sorted(
            ((row.doc_id, *overlap) for row in result_rows for overlap in row.overlaps),
            key=repr,
        )
        == expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_keeps_rows_and_columns(clean_df, clean_df.collect(), clean_rows)


def test_overlaps_in_repetitive_texts_match_brute_force(spark):
    rng = random.Random(7)

    def make_repetitive_text(length: int) -> str:
        pattern = rng.choices("01", k=rng.randint(1, 5))
        return " ".join(
            "x" if rng.random() < 0.1 else pattern[i % len(pattern)]
            for i in range(length)
        )

    items = [make_repetitive_text(60) for _ in range(8)]
    texts = [make_repetitive_text(15) for _ in range(60)]
    pairs = ((doc, item) for doc in enumerate(texts) for item in enumerate(items))
    expected = {
        (doc[0], item[0])
        for doc, item in pairs
        if overlaps_by_brute_force(doc[1], item[1])
    }
    assert 20 < len(expected) < 400
    assert find_leaks(spark, enumerate(texts), enumerate(items)) == expected


def test_long_repeated_word_runs_avoid_pairwise_comparison(spark):
    result_df = with_overlaps(
        documents(spark, [(1, "0 " * 3000)]), benchmark(spark, [(2, "0 " * 20_000)])
    )
    assert result_df.first().overlaps == [(2, 13, 0, 2993)]


def test_empty_benchmark_has_no_overlaps(spark):
    assert find_leaks(spark, [(1, generate_text(1))], []) == set()


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="No mask fits"):
        OverlapConfig(masks=("1111111",))
