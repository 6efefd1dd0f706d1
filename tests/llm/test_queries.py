"""End-to-end tests for the corpus queries, run against the sample dataset and an empty table."""

import hashlib
import re
import zlib
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.definitions import build_sql_definition
from ledgerloom.llm import credentials, decontamination, personal_data, queries
from ledgerloom.llm import documents as shared
from tests.llm import test_credentials, test_personal_data, test_simhash
from tests.llm.corpus import documents

QUERIES = [
    queries.licence_scan,
    queries.personal_data_scan,
    queries.token_file_index,
    queries.language_predictions,
    queries.credential_scan,
    queries.balanced_shards,
    queries.simhash_groups,
    queries.sentence_piece_ids,
    queries.benchmark_leaks,
]


def run_all(spark, data_dir: str) -> dict[object, Future]:
    """Map each query to a future of its rows sorted by id. Run concurrently, as one query leaves most cores idle."""

    def run_query(query) -> list:
        return sorted(query(spark, data_dir).collect(), key=lambda row: row.doc_id)

    with ThreadPoolExecutor(5) as pool:
        return {query: pool.submit(run_query, query) for query in QUERIES}


@pytest.fixture(scope="module")
def sample(sample_dir) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, sample):
    futures = run_all(spark, sample_dir)

    def get_validated_rows(query) -> list:
        rows = futures[query].result()
        assert [row.doc_id for row in rows] == [doc["doc_id"] for doc in sample]
        return rows

    return get_validated_rows


def test_empty_table_returns_no_rows(spark, sample_dir, tmp_path):
    for filename, n_rows in (("documents.parquet", 0), ("benchmark.parquet", 5)):
        pq.write_table(
            pq.read_table(Path(sample_dir, filename))[:n_rows], tmp_path / filename
        )
    assert [future.result() for future in run_all(spark, str(tmp_path)).values()] == [
        []
    ] * len(QUERIES)


def test_base_licence_phrases_match_sql_definition(result_of, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = sorted(
            conn.sql(build_sql_definition("base_licence_phrases")).fetchall()
        )
    result_rows = result_of(queries.licence_scan)
    assert [row[:6] for row in result_rows] == expected
    assert {row.labels for row in result_rows} >= {
        "",
        "apache-2.0",
        "cc-by,cc-by-nc",
        "gpl,gpl-3.0",
        "mit",
        "reserved",
    }


@pytest.mark.parametrize(
    "query, plain_spans, kinds",
    [
        (
            queries.personal_data_scan,
            test_personal_data.plain_spans,
            ["email", "ip", "card", "phone"],
        ),
        (
            queries.credential_scan,
            test_credentials.plain_spans,
            ["assign", "access", "hex"],
        ),
    ],
)
def test_span_reports_match_reference_regexes(
    result_of, sample, query, plain_spans, kinds
):
    for row, doc in zip(result_of(query), sample):
        spans = sorted(
            plain_spans(doc["text"]), key=lambda span: (span[0], kinds.index(span[2]))
        )
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in kinds]
        assert row[1:] == (
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )


def test_token_file_index_matches_full_text_encoding(result_of, sample):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    token_ids = [
        [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1]
        for doc in sample
    ]
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in token_ids]
    expected = zip(
        accumulate(map(len, token_ids), initial=0), map(len, token_ids), checksums
    )
    assert [row[1:] for row in result_of(queries.token_file_index)] == list(expected)


def test_language_predictions_are_accurate_on_held_out_documents(result_of, sample):
    result_rows = result_of(queries.language_predictions)
    assert [row.held_out for row in result_rows] == [
        zlib.crc32(b"%d" % row.doc_id) % 5 == 0 for row in result_rows
    ]
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for row, doc in zip(result_rows, sample)
                if row.held_out
            ]
        )
        > 0.99
    )


def test_shard_sizes_are_balanced(result_of):
    result_rows = result_of(queries.balanced_shards)
    loads = np.bincount(
        [row.shard for row in result_rows], [row.size for row in result_rows]
    )
    assert len(loads) == 8 and np.ptp(loads) < 20


def test_simhash_groups_match_brute_force(result_of, sample):
    hashes = [test_simhash.reference_simhash(doc["text"]) for doc in sample]
    groups = test_simhash.components(hashes, test_simhash.all_close_pairs(hashes))
    min_id_by_hash = {
        value: doc["doc_id"] for value, doc in zip(hashes[::-1], sample[::-1])
    }
    expected = [
        (f"{value:016x}", min(map(min_id_by_hash.get, groups[value])))
        for value in hashes
    ]
    assert [row[1:] for row in result_of(queries.simhash_groups)] == expected


def test_piece_ids_match_full_text_encoding_and_round_trip(result_of, sample):
    processor = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )
    expected = [
        (len(ids), ids, True, True)
        for ids in processor.encode([doc["text"] for doc in sample])
    ]
    assert [row[1:] for row in result_of(queries.sentence_piece_ids)] == expected


def test_contamination_flags_match_benchmark_ngram_overlap(
    result_of, sample, sample_dir
):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*[words[offset:] for offset in range(11)]))

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    flags = [row.contaminated for row in result_of(queries.benchmark_leaks)]
    assert any(flags) and flags == [
        not benchmark_ngrams.isdisjoint(extract_ngrams(doc["text"])) for doc in sample
    ]


@pytest.mark.parametrize(
    "query", [queries.token_file_index, queries.balanced_shards, queries.simhash_groups]
)
def test_results_are_unchanged_when_shuffle_output_is_lost(
    spark, sample_dir, result_of, losing_shuffles, query
):
    assert sorted(query(spark, sample_dir).collect()) == result_of(query)


def test_pii_credential_and_contamination_scans_avoid_python_udfs(
    spark, sample_dir, plan, monkeypatch
):
    plans = []
    original_materialize = shared.materialize

    def capture_plan_and_materialize(df, name):
        plans.append(plan(df))
        return original_materialize(df, name)

    for module in (shared, personal_data, credentials, decontamination):
        monkeypatch.setattr(module, "materialize", capture_plan_and_materialize)
    # The email address below is fake.
    docs_df = documents(spark, [(1, "write to ann@example.org today")])
    plans.append(
        plan(credentials.with_credentials(personal_data.redact_personal_data(docs_df)))
    )
    plans.append(
        plan(
            decontamination.with_overlaps(
                docs_df, queries.read_benchmark(spark, sample_dir)
            )
        )
    )
    assert len(plans) > 8 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
