import pickle
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import word_bpe, word_cache
from ledgerloom.llm.queries import WORD_TOKENIZER, tokenizer_file
from ledgerloom.llm.token_files import (
    TokenFileLayout,
    TokenSequences,
    TokenShard,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text

SMALL = TokenFileLayout(sequence_length=20, sequences_per_batch=3)


def edge_case_texts(count: int) -> list[str]:
    pieces = [
        "it",
        "'s",
        "'",
        " ",
        "  ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "́",
        "e",
        "Σ",
        "İ",
        "😀",
        '"',
        "42",
    ]
    pieces += [
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "▁",
        "中文",
        "aaa",
        " " * 17,
        "\x00",
        "�",
    ]
    rng = random.Random(8)
    return ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(count)]


@pytest.mark.parametrize(
    "name, end_id", [(WORD_TOKENIZER, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_token_ids_round_trip_in_document_order(
    spark, tmp_path, configure, name, end_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*edge_case_rows(), *reversed(list(enumerate(edge_case_texts(300), -5)))]
    shards = write_token_files(
        documents(spark, rows), tokenizer_file(name), str(tmp_path), end_id, SMALL
    )
    results = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    encode = Tokenizer.from_file(tokenizer_file(name)).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in results]
    assert len(shards) > 1 and sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in results] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in results] == [
        0,
        *accumulate(len(ids) for _, ids in actual[:-1]),
    ]
    assert [row.n_tokens for row in results] == [len(ids) for _, ids in actual]


@pytest.mark.parametrize("rare", ["", "İ"])
def test_per_word_encoding_matches_full_text_encoding(rare):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    rng = random.Random(9)
    pieces = [*"'srelvmdt.!-/ \n5Aé中", "́", "<|endoftext|>", "<|ENDOFTEXT|>", rare]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(5000)]
    id_type = np.dtype(np.uint16)
    end_ids = word_bpe.get_word_end_ids(tokenizer)
    words = word_bpe.words(pa.array(texts, pa.binary()))
    encoded = word_cache.encode_with_cache(
        words,
        {},
        lambda uncached: word_bpe.encode_concatenated(
            tokenizer, uncached, id_type, end_ids
        ),
    )
    assert word_cache.flatten_word_ids(encoded) == word_bpe.encode_each(
        tokenizer, texts, id_type
    )


def test_full_cache_evicts_least_recently_used_words():
    cache, cache_misses = {}, []

    def encode(uncached: list[str]) -> pa.Array:
        cache_misses.extend(uncached)
        return pa.array(map(ord, uncached), pa.int32())

    for text in ("abc", "a", "d", "a", "e", "adb"):
        encoded = word_cache.encode_with_cache(
            pa.array([list(text)]), cache, encode, capacity=3
        )
        assert (
            encoded.to_pylist() == [list(map(ord, text))] and len(cache["words"]) == 3
        )
    assert cache_misses == list("abcdeb")


def test_per_word_encoding_requires_tokenizer_that_drops_whitespace():
    assert (
        len(
            word_bpe.get_word_end_ids(
                Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
            )
        )
        > 30_000
    )
    assert (
        word_bpe.get_word_end_ids(
            Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
        )
        is None
    )


@pytest.mark.parametrize("count", [0, 40])
def test_token_sequences_support_random_access_across_shards(
    spark, tmp_path, configure, count
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 9)) for doc_id in range(count)]
    )
    shards = write_token_files(
        docs, tokenizer_file(WORD_TOKENIZER), str(tmp_path), 1, SMALL
    )
    streams = (
        pa.ipc.open_stream(tmp_path / f"{shard['name']}.arrows") for shard in shards
    )
    expected = [row for stream in streams for row in stream.read_all().to_pylist()]
    assert len(shards) > 2 or not count

    def to_pydict(sequence: dict) -> dict:
        return {name: values.to_pylist() for name, values in sequence.items()}

    with TokenSequences(str(tmp_path), open_shards=2) as sequences:
        indices = random.Random(3).sample(range(len(sequences)), len(expected))
        shuffled = [sequences[index] for index in indices]
        with pickle.loads(pickle.dumps(sequences)) as worker_sequences:
            assert list(map(to_pydict, worker_sequences)) == expected
    assert list(map(to_pydict, shuffled)) == [expected[index] for index in indices]


def test_sequence_reads_are_zero_copy(spark, tmp_path):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 31)) for doc_id in range(5)]
    )
    (shard,) = write_token_files(
        docs, tokenizer_file(WORD_TOKENIZER), tmp_path.as_uri(), 1, layout=SMALL
    )
    shard_table = pa.ipc.open_stream(tmp_path / f"{shard['name']}.arrows").read_all()
    assert shard_table.schema.types == [
        pa.list_(dtype, 20) for dtype in (pa.uint16(), pa.bool_(), pa.bool_())
    ]
    mask, starts = (
        np.ravel(shard_table[name].to_pylist())
        for name in ("attention_mask", "document_start")
    )
    assert (
        mask.tolist() == [position < shard["n_tokens"] for position in range(len(mask))]
        and not mask[-1]
    )
    assert np.flatnonzero(starts).tolist() == [
        row.start for row in read_token_files(spark, str(tmp_path)).collect()
    ]

    with TokenShard(str(tmp_path / shard["name"])) as reader:
        allocated_before = pa.total_allocated_bytes()
        sequences = {
            index: reader.sequence(index) for index in reversed(range(len(shard_table)))
        }
        assert pa.total_allocated_bytes() <= allocated_before
        for index, row in enumerate(shard_table.to_pylist()):
            assert {
                name: values.to_pylist() for name, values in sequences[index].items()
            } == row


def test_ignores_failed_attempt_files_and_does_not_overwrite_completed_output(
    spark, tmp_path
):
    (tmp_path / "shard-0000000-lost.arrows").write_bytes(b"broken off")
    arguments = (
        documents(spark, [(1, "a")]),
        tokenizer_file(WORD_TOKENIZER),
        str(tmp_path),
        1,
    )
    write_token_files(*arguments)
    assert read_token_files(spark, str(tmp_path)).select(
        "doc_id", "start", "n_tokens"
    ).collect() == [(1, 0, 2)]
    with pytest.raises(FileExistsError):
        write_token_files(*arguments)


def test_word_cache_size_is_bounded():
    cache, cache_misses = {}, []

    def encode_uppercase(words: list[str]) -> pa.Array:
        cache_misses.extend(words)
        return pa.array(map(str.upper, words), pa.string())

    for i in range(50):
        words = ["same", f"word{i}", "long" * 50, "same"]
        encoded = word_cache.encode_with_cache(
            pa.array([words, []]), cache, encode_uppercase, capacity=10
        )
        assert encoded.to_pylist() == [[*map(str.upper, words)], []]
        assert len(cache["words"]) <= 11
    assert cache_misses.count("same") == 1
