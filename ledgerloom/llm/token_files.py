"""Store token ids in Arrow stream files that a trainer can memory-map for zero-copy access to any sequence.

A folder holds `manifest.json`, which lists the shards in order, and two Arrow IPC streams for each shard:

- `<name>.arrows` holds the documents' token ids, packed into fixed-length sequences. Its columns are fixed-size
  lists: `input_ids`, `attention_mask` (false for the padding of the last sequence) and `document_start`. All
  batches but the last have the same size in bytes, so a sequence's offset can be computed from its index.
- `<name>.documents.arrows` holds the `doc_id` and `n_tokens` of those documents.

Each task attempt writes under a unique name, and the manifest is published last, so orphaned files from a lost
executor are never read.
"""

import json
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ledgerloom.llm import word_bpe
from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    iter_batch_slices,
    encode_utf8,
)
from ledgerloom.llm.word_cache import (
    as_single_words,
    flatten_word_ids,
    encode_with_cache,
    configure_tokenizer_threads,
)
from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.tables import create_small_df

MANIFEST_FILENAME = "manifest.json"

_LOOKUP_BATCH_BYTES = 10 << 20

_DOCUMENT_INDEX_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


@dataclass(frozen=True)
class TokenFileLayout:
    sequence_length: int = 2048
    sequences_per_batch: int = 128

    @property
    def batch_tokens(self) -> int:
        return self.sequence_length * self.sequences_per_batch


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> list[dict]:
    """Tokenize each full text, append `end_id`, write the ids to `folder` in `doc_id` order and return shard metadata.

    `folder` is an absolute path or a URI accessible to all executors, and must not already contain a manifest. One
    shard is written per shuffle partition. Token ids are stored as uint16 if the vocabulary fits. Encodings are
    cached per word when the tokenizer's config guarantees the same result.

    A null text is treated as empty and produces only `end_id`. Null `doc_id`s sort first, ties are broken by text
    hash, and duplicate rows are all written. An empty table produces no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    files = HadoopFiles(docs.sparkSession)
    if files.exists(f"{folder}/{MANIFEST_FILENAME}"):
        raise FileExistsError(f"{folder} already holds token files")
    files.make_folder(folder)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_dtype = np.dtype(
        np.uint16
        if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16
        else np.uint32
    )
    word_end_ids = word_bpe.get_word_end_ids(tokenizer)
    # Each Python worker deserialises a broadcast once, so the word cache is reused across its tasks.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, {}))

    def encode_words(words: list[str]) -> pa.Array:
        if word_end_ids is None:
            return word_bpe.encode_each(broadcast_state.value[0], words, id_dtype)
        return word_bpe.encode_concatenated(
            broadcast_state.value[0], words, id_dtype, word_end_ids
        )

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        split = as_single_words if word_end_ids is None else word_bpe.words
        for batch in batches:
            for row_slice in iter_batch_slices(
                pc.binary_length(batch["text"]), _LOOKUP_BATCH_BYTES
            ):
                ids = flatten_word_ids(
                    encode_with_cache(
                        split(batch["text"][row_slice]),
                        broadcast_state.value[1],
                        encode_words,
                    )
                )
                yield batch["doc_id"][row_slice], np.diff(ids.offsets) + 1, np.insert(
                    ids.values, ids.offsets[1:], end_id
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            configure_tokenizer_threads()
            name = f"shard-{TaskContext.get().partitionId():07d}-{uuid4().hex[:12]}"
            counts = _write_shard(
                f"{folder}/{name}",
                encode_batches(chain([first_batch], batches)),
                id_dtype,
                layout,
            )
            yield pa.RecordBatch.from_pylist([{"name": name, **counts}])

    sorted_docs = (
        docs.select(*key_columns(), "text")
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    sorted_docs = sorted_docs.select(
        col("doc_id").cast("bigint"), encode_utf8(col("text")).alias("text")
    )
    shards, start = [], 0
    for shard in sorted(
        sorted_docs.mapInArrow(
            write_partition, "name string, n_documents bigint, n_tokens bigint"
        ).collect()
    ):
        shards.append(shard.asDict() | {"start": start})
        start += shard.n_tokens
    broadcast_state.destroy()
    files.publish_text(
        f"{folder}/{MANIFEST_FILENAME}",
        json.dumps({**vars(layout), "end_id": end_id, "shards": shards}),
    )
    return shards


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, regardless of their width in the files.
    """
    shards = json.loads(HadoopFiles(spark).read_text(f"{folder}/{MANIFEST_FILENAME}"))[
        "shards"
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_documents(f"{folder}/{shard['name']}", shard["start"])

    shards_df = create_small_df(
        spark,
        [(shard["name"], shard["start"]) for shard in shards],
        "name string, start bigint",
    )
    repartitioned = shards_df.coalesce(1).repartition(max(len(shards), 1))
    return repartitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenShard:
    """Random access to the sequences of the shard `<folder>/<name>`, without Spark. Local files are memory-mapped."""

    def __init__(self, shard_path: str):
        filesystem, path = _locate(f"{shard_path}.arrows")
        self._file = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._schema = pa.ipc.read_schema(pa.ipc.read_message(self._file))
        self._header_bytes = self._file.tell()
        self._batch_sequences = len(self._next_batch())
        self._batch_bytes = self._file.tell() - self._header_bytes

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def close(self) -> None:
        self._file.close()

    def sequence(self, number: int) -> dict[str, pa.Array]:
        """Return the token ids and masks of one sequence as views of the file, keyed by column name."""
        batch_number, row = divmod(number, self._batch_sequences)
        batch = self._batch(batch_number)
        return {name: batch[name][row].values for name in self._schema.names}

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids in the non-empty range [`start`, `stop`), which may span sequences."""
        batch_tokens = (
            self._batch_sequences * self._schema.field("input_ids").type.list_size
        )
        batch_numbers = range(start // batch_tokens, (stop - 1) // batch_tokens + 1)
        token_ids = np.concatenate(
            [self._batch(number)["input_ids"].flatten() for number in batch_numbers]
        )
        return token_ids[start % batch_tokens :][: stop - start]

    def _batch(self, number: int) -> pa.RecordBatch:
        self._file.seek(self._header_bytes + number * self._batch_bytes)
        return self._next_batch()

    def _next_batch(self) -> pa.RecordBatch:
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)


class TokenSequences:
    """Map-style dataset of a folder's sequences for a training data loader. Keeps at most `open_shards` files open.

    Sequences stay valid after their file is closed. A folder written from an empty table has no sequences.
    """

    def __init__(self, folder: str, open_shards: int = 64):
        filesystem, path = _locate(f"{folder}/{MANIFEST_FILENAME}")
        with filesystem.open_input_stream(path) as file:
            manifest = json.loads(file.read())
        shards = manifest["shards"]
        seq_len = manifest["sequence_length"]
        self._paths = [f"{folder}/{shard['name']}" for shard in shards]
        self._firsts = [
            0,
            *accumulate(
                (shard["n_tokens"] + seq_len - 1) // seq_len for shard in shards
            ),
        ]
        self._open_shards = open_shards
        self._recent: dict[int, TokenShard] = {}

    def __enter__(self) -> "TokenSequences":
        return self

    def __exit__(self, *exc_info) -> None:
        while self._recent:
            self._recent.popitem()[1].close()

    def __getstate__(self) -> dict:
        """Exclude open shards when pickling, so each data loader worker opens its own files."""
        return vars(self) | {"_recent": {}}

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, number: int) -> dict[str, pa.Array]:
        number = range(len(self))[number]
        shard_index = bisect_right(self._firsts, number) - 1
        self._recent[shard_index] = self._recent.pop(shard_index, None) or TokenShard(
            self._paths[shard_index]
        )
        sequence = self._recent[shard_index].sequence(
            number - self._firsts[shard_index]
        )
        if len(self._recent) > self._open_shards:
            self._recent.pop(next(iter(self._recent))).close()
        return sequence


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop uses the s3a:// scheme, while Arrow expects s3://.
    return fs.FileSystem.from_uri(re.sub(r"\As3a://", "s3://", path))


def _write_shard(
    shard_path: str,
    encoded_batches: Iterable[tuple],
    id_dtype: np.dtype,
    layout: TokenFileLayout,
) -> dict[str, int]:
    filesystem, path = _locate(shard_path)
    ids = np.zeros(0, id_dtype)
    start_mask = np.zeros(0, bool)
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}.arrows") as sequence_file,
        filesystem.open_output_stream(f"{path}.documents.arrows") as document_file,
        pa.ipc.new_stream(
            sequence_file, _pack_sequences(ids, start_mask, layout).schema
        ) as sequence_writer,
        pa.ipc.new_stream(document_file, _DOCUMENT_INDEX_SCHEMA) as document_writer,
    ):
        for doc_ids, lengths, new_ids in encoded_batches:
            document_writer.write(
                pa.record_batch([doc_ids, lengths], schema=_DOCUMENT_INDEX_SCHEMA)
            )
            n_documents, n_tokens = n_documents + len(lengths), n_tokens + int(
                lengths.sum()
            )
            is_start = np.zeros(lengths.sum(), bool)
            is_start[np.cumsum(lengths) - lengths] = True
            ids, start_mask = np.append(ids, new_ids), np.append(start_mask, is_start)
            while len(ids) >= layout.batch_tokens:
                sequence_writer.write(
                    _pack_sequences(
                        ids[: layout.batch_tokens],
                        start_mask[: layout.batch_tokens],
                        layout,
                    )
                )
                ids, start_mask = (
                    ids[layout.batch_tokens :],
                    start_mask[layout.batch_tokens :],
                )
        if len(ids):
            sequence_writer.write(_pack_sequences(ids, start_mask, layout))
    return {"n_documents": n_documents, "n_tokens": n_tokens}


def _pack_sequences(
    ids: np.ndarray, start_mask: np.ndarray, layout: TokenFileLayout
) -> pa.RecordBatch:
    def pad_and_chunk(values: np.ndarray) -> pa.Array:
        padded = np.pad(values, (0, -len(values) % layout.sequence_length))
        return pa.FixedSizeListArray.from_arrays(
            pa.array(padded), layout.sequence_length
        )

    attention_mask = np.ones(len(ids), bool)
    return pa.record_batch(
        {
            "input_ids": pad_and_chunk(ids),
            "attention_mask": pad_and_chunk(attention_mask),
            "document_start": pad_and_chunk(start_mask),
        }
    )


def _read_documents(shard_path: str, shard_start: int) -> Iterator[pa.RecordBatch]:
    filesystem, path = _locate(f"{shard_path}.documents.arrows")
    position = 0
    with (
        TokenShard(shard_path) as shard,
        filesystem.open_input_stream(path) as document_file,
    ):
        for documents in pa.ipc.open_stream(document_file):
            offsets = np.append(0, np.cumsum(documents["n_tokens"]))
            ids = shard.ids(position, position + offsets[-1]).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": documents["doc_id"],
                    "start": shard_start + position + offsets[:-1],
                    "n_tokens": documents["n_tokens"],
                    "ids": pa.array(
                        [
                            doc_tokens.tobytes()
                            for doc_tokens in np.split(ids, offsets[1:-1])
                        ],
                        pa.binary(),
                    ),
                }
            )
            position += offsets[-1]
