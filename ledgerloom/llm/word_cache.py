"""Cache encodings so each distinct word is tokenized once. In natural text, over 90% of words are repeats."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from ledgerloom.llm.documents import iter_batch_slices

# Default number of words cached per Python worker. Uses about 20 MB, and three times that during a lookup.
WORD_CACHE_SIZE = 600_000

# Longer words rarely repeat, so they are not cached.
_MAX_CACHED_WORD_LENGTH = 32

# Bytes of uncached words per tokenizer batch. The tokenizer's output is about 100 times as large.
_ENCODE_BATCH_BYTES = 1 << 16


def encode_with_cache(
    words: pa.ListArray,
    cache: dict,
    encode: Callable[[list[str]], pa.Array],
    capacity: int = WORD_CACHE_SIZE,
) -> pa.ListArray:
    """Map each text's list of `words` to a list of encodings, passing only cache misses to `encode`.

    `cache` keeps the `capacity` most recently used words. Every call rehashes it, so pass megabytes of text at a time.
    """
    if not cache:
        cache.update(words=pa.array([], pa.string()), codes=encode([]))
    n_cached = len(cache["words"])
    # Dictionary encoding orders values by first appearance, so cached words keep their indices.
    dict_array = pa.concat_arrays(
        [cache["words"], words.flatten().cast(pa.string())]
    ).dictionary_encode()
    new_words = dict_array.dictionary[n_cached:]
    new_encodings = [
        encode(new_words[row_slice].to_pylist())
        for row_slice in iter_batch_slices(
            pc.binary_length(new_words), _ENCODE_BATCH_BYTES
        )
    ]
    encodings = pa.concat_arrays([cache["codes"], *new_encodings])
    word_indices = dict_array.indices[n_cached:].to_numpy()
    is_unused = np.ones(len(encodings), bool)
    is_unused[word_indices] = False
    cacheable_indices = np.flatnonzero(
        pc.binary_length(dict_array.dictionary).to_numpy() <= _MAX_CACHED_WORD_LENGTH
    )
    retained_indices = cacheable_indices[
        np.argsort(is_unused[cacheable_indices], kind="stable")[:capacity]
    ]
    cache.update(
        words=dict_array.dictionary.take(retained_indices),
        codes=encodings.take(retained_indices),
    )
    return pa.ListArray.from_arrays(words.offsets, encodings.take(word_indices))


def to_byte_buffer(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Copy the texts into one buffer with a trailing NUL byte, and return it with the n + 1 boundary offsets."""
    content = np.frombuffer(bytearray().join([*texts.to_pylist(), b"\0"]), np.uint8)
    return content, np.append(0, np.cumsum(pc.binary_length(texts)))


def from_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the byte buffer `content` and the texts' boundary `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_single_words(texts: pa.Array) -> pa.ListArray:
    """Wrap each text in a single-element list, for tokenizers that need the full text."""
    return pa.ListArray.from_arrays(range(len(texts) + 1), texts)


def flatten_word_ids(ids_by_word: pa.ListArray) -> pa.ListArray:
    """Flatten the per-word token ids into one list per text."""
    word_ids = ids_by_word.values
    return pa.ListArray.from_arrays(
        word_ids.offsets.take(ids_by_word.offsets), word_ids.values
    )


def configure_tokenizer_threads() -> int:
    """Limit the `tokenizers` library to the cores Spark allocated to this task, and return the core count."""
    cores = TaskContext.get().cpus()
    os.environ.update(
        RAYON_NUM_THREADS=str(cores), TOKENIZERS_PARALLELISM=str(cores > 1).lower()
    )
    return cores
