"""Fast path that produces identical token ids for BPE tokenizers that drop whitespace and use an end-of-word suffix."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerloom.llm.word_cache import to_byte_buffer, from_bytes

# The required pre-tokenizer regex: contractions, runs of letters, single digits and runs of other characters.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Steps allowed before BPE. None of them depends on context beyond whitespace or the end of a run of letters.
_WORD_LOCAL_STEPS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_WORDS_PER_CALL = 100


def get_word_end_ids(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the end-of-word token ids, or None if encoding a text's `words` separately might change its ids."""
    config = json.loads(tokenizer.to_str())
    stages = {
        "normalizers": config["normalizer"],
        "pretokenizers": config["pre_tokenizer"],
    }
    steps = [
        step
        for steps_key, stage in stages.items()
        if stage
        for step in stage.get(steps_key, [stage])
    ]
    added_tokens = pa.array(
        [token["content"] for token in config["added_tokens"]], pa.binary()
    )
    suffix = config["model"].get("end_of_word_suffix")
    is_word_local = _WORD_LOCAL_STEPS[0] in steps and all(
        step in _WORD_LOCAL_STEPS for step in steps
    )
    if not (
        suffix
        and is_word_local
        and len(words(added_tokens).values) == len(added_tokens)
    ):
        return None
    return np.array(
        [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
    )


def words(texts: pa.BinaryArray) -> pa.ListArray:
    """Split on ASCII whitespace, and between a lowercase ASCII letter and punctuation in the range `!` to `/`."""
    content, offsets = to_byte_buffer(texts)
    before, after = content[:-1], content[1:]
    is_boundary = (
        (before >= ord("a"))
        & (before <= ord("z"))
        & (after >= ord("!"))
        & (after <= ord("/"))
    )
    boundaries = np.flatnonzero(is_boundary) + 1
    spaced_texts = from_bytes(
        np.insert(content, boundaries, ord(" ")),
        offsets + np.searchsorted(boundaries, offsets),
    )
    return pc.ascii_split_whitespace(spaced_texts.view(pa.string()))


def encode_each(
    tokenizer: Tokenizer, texts: list[str], id_dtype: np.dtype
) -> pa.ListArray:
    """Encode each text to token ids separately. Works with any tokenizer."""
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array(
        [encoding.ids for encoding in encodings],
        pa.list_(pa.from_numpy_dtype(id_dtype)),
    )


def encode_concatenated(
    tokenizer: Tokenizer,
    new_words: list[str],
    id_dtype: np.dtype,
    word_end_ids: np.ndarray,
) -> pa.ListArray:
    """Like `encode_each` at half the cost: encode alphabetic words as one text, then split on end-of-word tokens."""
    is_alpha = np.array([word.isalpha() for word in new_words], bool)
    alpha_words, other_words = (
        [word for word, flag in zip(new_words, is_alpha.tolist()) if flag is expected]
        for expected in (True, False)
    )
    lines = [
        " ".join(alpha_words[start : start + _WORDS_PER_CALL])
        for start in range(0, len(alpha_words), _WORDS_PER_CALL)
    ]
    ids = encode_each(tokenizer, lines, id_dtype).values
    end_offsets = np.flatnonzero(np.isin(ids, word_end_ids)) + 1
    if len(end_offsets) != len(alpha_words):
        # Normalisation split a word into several pre-tokens (e.g. lower-casing İ), so encode each separately.
        return encode_each(tokenizer, new_words, id_dtype)
    encodings = [
        pa.ListArray.from_arrays([0, *end_offsets.tolist()], ids),
        encode_each(tokenizer, other_words, id_dtype),
    ]
    return pa.concat_arrays(encodings).take(
        np.argsort(np.argsort(~is_alpha, kind="stable"))
    )
