"""Run SentencePiece models with the `tokenizers` library and validate the output against `sentencepiece`.

The model's protobuf is parsed, and its normaliser, word boundary marker, scores and byte fallback are rebuilt as a
`tokenizers.Tokenizer`. Unigram models use the scores directly; BPE models use them to rank the merges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from ledgerloom.llm.documents import map_text_batches, iter_batch_slices
from ledgerloom.llm.word_cache import (
    to_byte_buffer,
    as_single_words,
    flatten_word_ids,
    from_bytes,
    encode_with_cache,
    configure_tokenizer_threads,
)

WORD_BOUNDARY_MARKER = "▁"

_LOOKUP_BATCH_BYTES = 2 << 20
_WORD_CACHE_SIZE = 200_000

_Piece = ModelProto.SentencePiece


def load_model(model_file: str) -> ModelProto:
    return ModelProto.FromString(Path(model_file).read_bytes())


def with_piece_ids(docs: DataFrame, model: ModelProto) -> DataFrame:
    """Add the token `ids` of each full text, without BOS or EOS tokens, and two validation columns.

    `parity` is true if both libraries agree on every word. On a mismatch, `ids` uses the `sentencepiece` output.
    `round_trip` is true if the ids decode to the original text, which fails if normalisation changes the text or it
    contains the marker `▁` itself. Batches are encoded on `spark.task.cpus` threads. Null and empty texts have no
    ids and pass both checks. Rows are encoded independently, so duplicate rows get identical results.
    """
    can_split_words = _encodes_words_independently(model)
    decoder = _build_decoder(model)
    reference_processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    # Each Python worker deserialises a broadcast once, so the word cache is reused across its tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (rebuild_tokenizer(model), reference_processor, {})
    )

    def encode_and_compare(words: list[str]) -> pa.StructArray:
        tokenizer, processor, _ = broadcast_state.value
        expected = processor.encode(words, num_threads=configure_tokenizer_threads())
        actual = (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        )
        results = [
            (ids, False) if ids == expected_ids else (expected_ids, True)
            for ids, expected_ids in zip(actual, expected)
        ]
        return pa.array(
            results, pa.struct({"ids": pa.list_(pa.int32()), "differs": pa.bool_()})
        )

    def encode(texts: pa.Array) -> pa.StructArray:
        words = _split_words(texts) if can_split_words else as_single_words(texts)
        encodings = encode_with_cache(
            words, broadcast_state.value[2], encode_and_compare, _WORD_CACHE_SIZE
        )
        word_ids, is_mismatch = encodings.values.flatten()
        ids = flatten_word_ids(pa.ListArray.from_arrays(encodings.offsets, word_ids))
        parity = (
            np.diff(np.searchsorted(np.flatnonzero(is_mismatch), encodings.offsets))
            == 0
        )
        round_trip = [
            decoder.decode(row.values) == text.as_py() for row, text in zip(ids, texts)
        ]
        return pa.StructArray.from_arrays(
            [ids, parity, round_trip], ["ids", "parity", "round_trip"]
        )

    encoded = map_text_batches(
        col("text"),
        encode,
        "ids array<int>, parity boolean, round_trip boolean",
        _LOOKUP_BATCH_BYTES,
    )
    return docs.withColumns(
        {name: encoded[name] for name in ("ids", "parity", "round_trip")}
    )


def decode_ids(ids: Column, model: ModelProto) -> Column:
    """Decode an array of token ids to text. A null array returns null.

    Control ids are skipped, null and unknown ids become the model's `unk_surface`, and invalid UTF-8 becomes U+FFFD.
    """
    decoder = _build_decoder(model)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_batch_slices(pc.list_value_length(batch)):
                yield pa.array(
                    [
                        decoder.text(row.values) if row.is_valid else None
                        for row in batch[row_slice]
                    ],
                    pa.string(),
                )

    return decode(ids)


def rebuild_tokenizer(model: ModelProto) -> Tokenizer:
    """Convert a SentencePiece unigram or BPE model to a `tokenizers.Tokenizer`."""
    spec, steps = model.normalizer_spec, []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(" +"), " "))
        steps.append(
            normalizers.Replace(Regex(rf"\A |[ {WORD_BOUNDARY_MARKER}]+\z"), "")
        )
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if spec.escape_whitespaces:
        steps.append(normalizers.Replace(" ", WORD_BOUNDARY_MARKER))

    builders = {
        TrainerSpec.UNIGRAM: _build_unigram_model,
        TrainerSpec.BPE: _build_bpe_model,
    }
    if model.trainer_spec.model_type not in builders:
        raise ValueError("Only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(builders[model.trainer_spec.model_type](model))
    tokenizer.normalizer = normalizers.Sequence(steps)
    restore_spaces = decoders.Replace(WORD_BOUNDARY_MARKER, " ")
    strip_prefix = decoders.Strip(" ", left=int(spec.add_dummy_prefix))
    tokenizer.decoder = decoders.Sequence(
        [restore_spaces, decoders.ByteFallback(), decoders.Fuse(), strip_prefix]
    )
    return tokenizer


def _build_unigram_model(model: ModelProto) -> models.Model:
    # Normalised text has no spaces, so a leading space stops special pieces such as <s> from matching the input.
    special_types = (_Piece.CONTROL, _Piece.UNKNOWN, _Piece.UNUSED)
    scores = [
        (f" {piece.piece}" if piece.type in special_types else piece.piece, piece.score)
        for piece in model.pieces
    ]
    return models.Unigram(
        scores, model.trainer_spec.unk_id, model.trainer_spec.byte_fallback
    )


def _build_bpe_model(model: ModelProto) -> models.Model:
    scores = {
        piece.piece: piece.score
        for piece in model.pieces
        if piece.type == _Piece.NORMAL
    }
    candidate_pairs = (
        (piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece))
    )
    merges = [
        (left, right)
        for left, right in candidate_pairs
        if left in scores and right in scores
    ]
    # SentencePiece breaks score ties by merging left to right, so prefer the merge with the longer left piece.
    merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
    vocab = {piece.piece: token_id for token_id, piece in enumerate(model.pieces)}
    unk_token = model.pieces[model.trainer_spec.unk_id].piece
    return models.BPE(
        vocab,
        merges,
        unk_token=unk_token,
        fuse_unk=True,
        byte_fallback=model.trainer_spec.byte_fallback,
    )


def _encodes_words_independently(model: ModelProto) -> bool:
    """Return whether encoding word by word, each with its boundary marker, matches encoding the full text."""
    spec = model.normalizer_spec
    return (
        spec.add_dummy_prefix
        and spec.escape_whitespaces
        and not model.trainer_spec.treat_whitespace_as_suffix
        and (spec.remove_extra_whitespaces or not spec.precompiled_charsmap)
        and any(piece.piece == WORD_BOUNDARY_MARKER for piece in model.pieces)
        and not any(
            WORD_BOUNDARY_MARKER in piece.piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in model.pieces
        )
    )


def _split_words(texts: pa.BinaryArray) -> pa.ListArray:
    """Split each text on interior spaces, except those preceded by another space or the marker's last byte."""
    content, offsets = to_byte_buffer(texts)
    prev_bytes = np.roll(content, 1)
    is_delimiter = (
        (content == ord(" "))
        & (prev_bytes != ord(" "))
        & (prev_bytes != WORD_BOUNDARY_MARKER.encode()[-1])
    )
    is_delimiter[offsets] = is_delimiter[offsets - 1] = False
    # 0xFF never occurs in UTF-8, so it is a safe delimiter.
    content[is_delimiter] = 0xFF
    return pc.split_pattern(from_bytes(content, offsets), b"\xff")


@dataclass(frozen=True)
class _Decoder:
    surfaces: pa.Array
    unknown_id: int
    prefix: bytes

    def decode(self, ids: pa.Array | np.ndarray) -> bytes:
        _, offsets, data = self.surfaces.take(ids).buffers()
        return (
            data[: np.frombuffer(offsets, np.int64)[len(ids)]]
            .to_pybytes()
            .removeprefix(self.prefix)
        )

    def text(self, ids: pa.Array) -> str:
        token_ids = ids.fill_null(-1).to_numpy()
        is_known = (token_ids >= 0) & (token_ids < len(self.surfaces))
        return self.decode(np.where(is_known, token_ids, self.unknown_id)).decode(
            errors="replace"
        )


def _build_decoder(model: ModelProto) -> _Decoder:
    def decode_piece(piece: _Piece) -> bytes:
        if piece.type == _Piece.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        special_surfaces = {
            _Piece.CONTROL: "",
            _Piece.UNKNOWN: model.trainer_spec.unk_surface,
        }
        return special_surfaces.get(
            piece.type, piece.piece.replace(WORD_BOUNDARY_MARKER, " ")
        ).encode()

    surfaces = pa.array(
        [decode_piece(piece) for piece in model.pieces], pa.large_binary()
    )
    return _Decoder(
        surfaces,
        model.trainer_spec.unk_id,
        b" " if model.normalizer_spec.add_dummy_prefix else b"",
    )
