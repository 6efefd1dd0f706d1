import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ledgerloom.llm.queries import PIECE_MODEL, tokenizer_file
from ledgerloom.llm.sentence_pieces import (
    decode_ids,
    load_model,
    rebuild_tokenizer,
    with_piece_ids,
)
from ledgerloom.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_keeps_rows_and_columns,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_token_files import edge_case_texts


@pytest.fixture
def model() -> ModelProto:
    return load_model(tokenizer_file(PIECE_MODEL))


def reference_processor(model: ModelProto) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def as_unigram(model: ModelProto) -> ModelProto:
    """Convert the model in place to a unigram model with synthetic log probabilities and extra whitespace removal."""
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == piece.NORMAL:
            piece.score = -(piece_id**0.25)
    return model


def test_rebuilt_tokenizer_matches_reference_encoding_and_decoding(model):
    texts = [
        *edge_case_texts(500),
        *[f"a{' ' * count}b" for count in range(70)],
        generate_text(1, 500, "east"),
        "",
    ]
    tokenizer = rebuild_tokenizer(model)
    expected = reference_processor(model).encode(texts)
    assert [encoding.ids for encoding in tokenizer.encode_batch(texts)] == expected
    assert tokenizer.decode_batch(expected) == reference_processor(model).decode(
        expected
    )


def test_rebuilds_unigram_model_from_scores(model):
    texts = [generate_text(1), "  two  spaces ", "<s>😀\x00\n", " ", ""]
    unigram = as_unigram(model)
    encodings = rebuild_tokenizer(unigram).encode_batch(texts)
    assert [encoding.ids for encoding in encodings] == reference_processor(
        unigram
    ).encode(texts)


@pytest.mark.parametrize("has_prefix", [True, False])
def test_edge_case_piece_ids_match_full_text_encoding(spark, model, has_prefix):
    model.normalizer_spec.add_dummy_prefix = has_prefix
    rows = [*edge_case_rows(), *enumerate(edge_case_texts(500))]
    processor = reference_processor(model)
    result_df = with_piece_ids(documents(spark, rows), model).withColumn(
        "decoded", decode_ids(col("ids"), model)
    )
    result_rows = result_df.collect()
    assert_keeps_rows_and_columns(result_df, result_rows, rows)
    for row in result_rows:
        assert row.parity and row.ids == processor.encode(row.text or "")
        assert row.decoded == processor.decode(row.ids)
        assert row.round_trip == ("▁" not in (row.text or ""))


def test_tokenizer_mismatch_is_corrected_and_flagged(spark, model):
    model.pieces.add(piece="[NOTE]", type=ModelProto.SentencePiece.USER_DEFINED)
    texts = ["see [NOTE] below", "see below"]
    result_rows = (
        with_piece_ids(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in result_rows] == reference_processor(model).encode(texts)
    assert [(row.parity, row.round_trip) for row in result_rows] == [
        (False, True),
        (True, True),
    ]


def test_decodes_edge_case_ids(spark, model):
    word_id, lead_byte_id = reference_processor(model).piece_to_id(["▁the", "<0xC3>"])
    rows = enumerate(
        [None, [], [1, word_id, 2], [word_id, None, 10**6], [word_id, lead_byte_id]]
    )
    ids_df = create_small_df(spark, rows, "number int, ids array<int>").orderBy(
        "number"
    )
    texts = [row[0] for row in ids_df.select(decode_ids(col("ids"), model)).collect()]
    assert texts == [None, "", "the", "the ⁇  ⁇ ", "the�"]
