"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination, PII redaction, tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Every stage accepts an empty DataFrame, and `doc_id`, `lang` and
`source` may contain nulls or duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.language import fit_language_model, filter_by_language_score
from ledgerloom.llm.personal_data import redact_personal_data
from ledgerloom.llm.queries import (
    PIECE_MODEL,
    read_benchmark,
    read_documents,
    tokenizer_file,
)
from ledgerloom.llm.sentence_pieces import load_model, with_piece_ids
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.scratch import scratch_path

# Text in a training language scores near 1, an even mix of four languages near 0.25, and an unseen script near 0.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the labeled documents.

    If no documents are labeled, keep all that contain a letter.
    """
    return filter_by_language_score(docs, fit_language_model(docs), MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept and nulls are preserved."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with SentencePiece token `ids` and a token count. Null or empty text yields no tokens."""
    encoded_df = with_piece_ids(docs, load_model(tokenizer_file(PIECE_MODEL)))
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed as Parquet in the shared scratch directory. A checkpoint is deleted once the
    next one is written, and the last is deleted when the application exits.
    """
    fs = HadoopFiles(spark)
    scratch_dir = scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    checkpoint_paths = []
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        checkpoint_paths.append(fs.make_new_folder(scratch_dir, name))
        result_df.write.parquet(checkpoint_paths[-1], mode="append")
        docs = spark.read.schema(result_df.schema).parquet(checkpoint_paths[-1])
        if len(checkpoint_paths) > 1:
            fs.remove_own(checkpoint_paths[-2])
    return docs
