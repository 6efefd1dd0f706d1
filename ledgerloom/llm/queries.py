"""The corpus operators with their production settings, each over `documents.parquet` in a folder of tables."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from ledgerloom.llm.credentials import STRONG_KINDS, WEAK_KINDS, with_credentials
from ledgerloom.llm.decontamination import with_overlaps
from ledgerloom.llm.language import fit_language_model, with_language
from ledgerloom.llm.licence_templates import BASE_PHRASES
from ledgerloom.llm.licences import with_licences
from ledgerloom.llm.personal_data import LEARNT_KINDS, RULE_KINDS, with_personal_data
from ledgerloom.llm.sentence_pieces import load_model, with_piece_ids
from ledgerloom.llm.sharding import build_shard_manifest
from ledgerloom.llm.simhash import near_duplicate_groups
from ledgerloom.llm.spans import format_spans
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Spark reads each Parquet row group in a single task, which gives too little parallelism for per-word processing.
_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if its files are too few and too small to use all cores."""
    path = f"{data_dir}/documents.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    size_bytes = (
        HadoopFiles(spark).size(path) if len(docs.inputFiles()) < num_cores else 0
    )
    num_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, num_cores)
    return (
        docs.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _ROW_GROUP_BYTES
        else docs
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase matches, all detected licence labels and the highest match score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.getField("label"))), ",")

    base_matches = F.filter(
        "licences", lambda match: match.template < len(BASE_PHRASES)
    )
    return with_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches.getField("word")).alias("first_word"),
        array_max(base_matches.getField("word")).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("licences")).alias("labels"),
        coalesce(array_max("licences.score"), lit(0.0)).alias("score"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email and IP addresses, card and phone numbers, and identifiers learnt from context."""
    annotated = with_personal_data(read_documents(spark, data_dir))
    return _build_span_report(annotated, col("personal_data"), RULE_KINDS, LEARNT_KINDS)


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token IDs to Arrow files, then read back each document's offset, token count and checksum."""
    output_dir = scratch_path(spark, "token-files")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), tokenizer_path, output_dir, end_id=1
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% `held_out` split.

    Rows with a null `doc_id` belong to neither the training split nor the held-out split.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_language_model(docs.filter(~is_held_out))
    return with_language(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret assignments, access keys, long hex strings and linked weak matches."""
    annotated = with_credentials(read_documents(spark, data_dir))
    return _build_span_report(annotated, col("credentials"), STRONG_KINDS, WEAK_KINDS)


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot. `grown_shard` is always null because shards are balanced by bytes."""
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    manifest = build_shard_manifest(read_documents(spark, data_dir), shards)
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the minimum ID in its connected component.

    Documents are connected if their fingerprints are within Hamming distance 3.
    """
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs, with cross-library parity and round-trip decoding checks."""
    encoded = with_piece_ids(
        read_documents(spark, data_dir),
        load_model(tokenizer_file(PIECE_MODEL, tokenizer_dir)),
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        "parity",
        "round_trip",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with benchmark items, allowing two mismatched words, and list the items."""
    return with_overlaps(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        (size("overlaps") > 0).alias("contaminated"),
        size("overlaps").cast("bigint").alias("n_items"),
        array_join(col("overlaps.item_id").cast("array<string>"), ",").alias("items"),
        zeroifnull(array_max("overlaps.matching_words")).alias("matching_words"),
    )


def _build_span_report(
    docs: DataFrame,
    spans: Column,
    base_kinds: Sequence[str],
    extra_kinds: Sequence[str],
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return docs.select(
        "doc_id",
        *map(count_spans, base_kinds),
        sha2(format_spans(spans, base_kinds), 256).alias("base_sha256"),
        format_spans(spans, [*base_kinds, *extra_kinds]).alias("spans"),
    )
