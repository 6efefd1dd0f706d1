"""Language identification using a string kernel and kernel ridge regression.

The kernel counts the byte n-grams of length 1 to 4 that two texts share, normalised so that self-similarity is 1.
A small subset of the training texts serves as Nystroem landmarks, and a one-vs-rest regression is fitted for each
language on the kernel values against those landmarks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.documents import map_texts, iter_batch_slices, encode_utf8
from ledgerloom.operators.joins import join_skewed
from ledgerloom.sources.scratch import materialize, materialize_summary

UNDETERMINED = "und"

# N-grams map to 2^16 features by Fibonacci hashing: the multiplier is 2^32 divided by the golden ratio.
_FEATURE_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LENGTH_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], dtype=np.uint32)

_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_TEXTS_PER_BATCH = 32
_BYTES_PER_CHUNK = 1 << 16
_NUM_FIT_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier with one column of n-gram feature `weights` for each of its `languages`.

    The kernel is a dot product of features, so the landmarks and their coefficients collapse into one weight matrix.
    """

    languages: Sequence[str]
    weights: np.ndarray

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return each text's top language and its score clipped to [0, 1]. Ties are broken alphabetically."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores = _project_features(texts, self.weights)
        return [
            (self.languages[row.argmax()], min(max(row.max(), 0.0), 1.0))
            for row in scores
        ]


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` in [0, 1], computed independently from each row's full text.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has no languages.
    """
    prediction = _predict_language(model)
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows that contain a letter and whose `with_language` score exceeds `min_score`, preserving the schema.

    If the model has no languages, every row that contains a letter is kept.
    """
    return docs.filter(
        _predict_language(model).score > max(min_score, 0.0)
        if model.languages
        else _has_letter()
    )


def fit_language_model(
    labelled_docs: DataFrame,
    texts_per_language: int = 1000,
    landmarks: int = 256,
    ridge_penalty: float = 0.1,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling at most `texts_per_language` distinct texts per language.

    Sampling is based on the text hash. Rows with no language or no letters are ignored, and duplicates count once.
    Each text is used both in full and as a short excerpt, so that short texts score as high as long ones.
    """
    examples = _sample_training_examples(labelled_docs, texts_per_language)
    languages = sorted(row.lang for row in examples.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((1 << _FEATURE_BITS, 0), np.float32))

    # Order by rank to select landmarks round-robin, keeping them balanced across languages.
    landmarks_df = examples.orderBy("rank", "lang", length("text")).limit(landmarks)
    packed = [
        row[0]
        for row in landmarks_df.select(
            map_texts(col("text"), _pack_features, "binary")
        ).collect()
    ]
    basis = _Landmarks(np.array([np.frombuffer(bits, np.uint8) for bits in packed]))

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_moments = [basis.moments(batch, languages) for batch in batches]
        if batch_moments:
            yield pa.record_batch({"sums": [sum(batch_moments).tobytes()]})

    train_df = examples.repartition(_NUM_FIT_TASKS).select(
        "lang", encode_utf8(col("text")).alias("text")
    )
    moments = sum(
        np.frombuffer(row.sums)
        for row in train_df.mapInArrow(sum_moments, "sums binary").collect()
    )
    return LanguageModel(
        languages, basis.solve(moments.reshape(len(packed), -1), ridge_penalty)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    prediction = map_texts(col("text"), model.predict, "lang_pred string, score double")
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    return when(_has_letter(), prediction).otherwise(undetermined)


def _sample_training_examples(
    labelled_docs: DataFrame, texts_per_language: int
) -> DataFrame:
    valid_df = labelled_docs.select("lang", "text").filter(
        isnotnull("lang") & _has_letter()
    )
    # Duplicates share a hash and are sampled together, so base the sampling rate on the distinct count.
    distinct_count = approx_count_distinct("text").alias("texts")
    counts = materialize_summary(
        valid_df.groupBy("lang").agg(distinct_count), "language-counts"
    )
    # Pre-filter to about twice the target sample size to keep each language's window partition small for the sort.
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    candidates = join_skewed(valid_df, counts, ["lang"]).filter(
        sample_key * col("texts") < 2 * texts_per_language
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    sample = (
        candidates.select("lang", "text")
        .distinct()
        .withColumn("rank", rank)
        .filter(f"rank <= {texts_per_language}")
    )
    excerpt = expr("substr(text, length(text) div 2, shiftleft(8, rank % 6))")
    examples = sample.select(
        "lang", "rank", explode(array("text", excerpt)).alias("text")
    )
    return materialize(examples.filter(_has_letter()), "language-examples")


def _iter_feature_matrices(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Yield a binary n-gram feature matrix for each batch, with one row per text."""
    for batch_start in range(0, len(texts), _TEXTS_PER_BATCH):
        batch = texts[batch_start : batch_start + _TEXTS_PER_BATCH]
        features = np.zeros((len(batch), 1 << _FEATURE_BITS), bool)
        for row, text in zip(features, batch):
            letters = b" %b    " % text.decode().lower().encode().translate(
                _LETTERS_ONLY_TABLE
            )
            ngrams = np.ndarray(len(letters) - 3, "<u4", letters, strides=1)
            for start in range(0, len(ngrams), _BYTES_PER_CHUNK):
                hashes = (
                    ngrams[start : start + _BYTES_PER_CHUNK].copy() & _LENGTH_MASKS
                ) * _HASH_MULTIPLIER
                row[(hashes >> (32 - _FEATURE_BITS)).astype(np.intp)] = True
        yield features


def _pack_features(texts: list[bytes]) -> list[bytes]:
    return [
        np.packbits(row).tobytes()
        for features in _iter_feature_matrices(texts)
        for row in features
    ]


def _row_norms(features: np.ndarray) -> np.ndarray:
    return np.sqrt([[np.count_nonzero(row)] for row in features])


def _project_features(texts: list[bytes], projection: np.ndarray) -> np.ndarray:
    """Multiply each text's L2-normalised feature vector by `projection`, which has one row per feature."""
    return np.vstack(
        [
            features.astype(np.float32) @ projection / _row_norms(features)
            for features in _iter_feature_matrices(texts)
        ]
    )


@dataclass(frozen=True)
class _Landmarks:
    packed: np.ndarray

    def _columns_and_norms(self) -> tuple[np.ndarray, np.ndarray]:
        features = np.unpackbits(self.packed, axis=1)
        return features.T.astype(np.float32), _row_norms(features)

    def moments(self, examples: pa.RecordBatch, languages: list[str]) -> np.ndarray:
        """Return [K'K | K'Y], where K is the example-by-landmark kernel matrix and Y holds the one-vs-rest targets."""
        basis, norms = self._columns_and_norms()
        texts = examples["text"]
        kernel = np.vstack(
            [
                _project_features(texts[rows].to_pylist(), basis)
                for rows in iter_batch_slices(pc.binary_length(texts))
            ]
        )
        kernel /= norms.T
        targets = pc.index_in(examples["lang"], pa.array(languages)).to_numpy()[
            :, None
        ] == np.arange(len(languages))
        return kernel.T @ np.hstack([kernel, targets])

    def solve(self, moments: np.ndarray, penalty: float) -> np.ndarray:
        """Solve the ridge regression's normal equations from `moments` and return the feature weights."""
        basis, norms = self._columns_and_norms()
        gram, targets = np.hsplit(moments, [len(norms)])
        coefficients = np.linalg.lstsq(
            gram + penalty * (basis.T @ basis / norms / norms.T), targets, rcond=1e-12
        )[0]
        # Quantize to multiples of 2^-12, which sum exactly, so a text's score does not depend on its batch.
        return np.round(basis @ (coefficients / norms).astype(np.float32) * 4096) / 4096
