"""Detect benchmark contamination in training texts, allowing for a few word substitutions.

A spaced seed hashes the words where a mask has a 1 and ignores those where it has a 0. Every position in every text
is hashed with each mask and joined to the benchmark's seeds, then each hit is verified by comparing the surrounding
words. Hashing, joining and verification use built-in functions in a single stage; only the aggregates are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    broadcast,
    col,
    explode,
    get,
    least,
    lit,
    lower,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    broadcast_if_small,
    join_on_key,
    key_columns,
    text_or_empty,
    with_findings,
)
from ledgerloom.llm.spans import let
from ledgerloom.operators.joins import union_all
from ledgerloom.operators.ordered import prepare_ordered_scan
from ledgerloom.sources.scratch import materialize


@dataclass(frozen=True)
class OverlapConfig:
    """Configuration for benchmark overlap detection.

    An overlap is `window` consecutive words of a benchmark item, of which up to `substitutions` differ. To guarantee
    no overlap is missed, one of the `masks` must be able to match for every placement of the substitutions. Items
    too short for the required number of matching words must match in full. Items shorter than the shortest mask
    are not treated as evidence of contamination.

    The benchmark is broadcast in blocks of `block_words` words plus at most one item, at about 150 bytes per word.
    Each block requires one pass over the texts.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    block_words: int = 1_000_000

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                placement.isdisjoint(substituted_positions) for placement in placements
            ):
                raise ValueError(
                    f"No mask fits a window of {self.window} words in which {substituted_positions} are replaced"
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))


def _offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def with_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add an `overlaps` column with a struct per `benchmark` item (`item_id`, `text`) overlapping any part of the text.

    Each struct has the `item_id`, the maximum `matching_words` in any window, and `first_word` and `last_word`, the
    first and last word positions where a verified seed starts. Texts are tokenized into lowercase runs of letters and
    digits, so case, punctuation and line breaks are ignored. Items with identical words are deduplicated, keeping
    the smallest ID. Null and empty texts on either side never match, and duplicate rows get the same result.
    """
    return with_findings(docs, _find_overlaps(docs, benchmark, config), "overlaps")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows for which `with_overlaps` finds an overlap, keeping the input columns."""
    return join_on_key(
        docs,
        broadcast_if_small(_find_overlaps(docs, benchmark, config)).select(
            *DOCUMENT_KEY
        ),
        "left_anti",
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    seeds = _generate_seeds(
        docs.select(*key_columns(), _word_hashes().alias("words")), config
    )
    return union_all(
        materialize(_verify_seed_matches(seeds, items, config), "overlaps")
        for items in _iter_benchmark_blocks(benchmark, config)
    )


def _word_hashes() -> Column:
    words = array_remove(split(lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+"), "")
    return transform(words, lambda word: xxhash64(word))


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: OverlapConfig
) -> Iterator[DataFrame]:
    items = benchmark.groupBy(_word_hashes().alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    items = materialize(
        items.withColumns({"item": xxhash64("words"), "length": size("words")}),
        "benchmark",
    )
    total_words = items.select(zeroifnull(F.sum("length"))).first()[0]
    if total_words <= config.block_words:
        yield items
        return
    items_with_totals = (
        prepare_ordered_scan(items, ["item"])
        .with_running_totals(so_far=col("length"))
        .rows()
    )
    for start in range(0, total_words, config.block_words):
        yield items_with_totals.filter(
            col("so_far").between(start + 1, start + config.block_words)
        ).drop("so_far")


def _generate_seeds(texts: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per `position` and mask, with its `seed`. Spark's codegen passes `words` through without copying."""
    position = col("position")

    def hash_seed(mask_index: int, mask: str) -> Column:
        sampled_words = [get("words", position + offset) for offset in _offsets(mask)]
        return when(
            position + len(mask) <= size("words"),
            xxhash64(lit(mask_index), *sampled_words),
        )

    # A non-outer explode would make Spark tokenize every text again to filter out empty arrays.
    positions = texts.select(
        "*", posexplode_outer("words").alias("position", "word")
    ).drop("word")
    return positions.withColumn(
        "seed",
        explode(
            array(
                *[hash_seed(*indexed_mask) for indexed_mask in enumerate(config.masks)]
            )
        ),
    )


def _build_seed_index(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Build an inverted index from each `seed` to its `item_position` values in each `item`.

    Positions with identical context give the same verification result, so only the first is kept. Otherwise
    joining a repetitive text, such as a table of zeros, to a repetitive item would produce a Cartesian product.
    """
    lookback = least(lit(config.window - config.shortest_mask), "position")
    context = F.slice("words", col("position") - lookback + 1, lookback + config.window)
    by_context = _generate_seeds(items, config).groupBy(
        "seed", "item", xxhash64(lookback, context).alias("around")
    )
    return by_context.agg(F.min("position").alias("item_position")).drop("around")


def _verify_seed_matches(
    seeds: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    seed_index = _build_seed_index(items, config)
    hits = seeds.join(broadcast(seed_index), "seed").join(
        broadcast(items.withColumnRenamed("words", "wanted")), "item"
    )

    lookback = least(
        lit(config.window - config.shortest_mask), "position", "item_position"
    )
    hit_contexts = hits.withColumns(
        {
            words_col: F.slice(
                words_col, col(position_col) - lookback + 1, lookback + config.window
            )
            for words_col, position_col in (
                ("words", "position"),
                ("wanted", "item_position"),
            )
        }
    )

    def get_max_window_matches(match_flags: Column) -> Column:
        def count_matches(start: Column) -> Column:
            return size(
                array_remove(F.slice(match_flags, start + 1, config.window), False)
            )

        return array_max(transform(sequence(lit(0), lookback), count_matches))

    # Use a generator instead of a filter so the comparison is not pushed into the join and only reads the sliced words.
    max_matches = let(
        zip_with(
            "words",
            "wanted",
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        ),
        get_max_window_matches,
    )
    required_matches = least("length", lit(config.window - config.substitutions))
    verified_hits = hit_contexts.withColumn(
        "matching",
        explode(F.filter(array(max_matches), lambda count: count >= required_matches)),
    )
    summary = verified_hits.groupBy(*DOCUMENT_KEY, "item", "item_id").agg(
        F.max("matching").alias("matching_words"),
        F.min("position").alias("first_word"),
        F.max("position").alias("last_word"),
    )
    return summary.drop("item")
