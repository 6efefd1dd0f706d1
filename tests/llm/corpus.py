"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.sources.tables import create_small_df

SYLLABLES = {
    "north": ["sk", "fjo", "rd", "ø", "vik", "ul", "hj", "æl", "stor"],
    "south": ["ma", "ción", "ri", "ño", "que", "lla", "do", "sa", "te"],
    "east": ["ня", "ко", "ров", "щи", "да", "ле", "ти", "му", "ск"],
}

# Names that could collide with the operators' temporary columns.
CONFLICTING_COLUMNS = (
    "key",
    "group",
    "size",
    "words",
    "start",
    "kind",
    "text_hash",
    "count",
    "spans",
    "rank",
    "a.b",
)


def generate_text(seed: int, n_words: int = 80, language: str = "south") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, duplicates, an id with two texts, and null ids."""
    texts = [
        None,
        "",
        " \t\n",
        "\x00",
        "one",
        "😀 𝒳 é\r\n ",
        "x" * 200_000,
        generate_text(-1, 40_000),
    ]
    dup_id = first_id + len(texts)
    id_cases = [
        (dup_id, generate_text(-2)),
        (dup_id, generate_text(-2)),
        (dup_id, generate_text(-3)),
        (None, generate_text(-4)),
        (None, None),
    ]
    return [*enumerate(texts, first_id), *id_cases]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (`doc_id`, `text`) rows, with a constant column for each of `CONFLICTING_COLUMNS`."""
    df = create_small_df(spark, rows, "doc_id bigint, text string")
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def assert_keeps_rows_and_columns(
    result_df: DataFrame, result_rows: list, rows: list[tuple]
) -> None:
    assert result_df.columns[: 2 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert sorted(((row.doc_id, row.text) for row in result_rows), key=repr) == sorted(
        rows, key=repr
    )
    assert {row[name] for row in result_rows for name in CONFLICTING_COLUMNS} == {
        "mine"
    }
