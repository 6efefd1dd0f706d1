"""Tests for PII detection and redaction. All addresses, phone numbers and card numbers are fake."""

import random
import re

import pytest

from ledgerloom.llm.personal_data import (
    RULE_KINDS,
    BootstrapConfig,
    redact_personal_data,
    with_personal_data,
)
from tests.llm.corpus import assert_keeps_rows_and_columns, documents, edge_case_rows


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def plain_spans(text: str | None) -> list[tuple[int, int, str]]:
    def get_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(get_digits(value)) <= 19
            and passes_luhn(get_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(get_digits(value)) <= 15,
        ),
    }
    if not re.search("[0-9@]", text or ""):
        return []
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (*match.span(), kind)
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    )


def detect_pii(spark, texts: list[str], **settings) -> set[tuple[str, str]]:
    result_rows = with_personal_data(
        documents(spark, enumerate(texts)), BootstrapConfig(**settings)
    ).collect()
    spans = (
        (row.text, span)
        for row in result_rows
        for span in row.personal_data
        if span.kind not in RULE_KINDS
    )
    return {(span.kind, text[span.start : span.end]) for text, span in spans}


def test_rules_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "+",
        "x",
        "😀",
        "\n",
        "10.0.0.1",
        "256",
        "0007",
        "4111 1111 1111 1111",
    ]
    fragments += ["(", "+49", "+1 (555) 010-9999", "5500-0000-0000-0004", "é", "%"]
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(400)
    ] + edge_case_rows()
    rows += [rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1])]
    result_df = with_personal_data(documents(spark, rows))
    result_rows = result_df.collect()
    assert_keeps_rows_and_columns(result_df, result_rows, rows)
    assert {span.kind for row in result_rows for span in row.personal_data} >= set(
        RULE_KINDS
    )
    for row in result_rows:
        assert [
            span[:3] for span in row.personal_data if span.kind in RULE_KINDS
        ] == plain_spans(row.text)


@pytest.mark.parametrize("iterations, reaches_second_pattern", [(1, False), (3, True)])
def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(
    spark, iterations, reaches_second_pattern
):
    local_numbers = [f"555-01{number:02}" for number in range(8)]
    texts = [
        f"Please ring me on +1 202 555 01{number:02} today" for number in range(30)
    ]
    texts += [f"Do ring me on {number} today" for number in local_numbers]
    texts += [f"Hotline: {number}." for number in [*local_numbers, "(030) 901820"]]
    texts += [f"See invoice 2024-00{number} for details" for number in range(10)]
    expected = local_numbers + ["(030) 901820"] * reaches_second_pattern
    assert detect_pii(spark, texts, iterations=iterations) == {
        ("likely_phone", number) for number in expected
    }


def test_bootstrapping_ignores_ambiguous_patterns_and_duplicate_seeds(spark):
    mixed_kind_texts = [
        f"and the {value} of"
        for n in range(20)
        for value in (f"user{n}@example.org", f"10.0.0.{n}")
    ]
    duplicates = ["write to one@example.org soon"] * 50
    assert (
        detect_pii(
            spark,
            [
                *mixed_kind_texts,
                *duplicates,
                "and the 12345678 of",
                "write to AB123456 soon",
            ],
        )
        == set()
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    filler = "😀é " * 700
    expected = {
        None: None,
        "": "",
        "nothing 12 here": "nothing 12 here",
        "a@b.org": "<EMAIL>",
        "😀 me@10.0.0.1.org or 10.0.0.2\n": "😀 <EMAIL> or <IP>\n",
        f"{filler}a@b.org{filler}+1 202 555 0100{filler}": f"{filler}<EMAIL>{filler}<PHONE>{filler}",
    }
    docs_df = documents(spark, enumerate(expected))
    result_df = redact_personal_data(docs_df)
    assert result_df.columns == docs_df.columns
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == list(
        expected.values()
    )


def test_redacts_long_runs_and_many_spans_in_linear_time(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000 + "1x",
        "a." * 150_000 + "@",
        "1." * 150_000,
        "é a@b.org " * 20_000,
    ]
    result_rows = (
        redact_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result_rows] == [
        *texts[:3],
        "<IP>." * 37_500,
        "é <EMAIL> " * 20_000,
    ]
