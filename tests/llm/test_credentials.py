"""Tests for credential detection. All keys, passwords and hosts are fake."""

import random
import re

from ledgerloom.llm.credentials import STRONG_KINDS, with_credentials
from tests.llm.corpus import assert_keeps_rows_and_columns, documents, edge_case_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUp/Secret0123456789+madeUpSecret0123"


def plain_spans(text: str | None) -> list[tuple[int, int, str]]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assign_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    return sorted(
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def detect_credential_kinds(
    spark, rows: list[tuple], **settings
) -> dict[str, list[str]]:
    result_rows = with_credentials(documents(spark, rows), **settings).collect()
    return {row.text: [span.kind for span in row.credentials] for row in result_rows}


def test_strong_rules_match_reference_regexes(spark):
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abc",
        "0123456789abcdef",
    ]
    fragments += [FAKE_ACCESS_KEY, "AKIA", "😀", "\n", "\n\n", "[", "token = "]
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(400)
    ] + edge_case_rows()
    rows += [
        rows[0],
        (rows[1][0], rows[2][1]),
        (None, rows[3][1]),
        (5000, "é token=abcdef\n\n" * 20_000),
    ]
    result_df = with_credentials(documents(spark, rows))
    result_rows = result_df.collect()
    assert_keeps_rows_and_columns(result_df, result_rows, rows)
    assert {span.kind for row in result_rows for span in row.credentials} >= set(
        STRONG_KINDS
    )
    for row in result_rows:
        assert [
            span[:3] for span in row.credentials if span.kind in STRONG_KINDS
        ] == plain_spans(row.text)


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    expected = {
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_SECRET_KEY}": ["access"],
        FAKE_SECRET_KEY: [],
        "Server=db.example;Uid=ann;Pwd=x!y!z": ["endpoint", "account", "passphrase"],
        "postgres://ann:x!y!z@db.example/app": ["endpoint", "account", "passphrase"],
        "client_id: app7\nclient_secret: abcdefgh": ["account", "assign"],
        "user: ann, see https://example.org": [],
        f"https://example.org/{FAKE_SECRET_KEY}": [],
        "user: ann": [],
        "pwd: x!y!z": [],
    }
    assert detect_credential_kinds(spark, [(1, text) for text in expected]) == expected


def test_max_distance_is_inclusive_at_any_offset_and_order(spark):
    def make_text(indent: int, gap: int, swap: bool) -> str:
        return " " * indent + (" " * gap).join(
            [FAKE_ACCESS_KEY, FAKE_SECRET_KEY][:: -1 if swap else 1]
        )

    cases = [
        (indent, gap, swap)
        for indent in range(12)
        for gap in (1, 10, 11)
        for swap in (False, True)
    ]
    kinds_by_text = detect_credential_kinds(
        spark, list(enumerate(make_text(*case) for case in cases)), reach=10
    )
    assert all(
        ("opaque" in kinds_by_text[make_text(*case)]) == (case[1] <= 10)
        for case in cases
    )
