import random
import re

import pytest

from ledgerloom.llm.licence_templates import TEMPLATES, LicenceTemplate
from ledgerloom.llm.licences import with_licences
from tests.llm.corpus import (
    assert_keeps_rows_and_columns,
    documents,
    edge_case_rows,
    generate_text,
)

MIT_NOTICE = next(
    template.notice
    for template in TEMPLATES
    if template.notice.startswith("Permission is hereby")
)


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def matches_by_brute_force(text: str | None) -> list[tuple[int, int]]:
    words = split_words(text)
    matches = (
        (start, index)
        for index, template in enumerate(TEMPLATES)
        for start in find_match_starts(template, words)
    )
    return sorted((max(start, 0), index) for start, index in matches)


def find_match_starts(template: LicenceTemplate, words: list[str]) -> set[int]:
    """Try every edit sequence at every word, deriving each match start from the first key phrase's position."""
    notice_words = split_words(template.notice)
    phrases = [split_words(phrase) for phrase in template.key_phrases] or [notice_words]
    phrase_starts = [
        next(
            i
            for i in range(len(notice_words))
            if notice_words[i:][: len(phrase)] == phrase
        )
        for phrase in phrases
    ]
    inner_offsets = {
        start + i
        for start, phrase in zip(phrase_starts, phrases)
        for i in range(1, len(phrase))
    }

    def align(offset: int, pos: int, edits_left: int, start: int | None) -> set[int]:
        if edits_left < 0 or pos > len(words):
            return set()
        if offset == len(notice_words):
            return {start}
        starts = (
            set()
            if offset in inner_offsets
            else align(offset, pos + 1, edits_left - 1, start)
        )
        if words[pos : pos + 1] == [notice_words[offset]]:
            starts |= align(
                offset + 1,
                pos + 1,
                edits_left,
                pos - offset if offset == min(phrase_starts) else start,
            )
        if offset not in inner_offsets and offset not in phrase_starts:
            starts |= align(offset + 1, pos + 1, edits_left - 1, start) | align(
                offset + 1, pos, edits_left - 1, start
            )
        return starts

    if not all(" ".join(phrase) in " ".join(words) for phrase in phrases):
        return set()
    return set().union(
        *[
            align(0, pos, int(0.2 * len(notice_words)), None)
            for pos in range(len(words))
        ]
    )


def labels(spark, *texts: str) -> list[set[str]]:
    result_rows = (
        with_licences(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [{match.label for match in row.licences} for row in result_rows]


def test_tolerates_substitutions_only_outside_key_phrases(spark):
    reworded = MIT_NOTICE.replace("person", "company").replace("software", "library")
    assert labels(
        spark, MIT_NOTICE.upper(), reworded, MIT_NOTICE.replace("free of", "for a")
    ) == [{"mit"}, {"mit"}, set()]


def test_tolerates_insertions_and_deletions_only_outside_key_phrases(spark):
    longer = MIT_NOTICE.replace("granted,", "granted by us,").replace(
        "person", "person or company"
    )
    shorter = MIT_NOTICE.replace("a copy of ", "")
    edited_phrase = MIT_NOTICE.replace("hereby", "hereby not")
    too_many_edits = longer.replace("a copy of ", "")
    assert labels(spark, longer, shorter, edited_phrase, too_many_edits) == [
        {"mit"},
        {"mit"},
        set(),
        set(),
    ]


def test_licence_variants_get_both_base_and_variant_labels(spark):
    texts = (
        "CC\nBY-NC 4.0",
        "GNU General Public License, version 3",
        "cc é by",
        "ÀLL rights reserved",
    )
    assert labels(spark, *texts) == [
        {"cc-by", "cc-by-nc"},
        {"gpl", "gpl-3.0"},
        set(),
        set(),
    ]


@pytest.mark.parametrize(
    "edit", ["other", "{} other", ""], ids=["replaced", "added", "missing"]
)
def test_indexed_search_matches_brute_force(spark, edit):
    rng = random.Random(1)

    def corrupt(notice: str) -> str:
        # Deliberately corrupt the notice to produce synthetic test data.
        return " ".join(
            edit.format(word) if rng.random() < 0.07 else word
            for word in notice.split()
        )

    texts = [
        " ".join(corrupt(template.notice) for template in rng.sample(TEMPLATES, 3))[4:]
        for _ in range(150)
    ]
    result_rows = with_licences(documents(spark, enumerate(texts))).collect()
    assert sum(len(row.licences) for row in result_rows) > 300
    for row in result_rows:
        assert [
            (match.word, match.template) for match in row.licences
        ] == matches_by_brute_force(row.text)
        assert all(0 < match.score < 1 for match in row.licences)


def test_scans_full_text_of_edge_case_rows(spark):
    rows = [*edge_case_rows(), (1, generate_text(1, 50_000) + " all rights reserved")]
    result_df = with_licences(documents(spark, rows))
    result_rows = result_df.collect()
    assert_keeps_rows_and_columns(result_df, result_rows, rows)
    assert all(row.n_words == len(split_words(row.text)) for row in result_rows)
    assert [
        (row.doc_id, match.word) for row in result_rows for match in row.licences
    ] == [(1, 50_000)]


def test_rejects_key_phrase_missing_from_notice(spark):
    with pytest.raises(ValueError, match="lacks its key phrase"):
        with_licences(
            documents(spark, []),
            [LicenceTemplate("own", "do as you please", ("pay first",))],
        )
