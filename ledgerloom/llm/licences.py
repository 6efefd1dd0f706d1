"""Licence notice detection using a positional inverted index of each template's rarest words.

Only the words with the highest inverse document frequency across templates are indexed, along with their offsets.
Each occurrence in a text votes for the template start position it implies. When two votes agree, allowing for
insertions and deletions, the template is aligned with the text and its key phrases are verified. The scan runs in
a single pass with no shuffle.
"""

import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate
from math import inf, log

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.llm.documents import map_texts
from ledgerloom.llm.licence_templates import TEMPLATES, LicenceTemplate

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_SEPARATORS) + string.ascii_lowercase.encode(),
)

_MIN_AGREEING_VOTES = 2

_SCAN_RESULT_SCHEMA = """struct<
    n_words: bigint, licences: array<struct<word: bigint, template: int, label: string, score: double>>
>"""


def with_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    tolerance: float = 0.2,
) -> DataFrame:
    """Add `n_words` and `licences`, an array of all template matches in the full text, ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word substitutions,
    insertions and deletions are allowed outside key phrases, up to a fraction `tolerance` of the template length.
    Each match has a start position `word` (inferred from its first key phrase), a `template` index, a `label` and
    a `score` of (template words - edits) / (template words + 1). Scores are below 1, and a full notice scores
    higher than a licence name.

    Null and empty texts have no words and no licences. Rows are scanned independently, so duplicates get the same
    result. If several templates match at the same position, all are returned.
    """
    index = _TemplateIndex(templates, tolerance)
    scan_result = map_texts(
        col("text"),
        lambda texts: [index.scan(text) for text in texts],
        _SCAN_RESULT_SCHEMA,
    )
    return docs.withColumns(
        {"n_words": scan_result.n_words, "licences": scan_result.licences}
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _NoticeMatcher:
    def __init__(self, template: LicenceTemplate, tolerance: float):
        self.label = template.label
        self.words = _tokenize(template.notice.encode())
        phrases = [
            self._offsets(phrase)
            for phrase in template.key_phrases or [template.notice]
        ]
        self.anchor = min(phrases, key=lambda phrase: phrase.start)
        self.mandatory = {offset for phrase in phrases for offset in phrase}
        self.continues_phrase = {offset for phrase in phrases for offset in phrase[1:]}
        self.spare = min(
            int(tolerance * len(self.words)), len(self.words) - len(self.mandatory)
        )
        self.votes_needed = min(_MIN_AGREEING_VOTES, len(self.words) - self.spare)

    def _offsets(self, phrase: str) -> range:
        phrase_words = _tokenize(phrase.encode())
        for start in range(len(self.words)):
            if (
                phrase_words
                and self.words[start : start + len(phrase_words)] == phrase_words
            ):
                return range(start, start + len(phrase_words))
        raise ValueError(f"The notice for {self.label} lacks its key phrase {phrase!r}")

    def score(self, words: list[bytes], start: int) -> float:
        """Score this notice at `start`, anchored on its first key phrase. Return 0 if it does not match."""
        anchor_start = self.anchor.start
        anchor_stop = self.anchor.stop
        if (
            start + anchor_start < 0
            or words[start + anchor_start : start + anchor_stop]
            != self.words[anchor_start:anchor_stop]
        ):
            return 0.0
        before = words[max(start - self.spare, 0) : start + anchor_start]
        after = words[start + anchor_stop : start + len(self.words) + self.spare]
        edits = self._edits(range(anchor_start)[::-1], before[::-1]) + self._edits(
            range(anchor_stop, len(self.words)), after
        )
        return (
            (len(self.words) - edits) / (len(self.words) + 1)
            if edits <= self.spare
            else 0.0
        )

    def _edits(self, offsets: range, words: list[bytes]) -> float:
        """Return the minimum edit distance between the notice's words at `offsets` and any prefix of `words`."""
        costs = [0, *[inf] * len(words)]
        for offset in offsets:
            if offset not in self.continues_phrase:
                costs = list(
                    accumulate(costs, lambda prev_cost, cost: min(prev_cost + 1, cost))
                )
            penalty = inf if offset in self.mandatory else 1
            diagonal_costs = [
                cost if word == self.words[offset] else cost + penalty
                for cost, word in zip(costs, words)
            ]
            costs = [
                min(cost + penalty, diagonal_cost)
                for cost, diagonal_cost in zip(costs, [inf, *diagonal_costs])
            ]
        return min(costs)


class _TemplateIndex:
    def __init__(self, templates: Sequence[LicenceTemplate], tolerance: float):
        self.notices = [_NoticeMatcher(template, tolerance) for template in templates]
        doc_frequency = Counter(
            word for notice in self.notices for word in set(notice.words)
        )
        idf = {
            word: log(len(self.notices) / count)
            for word, count in doc_frequency.items()
        }
        self.postings = defaultdict(list)
        for template_id, notice in enumerate(self.notices):
            rarest_first = sorted(
                enumerate(notice.words),
                key=lambda posting: (-idf[posting[1]], -len(posting[1])),
            )
            # Index enough words to reach the vote threshold after any allowed edits, so there are no false negatives.
            for offset, word in rarest_first[: notice.spare + notice.votes_needed]:
                self.postings[word].append((template_id, offset))

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words, postings = _tokenize(text), self.postings
        votes = Counter(
            (position - offset, template_id)
            for position, word in enumerate(words)
            if word in postings
            for template_id, offset in postings[word]
        )
        matches = []
        for start, template_id in self._candidates(votes):
            notice = self.notices[template_id]
            if score := notice.score(words, start):
                matches.append((max(start, 0), template_id, notice.label, score))
        return len(words), sorted(matches)

    def _candidates(self, votes: Counter) -> set[tuple[int, int]]:
        """Return candidate (start, template_id) pairs near positions with enough agreeing votes.

        Each inserted or deleted word shifts subsequent votes by one position.
        """
        candidates = set()
        for start, template_id in votes:
            max_edits, min_votes = (
                self.notices[template_id].spare,
                self.notices[template_id].votes_needed,
            )
            if (
                sum(votes[start + shift, template_id] for shift in range(max_edits + 1))
                >= min_votes
            ):
                candidates.update(
                    (start + shift, template_id)
                    for shift in range(-max_edits, max_edits + 1)
                )
        return candidates
