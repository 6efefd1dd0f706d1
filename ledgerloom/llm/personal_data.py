"""Personal data, found by fixed rules and by the contexts that the corpus itself puts it in.

What the rules find are the seeds. The words around a seed, such as `call me on _`, are patterns. Patterns and
identifiers form a graph, and confidence flows back and forth over it: a pattern is trusted if its identifiers are
mostly of one known kind, and an identifier is learnt if a trusted pattern holds it. That finds local phone numbers
or mistyped cards, which no rule describes. Everything runs in built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    forall,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    reverse,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    temp_column_name,
    with_findings,
)
from ledgerloom.llm.spans import SpanRule, matches, make_struct, redact
from ledgerloom.operators.joins import join_skewed
from ledgerloom.sources.scratch import materialize


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (place % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(
        length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


# The look-behinds and possessive repeats change no match. They keep long runs from taking quadratic time or stack.
EMAIL = SpanRule(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
)
IP = SpanRule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets)
CARD = SpanRule("card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number)
PHONE = SpanRule(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    lambda value: length(_extract_digits(value)).between(10, 15),
)
RULES = (EMAIL, IP, CARD, PHONE)

RULE_KINDS = tuple(rule.kind for rule in RULES)
_LEARNT_PREFIX = "likely_"
LEARNT_KINDS = tuple(_LEARNT_PREFIX + kind for kind in RULE_KINDS)

# What may be an identifier: an address, digits in groups, or a code of letters and digits.
_GROUPED_DIGITS_PATTERN = r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){5,}+(?!\p{L})"
_ALPHANUMERIC_CODE_PATTERN = (
    r"(?=[A-Za-z._/-]{0,24}[0-9])[A-Za-z0-9]++(?:[._/-][A-Za-z0-9]++)*+"
)
_IDENTIFIER_PATTERN = rf"{EMAIL.pattern}|(?<![\p{{L}}\p{{N}}])(?:(?<![0-9][ ()./-]{{1,2}}){_GROUPED_DIGITS_PATTERN}|{_ALPHANUMERIC_CODE_PATTERN})"
_MIN_IDENTIFIER_LENGTH = 6


@dataclass(frozen=True)
class BootstrapConfig:
    """When a pattern is trusted.

    Its confidence is the summed confidence of its identifiers of the leading kind, divided by that of all its
    known identifiers, plus `unknown_weight` for each unknown one, plus one. It needs `min_confidence`, and
    `min_support` different identifiers of that kind. Learning ends after `iterations`, or when nothing is new.
    """

    min_confidence: float = 0.8
    min_support: int = 5
    unknown_weight: float = 0.2
    iterations: int = 3


def with_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add `personal_data`: the spans (`start`, `end`, `kind`, `confidence`) of each whole text, by start.

    The kinds are `RULE_KINDS`, with confidence 1, and `LEARNT_KINDS`. A learnt identifier is marked wherever it
    stands. Spans of different kinds may overlap. Null and empty texts have no spans. Copies and repeated rows get
    the same spans and are no further evidence for a pattern, as only different identifiers count. Where two kinds
    tie, the later in the alphabet wins.
    """
    return with_findings(docs, _find_pii_spans(docs, bootstrap), "personal_data")


def redact_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """The same rows and columns, with a marker such as `<EMAIL>` for each span of `with_personal_data`."""
    spans = temp_column_name("spans")
    found = with_findings(docs, _find_pii_spans(docs, bootstrap), spans)
    return found.withColumn("text", redact(col("text"), col(spans))).drop(spans)


def _find_pii_spans(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    text = col("text")
    found = docs.filter(text.rlike("[0-9@]")).select(
        *key_columns(),
        concat(*[rule.spans(text) for rule in RULES]).alias("ruled"),
        _extract_mentions(text).alias("mentions"),
    )
    found = materialize(found, "mentions")
    mentions = found.select(*DOCUMENT_KEY, inline("mentions"))
    ruled = found.select(*DOCUMENT_KEY, inline("ruled"), lit(1.0).alias("confidence"))
    learnt = mentions.join(
        _learn_identifiers(mentions, bootstrap), "identifier"
    ).select(
        *DOCUMENT_KEY,
        "start",
        "end",
        concat(lit(_LEARNT_PREFIX), "kind").alias("kind"),
        "confidence",
    )
    return ruled.unionByName(learnt)


def _learn_identifiers(mentions: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Each `identifier` that is no seed and stands in a trusted pattern, with its `kind` and `confidence`."""
    edges = mentions.select(
        explode("patterns").alias("pattern"), "identifier", "seed_kind"
    ).distinct()
    edges = materialize(edges, "pattern-edges")
    unseen = edges.filter(col("seed_kind").isNull())
    learnt = edges.select(
        "identifier", lit("").alias("kind"), lit(0.0).alias("confidence")
    ).limit(0)
    count = 0
    for _ in range(bootstrap.iterations):
        votes = join_skewed(
            unseen, _select_trusted_patterns(edges, learnt, bootstrap), ["pattern"]
        )
        best = votes.groupBy("identifier").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        learnt = materialize(best.select("identifier", "best.*"), "learnt-identifiers")
        count, before = learnt.count(), count
        if count == before:
            break
    return learnt


def _select_trusted_patterns(
    edges: DataFrame, learnt: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    weight = when(isnotnull("seed_kind"), 1.0).otherwise(
        coalesce("confidence", lit(bootstrap.unknown_weight))
    )
    # Decimals add up alike in any order, so a pattern right on the threshold falls the same way in every run.
    per_kind = (
        edges.join(learnt, "identifier", "left")
        .groupBy("pattern", coalesce("seed_kind", "kind").alias("kind"))
        .agg(
            F.sum(weight.cast("decimal(7, 6)")).alias("weight"),
            F.count("*").alias("support"),
        )
    )
    leading = F.max(when(isnotnull("kind"), struct("weight", "kind", "support")))
    scored = per_kind.groupBy("pattern").agg(
        leading.alias("leading"),
        (leading.weight / (F.sum("weight") + 1)).cast("double").alias("confidence"),
    )
    trusted = (col("leading.support") >= bootstrap.min_support) & (
        col("confidence") >= bootstrap.min_confidence
    )
    return scored.filter(trusted).select("pattern", "leading.kind", "confidence")


def _extract_mentions(text: Column) -> Column:
    def describe(match: Column) -> Column:
        return make_struct(
            start=match.start,
            end=match.end,
            identifier=xxhash64(match.value),
            seed_kind=coalesce(
                *[when(rule.describes(match.value), rule.kind) for rule in RULES]
            ),
            patterns=_hash_context_patterns(match.before, match.after),
        )

    found = F.filter(
        matches(text, _IDENTIFIER_PATTERN),
        lambda match: length(match.value) >= _MIN_IDENTIFIER_LENGTH,
    )
    return transform(found, describe)


def _hash_context_patterns(before: Column, after: Column) -> Column:
    """Hashes of the last word, the last two words, and the words on both sides, each with its punctuation."""

    def part(context: Column, pattern: str) -> Column:
        return regexp_substr(regexp_replace(lower(context), r"\s+", " "), lit(pattern))

    word, gap = r"\p{L}++", r"[^\p{L}\p{N}]{1,4}+"
    one = part(before, rf"{word}{gap}\z")
    two = part(before, rf"{word}{gap}{word}{gap}\z")
    around = concat(one, lit("_"), part(after, rf"\A{gap}{word}"))
    return transform(
        array_compact(array(one, two, around)), lambda pattern: xxhash64(pattern)
    )
