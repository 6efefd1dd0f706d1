"""Detect secrets, including values that are only recognizable next to other parts of a credential.

A username, a host or forty random characters are weak evidence alone, but together in one block of a config file
they form a credential. Strong rule matches are therefore always reported, while weak candidates are reported only
if an interval join finds a complementary span nearby in the same scope.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    sequence,
    split,
    transform,
    when,
)

from ledgerloom.llm.documents import DOCUMENT_KEY, key_columns, with_findings
from ledgerloom.llm.spans import SpanRule, let, make_struct, running
from ledgerloom.sources.scratch import materialize

_ASSIGNMENT_PATTERN = r"""["']? *+[:=] *+["']?"""
_SECRET_NAME_PATTERN = (
    rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}"
)
_OPAQUE_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"


def _build_setting_pattern(names: str, min_length: int) -> str:
    return rf"""(?<![A-Za-z])(?i:{names}){_ASSIGNMENT_PATTERN}[^\s"',;<>{{}}$]{{{min_length},}}+"""


def _looks_random(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


STRONG_RULES = (
    SpanRule(
        "assign",
        rf"{_SECRET_NAME_PATTERN}[A-Za-z0-9+/_.=-]++",
        lambda value: value.rlike(rf"\A(?>{_SECRET_NAME_PATTERN}).{{6}}"),
    ),
    SpanRule("access", r"AKIA[A-Z0-9]{16,}+"),
    SpanRule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
)

# In the first two rules, the second alternative matches the user or password in URLs like scheme://user:password@host.
WEAK_RULES = (
    SpanRule(
        "account",
        _build_setting_pattern(
            "user(?:_?name| ?id)?|uid|login|(?:client|app|account|key)_?s?id|account_?name",
            2,
        )
        + r"|(?<=://)[^\s:/@]{1,64}+(?=:[^\s/@]{1,128}+@)",
    ),
    SpanRule(
        "passphrase",
        _build_setting_pattern(
            "pwd|pass(?:word|wd|phrase)?|(?:account|access|secret)?key|auth|credentials?",
            4,
        )
        + r"|(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{1,128}+(?=@)",
        lambda value: ~STRONG_RULES[0].describes(value),
    ),
    SpanRule("opaque", _OPAQUE_TOKEN_PATTERN, _looks_random),
    SpanRule(
        "endpoint",
        _build_setting_pattern("host(?:name)?|server|endpoint", 4)
        + r"""|(?<![A-Za-z])[A-Za-z][A-Za-z0-9+]{1,15}+://[^\s"'<>]++""",
    ),
)

STRONG_KINDS = tuple(rule.kind for rule in STRONG_RULES)
WEAK_KINDS = tuple(rule.kind for rule in WEAK_RULES)

# Maps each weak span kind to the kinds that can corroborate it.
COMPLEMENTARY_KINDS = {
    "account": ["assign", "hex", "passphrase", "opaque"],
    "passphrase": ["access", "account", "endpoint"],
    "opaque": ["access", "account"],
    "endpoint": ["assign", "access", "passphrase"],
}

# A scope ends before a blank line or a [section] header. No rule matches across a line break.
_SCOPE_BOUNDARY_PATTERN = r"(?<=\n)(?=[ \t\r]*+\n|\[)"

# Every rule requires a match for this pattern, so most prose is skipped after a single regex scan.
_PREFILTER_PATTERN = rf"[:=]|{_OPAQUE_TOKEN_PATTERN}"


def with_credentials(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Add a `credentials` column with the spans (`start`, `end`, `kind`, `scope`) in each full text, sorted by start.

    Spans of `STRONG_KINDS` are always included. A span of `WEAK_KINDS` requires a span of one of its
    `COMPLEMENTARY_KINDS` in the same scope, at most `reach` characters away. A setting's span covers its name and
    value, and spans of different kinds may overlap. Null and empty texts have no spans. Spans from different texts
    never corroborate each other, even if they share a `doc_id`, and duplicate rows get the same spans.
    """
    candidates = materialize(_find_candidate_spans(docs), "credential-parts")
    strong_spans = candidates.filter(col("kind").isin(*STRONG_KINDS))
    return with_findings(
        docs,
        strong_spans.unionByName(_find_corroborated_spans(candidates, reach)),
        "credentials",
    )


def _find_candidate_spans(docs: DataFrame) -> DataFrame:
    def add_scope_offsets(scope_texts: Column) -> Column:
        end_offsets = running(transform(scope_texts, lambda text: length(text)))
        return transform(
            end_offsets,
            lambda end, i: make_struct(
                scope=i, origin=end - length(scope_texts[i]), body=scope_texts[i]
            ),
        )

    scopes = docs.filter(col("text").rlike(_PREFILTER_PATTERN)).select(
        *key_columns(), "text"
    )
    scopes = scopes.select(
        *DOCUMENT_KEY,
        inline(let(split("text", _SCOPE_BOUNDARY_PATTERN), add_scope_offsets)),
    )
    spans = concat(*[rule.spans(col("body")) for rule in STRONG_RULES + WEAK_RULES])
    candidates = scopes.filter(col("body").rlike(_PREFILTER_PATTERN)).select(
        *DOCUMENT_KEY, inline(spans), "scope", "origin"
    )
    return candidates.withColumns(
        {offset_col: col(offset_col) + col("origin") for offset_col in ("start", "end")}
    ).drop("origin")


def _find_corroborated_spans(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak spans that have a complementary span within `reach` characters.

    The interval join is keyed on bins of `reach + 1` characters, so each bin contains only a few spans.
    """

    def explode_bins(margin: int) -> Column:
        start = col("start") - margin
        end = col("end") + margin
        return explode(sequence(floor(start / (reach + 1)), floor(end / (reach + 1))))

    complementary_kinds = coalesce(
        *[
            when(col("kind") == kind, lit(kinds))
            for kind, kinds in COMPLEMENTARY_KINDS.items()
        ]
    )
    weak_spans = candidates.withColumn(
        "wanted", explode(complementary_kinds)
    ).withColumn("cell", explode_bins(0))
    supporting_spans = candidates.withColumn("cell", explode_bins(reach))
    join_condition = expr(
        f"""weak.text_hash = partner.text_hash AND weak.doc_id <=> partner.doc_id AND weak.scope = partner.scope
        AND weak.cell = partner.cell AND weak.wanted = partner.kind
        AND weak.start <= partner.end + {reach} AND partner.start <= weak.end + {reach}"""
    )
    return (
        weak_spans.alias("weak")
        .join(supporting_spans.alias("partner"), join_condition, "left_semi")
        .select(candidates.columns)
    )
