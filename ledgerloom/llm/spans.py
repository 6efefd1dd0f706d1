"""Finding and replacing stretches of text with built-in functions only.

A span is a struct with `start`, `end` and `kind`. Positions count code points from 0 and the end is exclusive.
The work grows with the length of a text plus its number of spans, never with their product.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

# The characters on either side of a match that come with it.
CONTEXT_CHARS = 48

_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class SpanRule:
    """A kind of span: the leftmost non-overlapping matches of a Java `pattern`, less those that fail `check`."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] = isnotnull

    def spans(self, text: Column) -> Column:
        passed = F.filter(
            matches(text, self.pattern), lambda match: self.check(match.value)
        )
        return transform(
            passed,
            lambda match: make_struct(
                start=match.start, end=match.end, kind=lit(self.kind)
            ),
        )

    def describes(self, value: Column) -> Column:
        """Whether the whole of `value` is a span of this kind."""
        return when(
            value.rlike(rf"\A(?:{self.pattern})\z"), self.check(value)
        ).otherwise(False)


def make_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once however often array functions inside `body` refer to it."""
    return transform(array(value), body)[0]


def running(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Each number combined with all before it. Every pass doubles the reach, so n numbers take log n passes."""

    def widen(totals: Column, step: Column) -> Column:
        reach = F.pow(lit(2), step).cast("int")
        return transform(
            totals,
            lambda total, at: coalesce(combine(total, get(totals, at - reach)), total),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, widen
        )

    return let(numbers.cast("array<int>"), scan)


def matches(text: Column, pattern: str) -> Column:
    """Every match of a pattern that cannot be empty: `start`, `end`, `value`, and the text `before` and `after`.

    The text on either side stops after `CONTEXT` characters or at the neighbouring match.
    """

    def locate(values: Column, gaps: Column) -> Column:
        ends = running(
            transform(values, lambda value, at: length(gaps[at]) + length(value))
        )
        return transform(
            ends,
            lambda end, at: make_struct(
                start=end - length(values[at]),
                end=end,
                value=values[at],
                before=right(gaps[at], lit(CONTEXT_CHARS)),
                after=left(gaps[at + 1], lit(CONTEXT_CHARS)),
            ),
        )

    def unless_none(values: Column) -> Column:
        located = let(split(text, pattern), lambda gaps: locate(values, gaps))
        return when(size(values) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), unless_none)


def redact(text: Column, spans: Column) -> Column:
    """The text with `<KIND>` in place of each span. Spans come sorted by start; those that overlap become one."""

    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = (start / _BLOCK_SIZE).cast("int")
        last = (end / _BLOCK_SIZE).cast("int")
        return substr(
            array_join(F.slice(blocks, first + 1, last - first + 1), ""),
            start % _BLOCK_SIZE + 1,
            end - start,
        )

    def rebuild(state: Column) -> Column:
        def through(span: Column, at: Column) -> Column:
            done = coalesce(get(state.covered, at - 1), lit(0))
            marker = concat(lit("<"), upper(span.kind), lit(">"))
            return when(
                span.start >= done,
                concat(between(state.blocks, done, span.start), marker),
            )

        rest = between(state.blocks, element_at(state.covered, -1), length(text))
        return concat(array_join(transform(spans, through), ""), rest)

    # Cutting from a block, not from the text, saves counting code points from the start for every span.
    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}+"), 0)
    covered = running(spans.getField("end"), greatest)
    return when(
        size(spans) > 0, let(make_struct(blocks=blocks, covered=covered), rebuild)
    ).otherwise(text)


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans of the given kinds as comma-joined `kind:start:end`, by start and then in the order of `kinds`."""

    def ranked(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span.kind)
        return make_struct(
            start=span.start,
            rank=rank,
            label=concat_ws(":", span.kind, span.start, span.end),
        )

    chosen = F.filter(transform(spans, ranked), lambda span: span.rank > 0)
    return array_join(sort_array(chosen).getField("label"), ",")
