"""Fingerprints that add up: the fingerprint of a text is the sum of one wide vector per paragraph.

Addition does not care for order, so texts with the same paragraphs in any order agree. A paragraph can be put in
or taken out without reading the rest, and the fingerprints of documents add up to that of a corpus. Everything
runs in built-in functions within the row. The hash detects accidents; it is not meant to resist an adversary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgerloom.llm.spans import let

LANES = 64

# Lanes are summed modulo 2^32, and a paragraph adds a signed 16-bit number to each. The room in between keeps a
# document's sums from wrapping, so that shared paragraphs still show in the product of two fingerprints.
_LANE_BITS = 32
_TERM_BITS = 16


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add each whole text's `fingerprint`. Rows are hashed alone, so equal texts and repeated rows agree."""
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def fingerprint(text: Column) -> Column:
    """`LANES` integers that depend on which paragraphs a text has, and how often.

    A paragraph is a non-empty line. Null, empty and all-blank-line texts have none, and their lanes are 0.
    """
    return fingerprint_paragraphs(split(text, r"[\r\n]+"))


def fingerprint_paragraphs(paragraphs: Column) -> Column:
    """The fingerprint of an array of paragraphs. A null array, and null or empty paragraphs, add nothing."""
    present = F.filter(
        coalesce(paragraphs, array(lit(""))), lambda paragraph: paragraph != ""
    )

    def lane_sum(digests: Column, lane: Column) -> Column:
        def add_term(total: Column, digest: Column) -> Column:
            return total + shiftright(xxhash64(lane, digest), 64 - _TERM_BITS)

        return _wrap_to_int32(aggregate(digests, lit(0).cast("bigint"), add_term))

    return let(
        transform(present, lambda paragraph: unhex(sha2(paragraph, 256))),
        lambda digests: transform(
            sequence(lit(0), lit(LANES - 1)), lambda lane: lane_sum(digests, lane)
        ),
    )


def add_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """The fingerprint after `paragraphs` were put in."""
    return zip_with(
        lanes,
        fingerprint_paragraphs(paragraphs),
        lambda lane, term: _wrap_to_int32(lane.cast("bigint") + term),
    )


def delete(lanes: Column, paragraphs: Column) -> Column:
    """The fingerprint after `paragraphs` were taken out. Insertions and deletions may be applied in any order."""
    return zip_with(
        lanes,
        fingerprint_paragraphs(paragraphs),
        lambda lane, term: _wrap_to_int32(lane.cast("bigint") - term),
    )


def total(lanes: Column) -> Column:
    """An aggregate: the fingerprint of all paragraphs in a group of rows. Each task sums its own rows first."""
    sums = [zeroifnull(F.sum(lanes[lane].cast("decimal(28)"))) for lane in range(LANES)]
    return array(
        *[
            _wrap_to_int32((lane_sum % 2**_LANE_BITS).cast("bigint"))
            for lane_sum in sums
        ]
    )


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """The Tanimoto coefficient of two fingerprints, from 0 to 1. It is 1 exactly if they are equal.

    It estimates the share of paragraphs that two texts have in common, with a standard error of up to about 0.07.
    """

    def summed(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda so_far, term: so_far + term)

    product = greatest(
        summed(zip_with(left, right, lambda a, b: a.cast("double") * b)), lit(0.0)
    )
    distance = summed(
        zip_with(left, right, lambda a, b: F.pow(a.cast("double") - b, 2))
    )
    return when(left == right, 1.0).otherwise(
        let(product, lambda shared: shared / (shared + distance))
    )


def as_hex(lanes: Column) -> Column:
    """A fingerprint as lower-case text, eight digits to a lane."""
    digits = transform(
        lanes,
        lambda lane: lpad(F.hex(pmod(lane, lit(2**_LANE_BITS))), _LANE_BITS // 4, "0"),
    )
    return lower(array_join(digits, ""))


def _wrap_to_int32(value: Column) -> Column:
    return shiftright(shiftleft(value, 64 - _LANE_BITS), 64 - _LANE_BITS).cast("int")
