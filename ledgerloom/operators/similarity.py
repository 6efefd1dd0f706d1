"""Fuzzy matching of names within an edit distance of one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    inline,
    left,
    length,
    lit,
    posexplode,
    right,
    split,
    struct,
    xxhash64,
)

from ledgerloom.operators.joins import join_skewed


def one_edit_links(names_df: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) connecting all names that differ by one insertion, deletion or substitution.

    `names_df` must have a unique bigint `id` and a unique, non-empty `name`. Two names are one edit apart
    if and only if both match a pattern "prefix, at most one character, suffix". Names sharing a pattern
    all match each other, so an edge from each to the minimum id connects them without enumerating pairs.
    A pattern matches at most one name per Unicode character, which bounds the group size.
    """
    pattern_window = Window.partitionBy("head", "tail", "digest")
    candidates_df = (
        _wildcard_patterns(names_df)
        .select(
            F.min("id").over(pattern_window).alias("a"),
            col("id").alias("b"),
            "head",
            "tail",
        )
        .filter(col("a") != col("b"))
        .dropDuplicates(["a", "b"])
    )
    for side in ("a", "b"):
        lookup_df = names_df.select(
            col("id").alias(side), col("name").alias(f"name_{side}")
        )
        candidates_df = join_skewed(candidates_df, lookup_df, [side])
    # Patterns were matched by hash, so compare the text to rule out hash collisions.
    same_prefix = left("name_a", "head") == left("name_b", "head")
    same_suffix = right("name_a", "tail") == right("name_b", "tail")
    return candidates_df.filter(same_prefix & same_suffix).select("a", "b")


def _wildcard_patterns(names_df: DataFrame) -> DataFrame:
    """Generate each name's patterns as prefix length (`head`), suffix length (`tail`) and a `digest` of their text.

    The digest XORs the hashes of each character and its offset from the start (prefix) or end (suffix) of the name.
    Cumulative XORs compute all digests in time linear in the name's length, which keeps very long
    values, such as a pasted memo, manageable.
    """
    # The trailing empty string represents the insertion point after the last character.
    char_array = array_append(split("name", ""), "")
    chars_df = (
        names_df.repartition("id")
        .withColumn("length", length("name"))
        .select("id", "length", posexplode(char_array).alias("head", "character"))
        .withColumn("rest", col("length") - col("head"))
        .withColumn("in_head", xxhash64("head", "character"))
        .withColumn("in_tail", xxhash64(-col("rest") - 1, "character"))
    )
    name_window = Window.partitionBy("id").orderBy("head")
    prefix_window = name_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_delta = coalesce(
        bit_xor(col("in_head").bitwiseXOR(col("in_tail"))).over(prefix_window), lit(0)
    )
    splits_df = chars_df.withColumn(
        "digest", bit_xor("in_tail").over(full_window).bitwiseXOR(prefix_delta)
    )
    insertion = struct(col("rest").alias("tail"), "digest")
    substitution = struct(
        (col("rest") - 1).alias("tail"),
        col("digest").bitwiseXOR(col("in_tail")).alias("digest"),
    )
    return splits_df.select(
        "id", "head", inline(array(insertion, substitution))
    ).filter(col("tail") >= 0)
