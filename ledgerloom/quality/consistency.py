"""Detection of inconsistent values that pass the declared checks but still distort the reports."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, struct, translate

from ledgerloom.functions.money import round_cents
from ledgerloom.functions.text import clean_label
from ledgerloom.operators.joins import union_all, with_group_totals
from ledgerloom.sources.feeds import Feed

# Rounding tolerance when comparing a total with quantity times unit price.
TOLERANCE_USD = 0.01

# Maps accented uppercase Latin letters to their unaccented base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.isupper() and not unicodedata.is_normalized("NFD", letter)
}


def find_mismatched_totals(
    sales_df: DataFrame, tolerance_usd: float = TOLERANCE_USD
) -> DataFrame:
    """Return sales whose total differs from quantity times unit price beyond the tolerance, with `difference_usd`."""
    difference = col("total_usd") - col("quantity") * col("unit_price_usd")
    return sales_df.filter(F.abs(round_cents(difference)) > tolerance_usd).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "quantity",
        "unit_price_usd",
        "total_usd",
        difference.alias("difference_usd"),
    )


def find_label_variants(raw_dfs: dict[Feed, DataFrame]) -> DataFrame:
    """Return cleaned labels that differ from a more frequent label only in accents or whitespace.

    Columns with the same name are combined across feeds, because reports compare them. Counts are of raw rows.
    """
    long_df = union_all(
        df.unpivot([], list(feed.labels), "column_name", "label")
        for feed, df in raw_dfs.items()
    )
    label_counts_df = (
        long_df.filter(col("label").isNotNull())
        .groupBy("column_name", clean_label("label").alias("label"))
        .agg(count("*").alias("row_count"))
        .withColumn("bare", _strip_accents_and_whitespace("label"))
    )
    most_frequent_label = F.min(struct(-col("row_count"), "label"))["label"]
    return (
        with_group_totals(
            label_counts_df,
            ["column_name", "bare"],
            most_frequent_label.alias("usual_label"),
        )
        .filter(col("label") != col("usual_label"))
        .drop("bare")
    )


def _strip_accents_and_whitespace(label_col: str) -> Column:
    unaccented = translate(
        label_col, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(unaccented, r"[\s\p{M}]", "")
