"""Expense classification by provider, falling back to size band and country for unseen providers.

Counts are kept in DataFrames and joined to the expenses, so the model scales to any number of providers and categories.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, struct

from ledgerloom.functions.money import size_band
from ledgerloom.functions.text import clean_label
from ledgerloom.operators.joins import join_null_safe, join_skewed
from ledgerloom.operators.ordered import prepare_ordered_scan
from ledgerloom.sources.scratch import materialize

# Size band and country are weak predictors that drift with prices, so they override the most frequent category for
# at most this share of the expenses or this count, whichever is larger, highest confidence first. This bounds the
# accuracy loss regardless of how the new expenses are distributed.
OVERRIDE_SHARE = 0.02
OVERRIDE_BASE_COUNT = 20

_CELL_COLUMNS = ["size_band", "country"]


def classify(train_df: DataFrame, expenses: DataFrame) -> DataFrame:
    """Add `predicted_category` to the expenses. `train_df` must be fully labelled; if it is empty, so is the result.

    Predicts the provider's most frequent category. A null or unseen provider gets the most frequent category overall,
    unless another has the majority for that size band and country. Ties go to the name that sorts first.
    """
    counts = materialize(
        _with_features(train_df)
        .groupBy("category", "provider_name", *_CELL_COLUMNS)
        .count(),
        "categories",
    )
    default_category = _most_frequent_category(counts, []).first().leader
    provider_categories = _most_frequent_category(counts, ["provider_name"]).select(
        "provider_name", "leader"
    )
    joined = materialize(
        join_skewed(
            _with_features(expenses), provider_categories, ["provider_name"], "left"
        ),
        "expenses",
    )
    overrides = _category_overrides(
        counts, joined.filter(isnull("leader")), default_category, joined.count()
    )
    predicted = coalesce("leader", "guess", lit(default_category)).alias(
        "predicted_category"
    )
    classified = join_null_safe(joined, overrides, _CELL_COLUMNS, "left").select(
        *expenses.columns, predicted
    )
    return classified.filter(lit(default_category is not None))


def classify_new_expenses(expenses: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on the categorised expenses dated before `cutoff_date`, if any, and classify the rest."""
    is_training = (
        (col("expense_date") < cutoff_date) & (col("category") != "")
    ).eqNullSafe(True)
    classified = classify(expenses.filter(is_training), expenses.filter(~is_training))
    return classified.select(
        "expense_id", "amount_usd", "category", "predicted_category"
    )


def _with_features(expenses: DataFrame) -> DataFrame:
    return expenses.withColumns(
        {"provider_name": clean_label("provider"), "size_band": size_band("amount_usd")}
    )


def _most_frequent_category(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's most frequent category (`leader`) and its `share`, smoothed by adding 1 to the total."""
    per_category = counts.groupBy(*group_cols, "category").agg(
        F.sum("count").alias("count")
    )
    top_category = F.min(struct(-col("count"), "category")).category
    return per_category.groupBy(*group_cols).agg(
        top_category.alias("leader"),
        (F.max("count") / (F.sum("count") + 1)).alias("share"),
    )


def _category_overrides(
    counts: DataFrame,
    unmatched: DataFrame,
    default_category: str | None,
    expense_count: int,
) -> DataFrame:
    """Return the size bands and countries where a `guess` overrides `default_category` for `unmatched` expenses."""

    def top_category_by(group_cols: list[str], alias: str) -> DataFrame:
        return _most_frequent_category(counts, group_cols).select(
            *group_cols, struct("share", "leader").alias(alias)
        )

    cells = join_null_safe(
        unmatched.groupBy(*_CELL_COLUMNS).count(),
        top_category_by(_CELL_COLUMNS, "by_both"),
        _CELL_COLUMNS,
        "left",
    )
    most_confident = greatest("by_both", "by_size")
    cells = cells.join(
        top_category_by(["size_band"], "by_size"), "size_band", "left"
    ).select(
        *_CELL_COLUMNS,
        "count",
        most_confident.leader.alias("guess"),
        (1 - most_confident.share).alias("doubt")
    )
    max_overrides = max(OVERRIDE_SHARE * expense_count, OVERRIDE_BASE_COUNT)
    candidates = cells.filter(
        (col("guess") != default_category)
        & (col("doubt") < 0.5)
        & (col("count") <= max_overrides)
    )
    ranked = (
        prepare_ordered_scan(candidates, ["doubt", *_CELL_COLUMNS])
        .with_running_totals(overruled=col("count"))
        .rows()
    )
    return ranked.filter(col("overruled") <= max_overrides).select(
        *_CELL_COLUMNS, "guess"
    )
