"""Binary outcome probabilities from categorical features of any cardinality.

The model stores a table of log-odds effects per feature group and scores rows by joining to those tables. Null is
treated as its own category, and unseen values have no effect.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    zeroifnull,
)

from ledgerloom.operators.joins import join_null_safe
from ledgerloom.sources.scratch import materialize

# Effects are fitted only if the group's chi-square statistic exceeds its expected value by this many standard errors.
_SIGNIFICANCE = 1.0

_MAX_LOG_ODDS = 25.0


@dataclass(frozen=True)
class OddsModel:
    """Additive log-odds model: the `intercept` plus the row's matching `effect` from each table in `effects`."""

    intercept: float
    effects: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_groups: Sequence[Sequence[str]],
        label_col: str,
    ) -> "OddsModel":
        """Fit the `feature_groups` stagewise, each on the residuals of the previous groups.

        The training data is scanned once and aggregated to counts. Each value's rate is shrunk towards the expected
        rate, more strongly when it has few examples or the group's rates vary little beyond sampling noise.
        """
        features = list(
            dict.fromkeys(feature for group in feature_groups for feature in group)
        )
        counts = train_df.groupBy(*features).agg(
            count("*").alias("examples"), count_if(label_col).alias("positives")
        )
        counts = materialize(counts, "outcome-counts")
        total_examples, positives = counts.select(
            zeroifnull(F.sum("examples")), zeroifnull(F.sum("positives"))
        ).first()
        # Laplace smoothing keeps the log-odds finite when either class is missing from the training data.
        model = cls(math.log((positives + 1) / (total_examples - positives + 1)))
        for group in feature_groups:
            effects = _fit_effects(model.with_probability(counts), group)
            if effects is not None:
                model = replace(model, effects=(*model.effects, effects))
        return model

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the predicted `probability` of the outcome, which is never null."""
        scored = df.withColumn("log_odds", lit(self.intercept))
        for effects in self.effects:
            joined = join_null_safe(scored, effects, effects.columns[:-1], "left")
            scored = joined.withColumn(
                "log_odds", col("log_odds") + zeroifnull("effect")
            ).drop("effect")
        log_odds = greatest(least("log_odds", lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
        return scored.withColumn("probability", 1 / (1 + exp(-log_odds))).drop(
            "log_odds"
        )


def _fit_effects(counts: DataFrame, feature_cols: Sequence[str]) -> DataFrame | None:
    examples = col("examples")
    positives = col("positives")
    expected = col("expected")
    rates = counts.groupBy(*feature_cols).agg(
        F.sum(examples).alias("examples"),
        F.sum(positives).alias("positives"),
        (F.sum(examples * col("probability")) / F.sum(examples)).alias("expected"),
    )
    rates = materialize(rates, "outcome-rates")
    chi_square_term = F.pow(positives - examples * expected, 2) / (
        examples * expected * (1 - expected)
    )
    cardinality, chi_square, total_examples, sum_of_squares = rates.select(
        count("*"), F.sum(chi_square_term), F.sum(examples), F.sum(F.pow(examples, 2))
    ).first()
    dof = cardinality - 1
    if dof < 1 or chi_square <= dof + _SIGNIFICANCE * math.sqrt(2 * dof):
        return None
    # Method-of-moments estimate of the beta prior's weight, as a pseudo-count.
    prior_weight = max(
        (total_examples - sum_of_squares / total_examples - dof) / (chi_square - dof)
        - 1,
        1.0,
    )
    smoothed = (positives + prior_weight * expected) / (examples + prior_weight)
    return rates.select(
        *feature_cols, (_logit(smoothed) - _logit(expected)).alias("effect")
    )


def _logit(rate: Column) -> Column:
    return log(rate) - log1p(-least(rate, lit(1 - 1e-15)))
