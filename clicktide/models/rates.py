"""A logistic model of a binary outcome with one effect per level of each categorical factor, such as page and user.

Factors are fitted sequentially with one aggregation each, so the effects are tables that can scale with the user base.
Effects are shrunk towards zero according to the estimated noise in their factor (empirical Bayes), and unseen levels
have zero effect.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    least,
    lit,
    log,
    log1p,
    percentile,
    struct,
    try_divide,
)

from clicktide.functions.epoch import HOURS
from clicktide.operators.joins import lookup_join
from clicktide.session import materialize

DEFAULT_MAX_HOUR_WEIGHT = 8.0


@dataclass(frozen=True)
class RateModel:
    """An additive log-odds model: the ``intercept`` plus the ``effect`` of the row's ``level`` in each factor's table."""

    intercept: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        factors: Sequence[str],
        time: str,
        label: str = "label",
        max_hour_weight: float | None = DEFAULT_MAX_HOUR_WEIGHT,
    ) -> RateModel:
        """Fit the model on all rows. ``label`` must be 0 or 1, and the lowest-cardinality factor should come first.

        Traffic spikes are not representative of other hours, so each hour's total sample weight is capped at
        ``max_hour_weight`` times that of a low-traffic hour. Pass ``None`` to weight all examples equally.
        """
        counts = materialize(
            _with_weight(examples, time, max_hour_weight)
            .groupBy(*factors)
            .agg(
                F.sum("weight").alias("trials"),
                F.sum(col("weight") * col(label)).alias("hits"),
            )
        )
        trials, hits = counts.agg(F.sum("trials"), F.sum("hits")).fillna(0).first()
        model = cls(math.log((hits + 1) / (trials - hits + 1)), {})
        for factor in factors:
            model = cls(
                model.intercept,
                {**model.effects, factor: _fit_effects(model.score(counts), factor)},
            )
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability of the outcome."""
        scored = df.withColumn("log_odds", lit(self.intercept))
        for factor, effects in self.effects.items():
            scored = (
                lookup_join(
                    scored.withColumn("level", _level_join_key(factor)),
                    effects,
                    "level",
                    "left",
                )
                .withColumn("log_odds", col("log_odds") + coalesce("effect", lit(0.0)))
                .drop("level", "effect")
            )
        return scored.withColumn("score", 1 / (1 + exp(-col("log_odds")))).drop(
            "log_odds"
        )


def _level_join_key(factor: str) -> Column:
    """Wrap the factor in a struct to make the join key null-safe."""
    return struct(col(factor).alias("value"))


def _with_weight(
    examples: DataFrame, time: str, max_hour_weight: float | None
) -> DataFrame:
    if max_hour_weight is None:
        return examples.withColumn("weight", lit(1.0))
    examples = examples.withColumn("hour", HOURS.end(time))
    hourly_counts = examples.groupBy("hour").count()
    baseline = hourly_counts.agg(
        percentile("count", 0.25, frequency=col("count"))
    ).scalar()
    weights = hourly_counts.select(
        "hour",
        least(max_hour_weight * baseline / col("count"), lit(1.0)).alias("weight"),
    )
    return lookup_join(examples, materialize(weights), "hour")


def _fit_effects(scored_counts: DataFrame, factor: str) -> DataFrame:
    """Fit the effects of ``factor`` to the residuals of the current ``score``."""
    trials, score = col("trials"), col("score")
    levels = materialize(
        scored_counts.groupBy(_level_join_key(factor).alias("level")).agg(
            F.sum(trials).alias("trials"),
            F.sum("hits").alias("hits"),
            F.sum(trials * score).alias("expected"),
            F.sum(trials * score * (1 - score)).alias("variance"),
        )
    )
    # Method of moments: estimate the variance of the true effects from the residual variance beyond sampling noise.
    residual = col("hits") - col("expected")
    variance = col("variance")
    (prior_variance,) = levels.agg(
        try_divide(F.sum(try_divide(residual**2, variance) - 1), F.sum(variance))
    ).first()
    signal_to_noise = variance * max(prior_variance or 0.0, 0.0)
    reliability = least(signal_to_noise / (signal_to_noise + 1), trials / (trials + 1))
    effect = _log_odds((col("expected") + reliability * residual) / trials) - _log_odds(
        col("expected") / trials
    )
    return levels.select("level", effect.alias("effect"))


def _log_odds(probability: Column) -> Column:
    return log(probability) - log1p(-probability)
