"""User behavior and ad reach models. Predictors train on all but the archive's last day and score that day.

See ``RateModel.fit`` for details on ``max_hour_weight``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from clicktide.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS, saturating_add
from clicktide.models.markov import goal_probabilities
from clicktide.models.rates import DEFAULT_MAX_HOUR_WEIGHT, RateModel
from clicktide.models.rhythm import DailySeasonality
from clicktide.operators.distinct import HOURLY_AD_REACH, windowed_distinct_count
from clicktide.operators.inactivity import DEFAULT_TIMEOUT_MS, with_silence
from clicktide.operators.visits import follow_up, page_transitions
from clicktide.session import materialize
from clicktide.sources.tables import read_clicks, read_table, read_views

FACTORS = ("page", "user_id")


def shop_arrival_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, the chance that a visitor who makes the usual moves reaches the shop before falling silent."""
    return goal_probabilities(page_transitions(read_views(spark, data_dir))).toDF(
        "page", "views", "shop_probability"
    )


def silence_prediction(
    spark: SparkSession,
    data_dir: str,
    max_hour_weight: float | None = DEFAULT_MAX_HOUR_WEIGHT,
) -> DataFrame:
    """Predict the probability of inactivity at view time, so an offer can be sent before the two-minute timeout."""
    views = with_silence(read_views(spark, data_dir)).where(~col("is_goal"))
    examples = views.select(
        "seq", *FACTORS, "time_ms", col("silent").cast("int").alias("label")
    )
    cutoff_ms = _max_arrival_ms(spark, data_dir, "page_views") - DAY_MS
    scored = _score_after_cutoff(
        examples, "time_ms", cutoff_ms, DEFAULT_TIMEOUT_MS, max_hour_weight
    )
    return scored.select("seq", "user_id", "label", "score")


def alert_return_propensity(
    spark: SparkSession,
    data_dir: str,
    within_ms: int = 30 * MINUTE_MS,
    max_hour_weight: float | None = DEFAULT_MAX_HOUR_WEIGHT,
) -> DataFrame:
    """At the moment of an alert, the chance that the user reaches the shop within half an hour."""
    returned = coalesce(
        col("goal_ms") <= saturating_add("alert_ms", within_ms), lit(False)
    )
    examples = follow_up(read_views(spark, data_dir)).select(
        *FACTORS, "alert_ms", returned.cast("int").alias("label")
    )
    cutoff_ms = _max_arrival_ms(spark, data_dir, "page_views") - DAY_MS
    scored = _score_after_cutoff(
        examples, "alert_ms", cutoff_ms, within_ms, max_hour_weight
    )
    return scored.select("user_id", "alert_ms", "label", "score")


def hourly_reach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's actual hourly reach on the last day alongside a forecast based on the preceding days."""
    cutoff_ms = (
        _max_arrival_ms(spark, data_dir, "ad_clicks") // HOUR_MS * HOUR_MS - DAY_MS
    )
    reach = materialize(windowed_distinct_count(read_clicks(spark, data_dir)))
    forecast = DailySeasonality.fit(
        reach, "ad_id", "device_count", cutoff_ms
    ).forecast()
    with_actuals = forecast.join(reach, HOURLY_AD_REACH.cell, "left").fillna(
        {"device_count": 0}
    )
    return with_actuals.select(*HOURLY_AD_REACH.cell, "device_count", "forecast")


def _score_after_cutoff(
    examples: DataFrame,
    time_col: str,
    cutoff_ms: int,
    label_delay_ms: int,
    max_hour_weight: float | None,
) -> DataFrame:
    """Score examples at or after the cutoff, training only on labels known by then to avoid leakage."""
    examples = materialize(examples)
    train_examples = examples.where(col(time_col) < cutoff_ms - label_delay_ms)
    model = RateModel.fit(
        train_examples, FACTORS, time_col, max_hour_weight=max_hour_weight
    )
    return model.score(examples.where(col(time_col) >= cutoff_ms))


def _max_arrival_ms(spark: SparkSession, data_dir: str, table: str) -> int:
    return read_table(spark, data_dir, table).agg(F.max("arrival_ms")).first()[0] or 0
