"""Forecast hourly counts per key from each key's daily seasonality.

The baseline for a key and hour of day is the key's share of traffic times that hour's share. Where the key's history
deviates from this by more than sampling noise, as for an ad that pauses every night, the forecast follows the history.
The result is scaled to the next day's expected volume, with recent days weighted more heavily than older ones.

This seasonal profile is blended with the last day's counts using a per-key weight: the fraction of their difference
not explained by noise. A stable key therefore follows its seasonal profile, while a newly launched key, or one with an
old spike in its history, follows its last day. No input counts are modified or dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from clicktide.functions.epoch import DAY_MS, HOUR_MS, elapsed, floor_div
from clicktide.functions.literals import array_literal
from clicktide.operators.distinct import WINDOW_END
from clicktide.session import materialize

DAILY_DECAY = 0.85

_HOURS_PER_DAY = DAY_MS // HOUR_MS

# The last day's deviation from the seasonal profile counts as noise up to this many standard deviations above its mean.
_NOISE_STD_DEVS = 2


@dataclass(frozen=True)
class DailySeasonality:
    """``rates`` holds each key's expected count (``rate``) for each ``hour``, 0 to 23, after ``cut_ms``."""

    rates: DataFrame
    key: str
    cut_ms: int

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        key: str,
        count: str,
        cut_ms: int,
        decay: float = DAILY_DECAY,
    ) -> DailySeasonality:
        """Fit on hourly counts whose window ends by the hour-aligned cutoff ``cut_ms``. Missing hours count as 0."""
        age_ms = elapsed(WINDOW_END, lit(cut_ms))
        history = counts.where(col(WINDOW_END) <= cut_ms).select(
            key,
            col(count).alias("count"),
            floor_div(age_ms, DAY_MS).alias("days_ago"),
            (_HOURS_PER_DAY - 1 - floor_div(age_ms, HOUR_MS) % _HOURS_PER_DAY).alias(
                "hour"
            ),
        )
        history = materialize(history)
        weighted = col("count") * F.pow(lit(decay), "days_ago")
        last_day = _sum_by_hour(
            when(col("days_ago") == 0, col("count")).otherwise(0)
        ).alias("last_day")
        profiles = history.groupBy(key).agg(
            _sum_by_hour(weighted).alias("hours"),
            F.sum(weighted).alias("total"),
            last_day,
        )
        hourly = materialize(profiles).select(
            key, "total", "last_day", posexplode("hours").alias("hour", "observed")
        )

        hour_totals = dict(hourly.groupBy("hour").agg(F.sum("observed")).collect())
        total = sum(hour_totals.values())
        if total == 0:
            return cls(hourly.select(key, "hour", lit(0.0).alias("rate")), key, cut_ms)
        hour_shares = array_literal(
            [hour_totals[hour] / total for hour in range(_HOURS_PER_DAY)], DoubleType()
        )
        expected = col("total") * get(hour_shares, "hour")
        residual = col("observed") - expected

        volume, noise = _forecast_volume_and_variance(history, decay, total)
        (overdispersion,) = (
            hourly.where(expected > 0)
            .agg(F.sum(residual**2 / expected - noise))
            .first()
        )
        signal = expected * max(overdispersion, 0.0) / total
        seasonal_rate = (
            (expected + residual * signal / (signal + noise)) / total * volume
        )
        estimates = hourly.select(
            key,
            "hour",
            seasonal_rate.alias("rhythm"),
            get("last_day", "hour").alias("last"),
        )
        return cls(_shrink_to_seasonal_profile(estimates, key), key, cut_ms)

    def forecast(self) -> DataFrame:
        """Return the ``forecast`` for each key and each of the 24 hourly windows after the cutoff."""
        window_end = self.cut_ms + (col("hour").cast("bigint") + 1) * HOUR_MS
        return self.rates.select(
            window_end.alias(WINDOW_END), self.key, col("rate").alias("forecast")
        )


def _sum_by_hour(value: Column) -> Column:
    return array(
        *(
            F.sum(when(col("hour") == hour, value).otherwise(0.0))
            for hour in range(_HOURS_PER_DAY)
        )
    )


def _shrink_to_seasonal_profile(estimates: DataFrame, key: str) -> DataFrame:
    """Shrink each key's last-day counts (``last``) towards its seasonal profile (``rhythm``) (James and Stein, 1961).

    Noise is assumed to be Poisson, unless the hour-to-hour changes in the key's residuals give a lower estimate.
    """
    key_window = Window.partitionBy(key)
    residual = col("last") - col("rhythm")
    variance = (col("last") + col("rhythm")) / 2
    estimates = estimates.withColumn(
        "change", residual - lag(residual).over(key_window.orderBy("hour"))
    )
    std_dev = sqrt(F.sum(2 * variance**2 + variance).over(key_window))
    poisson_noise = F.sum(variance).over(key_window) + _NOISE_STD_DEVS * std_dev
    noise = least(poisson_noise, F.sum(col("change") ** 2).over(key_window))
    weight = greatest(
        1 - try_divide(noise, F.sum(residual**2).over(key_window)), lit(0.0)
    )
    return estimates.select(
        key, "hour", (col("rhythm") + weight * residual).alias("rate")
    )


def _forecast_volume_and_variance(
    history: DataFrame, decay: float, total: float
) -> tuple[float, float]:
    """Return the next day's expected total count and the variance-to-mean ratio of a weighted sum of counts.

    The volume is the weighted daily mean, adjusted towards the last day's volume where the difference exceeds noise.
    """
    weight = F.pow(lit(decay), "days_ago")
    # Weight days by traffic so that the few rows misdated by faulty clocks do not lower the mean volume.
    share = weight * col("volume") / total
    mean_volume, last_volume, noise = (
        history.groupBy("days_ago")
        .agg(F.sum("count").alias("volume"))
        .agg(
            F.sum(share * col("volume")),
            F.sum(when(col("days_ago") == 0, col("volume")).otherwise(0)),
            F.sum(share * weight),
        )
        .first()
    )
    delta = last_volume - mean_volume
    return (
        mean_volume if delta**2 <= mean_volume else last_volume - mean_volume / delta
    ), noise
