"""Session, navigation and inactivity reports, used to tune the inactivity rule and to act on its alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from clicktide.functions.epoch import LATEST_MS, elapsed, floor_div, saturating_add
from clicktide.operators.inactivity import (
    SHOP_INACTIVITY,
    InactivityRule,
    inactivity_alerts,
    with_silence,
)
from clicktide.operators.timeline import following, min_after

_ALERTS_PER_FOLD = 512


def sessions(
    events: DataFrame, rule: InactivityRule = SHOP_INACTIVITY, page: str = "page"
) -> DataFrame:
    """Sessionize events by inactivity gap, returning each session's time range, counts, last page and alert flag.

    An inactivity gap cannot fit inside a time bucket one timeout wide, so events are pre-aggregated per bucket and
    only the buckets are merged into sessions. A key has at most one per timeout interval, however many events it has.
    """
    event_cols = list(dict.fromkeys([*rule.order, "is_goal", "alert_ms", page]))
    buckets = (
        rule.label(events)
        .select(rule.key, *event_cols)
        .distinct()
        .groupBy(rule.key, floor_div(rule.time, rule.timeout_ms).alias("span"))
        .agg(
            F.min(rule.time).alias("first_ms"),
            F.max(struct(*event_cols)).alias("last"),
            count("*").alias("events"),
            count_if("is_goal").alias("goals"),
        )
    )
    window = Window.partitionBy(rule.key).orderBy("span")
    is_session_start = coalesce(
        col("first_ms") > lag("last.alert_ms").over(window), lit(True)
    )
    start_ms = F.max(when(col("starts"), col("first_ms"))).over(window)
    sessionized = buckets.withColumn("starts", is_session_start).withColumn(
        "start_ms", start_ms
    )
    last_event = F.max("last")
    return sessionized.groupBy(rule.key, "start_ms").agg(
        last_event["alert_ms"].alias("end_ms"),
        F.sum("events").alias("events"),
        F.sum("goals").alias("goals"),
        last_event[page].alias("last_page"),
        (~last_event["is_goal"]).alias("alerted"),
    )


def page_transitions(
    events: DataFrame, rule: InactivityRule = SHOP_INACTIVITY, page: str = "page"
) -> DataFrame:
    """Return the page, ``move`` ('silence', 'goal' or 'other') and ``next_page`` of each non-goal event."""
    transition = (
        when(col("silent"), "silence")
        .when(col("next_is_goal"), "goal")
        .otherwise("other")
    )
    return (
        with_silence(
            events, rule, next_is_goal=following("is_goal"), next_page=following(page)
        )
        .where(~col("is_goal"))
        .select(
            page,
            transition.alias("move"),
            when(transition == "other", col("next_page")).alias("next_page"),
        )
    )


def page_outcomes(
    events: DataFrame, rule: InactivityRule = SHOP_INACTIVITY, page: str = "page"
) -> DataFrame:
    """Count ``events`` per non-goal page, broken down by outcome: ``alerts``, ``to_goal`` and ``to_other``."""
    transition = col("move")
    return (
        page_transitions(events, rule, page)
        .groupBy(page)
        .agg(
            count("*").alias("events"),
            count_if(transition == "silence").alias("alerts"),
            count_if(transition == "goal").alias("to_goal"),
            count_if(transition == "other").alias("to_other"),
        )
    )


def follow_up(events: DataFrame, rule: InactivityRule = SHOP_INACTIVITY) -> DataFrame:
    """Return alerting events with the times of the key's next event (``returned_ms``) and next goal (``goal_ms``)."""
    alerts = inactivity_alerts(
        events, rule, goal_ms=min_after(when(col("is_goal"), col(rule.time)))
    )
    return alerts.withColumnRenamed("next_ms", "returned_ms")


def timeout_sweep(
    events: DataFrame,
    timeouts_ms: Sequence[int],
    rule: InactivityRule = SHOP_INACTIVITY,
) -> DataFrame:
    """Count ``alerts``, ``alerted_keys`` and alerts directly followed by a goal (``before_goal``) per timeout."""
    gap = col("gap_ms")
    per_key = (
        with_silence(events, rule, next_is_goal=following("is_goal"))
        .withColumn("gap_ms", coalesce(elapsed(rule.time, "next_ms"), lit(LATEST_MS)))
        .where(~col("is_goal") & (gap > min(timeouts_ms)))
        .groupBy(rule.key)
        .agg(
            array(*(count_if(gap > timeout) for timeout in timeouts_ms)).alias(
                "alerts"
            ),
            array(
                *(
                    count_if((gap > timeout) & col("next_is_goal"))
                    for timeout in timeouts_ms
                )
            ).alias("early"),
        )
    )
    results = (
        struct(
            lit(timeout).cast("bigint").alias("timeout_ms"),
            coalesce(F.sum(col("alerts")[i]), lit(0)).alias("alerts"),
            count_if(col("alerts")[i] > 0).alias("alerted_keys"),
            coalesce(F.sum(col("early")[i]), lit(0)).alias("before_goal"),
        )
        for i, timeout in enumerate(timeouts_ms)
    )
    return per_key.agg(array(*results).alias("results")).select(inline("results"))


def with_cooldown(
    alerts: DataFrame, cooldown_ms: int, key: str = "user_id"
) -> DataFrame:
    """Throttle alerts to at most one per key per ``cooldown_ms``. Suppressed alerts do not extend the cooldown.

    ``push_no`` numbers a key's pushed alerts and ``suppressed`` counts the alerts between one push and the next.

    An alert at least a full cooldown after the previous one is always pushed, so a key's alerts split into
    independent bursts, and processing is sequential only within a burst. A key's alerts are more than a timeout
    apart, so burst size is bounded by duration (720 alerts a day at two minutes), not by the key's traffic.
    """
    window = Window.partitionBy(key).orderBy("alert_ms")
    within_burst = col("alert_ms") < saturating_add(
        lag("alert_ms").over(window), cooldown_ms
    )
    bursts = (
        alerts.select(key, "alert_ms")
        .withColumns(
            {
                "alert_no": row_number().over(window),
                "starts": ~coalesce(within_burst, lit(False)),
            }
        )
        .withColumn("burst", count_if("starts").over(window))
        .groupBy(key, "burst")
        .agg(
            sort_array(collect_list(struct("alert_ms", "alert_no"))).alias("alerts"),
            (F.max("alert_no") + 1).alias("next_burst_no"),
        )
    )
    pushes = bursts.select(
        key, "next_burst_no", inline(_apply_cooldown(col("alerts"), cooldown_ms))
    )
    next_push_no = coalesce(lead("alert_no").over(window), "next_burst_no")
    return pushes.select(
        key,
        "alert_ms",
        row_number().over(window).cast("bigint").alias("push_no"),
        (next_push_no - col("alert_no") - 1).cast("bigint").alias("suppressed"),
    )


def _apply_cooldown(alerts: Column, cooldown_ms: int) -> Column:
    """Keep the first alert of a sorted array, and each alert at least a full cooldown after the last one kept.

    ``F.aggregate`` copies its accumulator at every step, so a long array is folded in chunks, each seeded with only
    the last alert kept.
    """

    def append_if_allowed(acc: Column, alert: Column) -> Column:
        cooldown_elapsed = alert["alert_ms"] >= saturating_add(
            element_at(acc, -1)["alert_ms"], cooldown_ms
        )
        return when(cooldown_elapsed, concat(acc, array(alert))).otherwise(acc)

    def fold_chunk(acc: Column, start: Column) -> Column:
        chunk_pushes = aggregate(
            F.slice(alerts, start, _ALERTS_PER_FOLD),
            F.slice(acc, -1, 1),
            append_if_allowed,
        )
        return concat(acc, F.slice(chunk_pushes, 2, _ALERTS_PER_FOLD))

    chunk_starts = sequence(lit(2), size(alerts) + 1, lit(_ALERTS_PER_FOLD))
    return aggregate(chunk_starts, F.slice(alerts, 1, 1), fold_chunk)
