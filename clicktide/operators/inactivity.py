"""Inactivity alerts for keys that go idle after a non-goal event.

A non-goal event sets a deadline, ``alert_ms``. Any later event for the same key cancels or replaces it. The operators
differ in which clock expires a deadline: event time, arrival time, or a watermark. Times are epoch milliseconds, key
and time must not be null, and duplicate rows are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    lead,
    lit,
    struct,
    when,
)

from clicktide.functions.epoch import MINUTE_MS, floor_div, saturating_add
from clicktide.operators.timeline import Scan, Timeline, following, min_after
from clicktide.schemas import ARRIVAL_ORDER
from clicktide.session import materialize

# The goal page, and the inactivity timeout for users who have not reached it.
SHOP_PAGE = "shop_page"
DEFAULT_TIMEOUT_MS = 2 * MINUTE_MS


@dataclass(frozen=True)
class InactivityRule:
    """An alert rule. ``goal`` is a SQL or Column predicate; ``tie_break`` orders events with equal timestamps."""

    key: str = "user_id"
    time: str = "time_ms"
    goal: str | Column = f"page = '{SHOP_PAGE}'"
    timeout_ms: int = DEFAULT_TIMEOUT_MS
    tie_break: Sequence[str] = ("seq",)

    def __post_init__(self) -> None:
        if self.timeout_ms <= 0:
            raise ValueError(f"The timeout must be positive, not {self.timeout_ms} ms")

    @property
    def order(self) -> list[str]:
        return [self.time, *self.tie_break]

    def label(self, events: DataFrame) -> DataFrame:
        """Add ``is_goal``, which is never null, and ``alert_ms``."""
        goal_expr = expr(self.goal) if isinstance(self.goal, str) else self.goal
        return events.withColumns(
            {
                "is_goal": coalesce(goal_expr, lit(False)),
                "alert_ms": saturating_add(self.time, self.timeout_ms),
            }
        )

    def on_labelled(self) -> InactivityRule:
        """Return a copy of the rule for labelled events that no longer have the columns ``goal`` references."""
        return replace(self, goal="is_goal")


SHOP_INACTIVITY = InactivityRule()


def with_silence(
    events: DataFrame, rule: InactivityRule = SHOP_INACTIVITY, **scans: Scan
) -> DataFrame:
    """Label the events and add ``next_ms`` and ``silent``, which is true if no event follows at or before the deadline.

    Additional ``scans`` use the same ordering and need no extra shuffle.
    """
    timeline = Timeline.of(rule.label(events), [rule.key], rule.order, copies=True)
    annotated = timeline.annotate(next_ms=following(rule.time), **scans).rows
    return annotated.withColumn(
        "silent", coalesce(col("next_ms") > col("alert_ms"), lit(True))
    )


def inactivity_alerts(
    events: DataFrame, rule: InactivityRule = SHOP_INACTIVITY, **scans: Scan
) -> DataFrame:
    """Return the events that trigger an event-time alert, with the ``with_silence`` columns except its two flags."""
    return (
        with_silence(events, rule, **scans)
        .where(col("silent") & ~col("is_goal"))
        .drop("silent", "is_goal")
    )


def find_inactivity_gaps(
    events: DataFrame, key: str, time_col: str, threshold_ms: int
) -> DataFrame:
    """Return each key's gaps longer than ``threshold_ms``, from ``last_ms`` to ``resumed_ms`` (null if ongoing).

    No goal condition applies. Such a gap cannot fit inside a time bucket of ``threshold_ms``, so only each bucket's
    first and last timestamps are shuffled. For hot keys, such as ads or shards, that is a tiny fraction of the events.
    """
    spans = events.groupBy(key, floor_div(time_col, threshold_ms).alias("span")).agg(
        F.min(time_col).alias("first_ms"), F.max(time_col).alias("last_ms")
    )
    resumed_ms = lead("first_ms").over(Window.partitionBy(key).orderBy("span"))
    exceeds_threshold = coalesce(
        col("resumed_ms") > saturating_add("last_ms", threshold_ms), lit(True)
    )
    return spans.select(key, "last_ms", resumed_ms.alias("resumed_ms")).where(
        exceeds_threshold
    )


def activity_spans(
    events: DataFrame, rule: InactivityRule = SHOP_INACTIVITY
) -> DataFrame:
    """Return ``first_ms`` and the ``last`` event per key and timeout-sized ``span``. Only the last event can alert."""
    event_struct = struct(*dict.fromkeys([*rule.order, "is_goal", "alert_ms"]))
    spans = rule.label(events).groupBy(
        rule.key, floor_div(rule.time, rule.timeout_ms).alias("span")
    )
    return spans.agg(
        F.min(rule.time).alias("first_ms"), F.max(event_struct).alias("last")
    )


def evaluate_span_alerts(
    spans: DataFrame, rule: InactivityRule = SHOP_INACTIVITY
) -> DataFrame:
    """Merge ``activity_spans`` across batches and add an ``alerts`` flag for each span's last event."""
    merged = spans.groupBy(rule.key, "span").agg(
        F.min("first_ms").alias("first_ms"), F.max("last").alias("last")
    )
    next_ms = lead("first_ms").over(Window.partitionBy(rule.key).orderBy("span"))
    is_inactive = coalesce(next_ms > col("last.alert_ms"), lit(True))
    return merged.withColumn("alerts", is_inactive & ~col("last.is_goal"))


def missed_goal_events(
    events: DataFrame, rule: InactivityRule = SHOP_INACTIVITY
) -> DataFrame:
    """Return non-goal events with no goal between their time and deadline, inclusive. Only goals cancel a deadline."""
    order_cols = [
        rule.time,
        "is_goal",
        *(name for name in rule.tie_break if name != "is_goal"),
    ]
    return (
        Timeline.of(rule.label(events), [rule.key], order_cols, copies=True)
        .annotate(goal_ms=min_after(when(col("is_goal"), col(rule.time))))
        .rows.where(
            ~col("is_goal") & coalesce(col("goal_ms") > col("alert_ms"), lit(True))
        )
        .drop("goal_ms")
    )


def latest_events(
    events: DataFrame,
    rule: InactivityRule = SHOP_INACTIVITY,
    order_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the sort columns, time and labels of each key's latest event by ``order_cols`` (default: event time)."""
    fields = dict.fromkeys(
        [*(order_cols or rule.order), rule.time, "is_goal", "alert_ms"]
    )
    return (
        rule.label(events)
        .groupBy(rule.key)
        .agg(F.max(struct(*fields)).alias("last"))
        .select(rule.key, "last.*")
    )


def pending(
    events: DataFrame,
    rule: InactivityRule = SHOP_INACTIVITY,
    order_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return each key's latest event, unless it is a goal event."""
    return latest_events(events, rule, order_cols).where(~col("is_goal"))


def wall_clock_outcomes(
    events: DataFrame, clock_ms: Column, rule: InactivityRule = SHOP_INACTIVITY
) -> DataFrame:
    """Return the outcome of each deadline as of ``clock_ms``, processing events in arrival order.

    A deadline is due (``due_ms``) when it expires, or on arrival if it has already expired. Its ``outcome`` is
    'cancelled' if the next event arrives by then and is a goal, 'replaced' if it arrives by then and is not, and
    otherwise 'fired' or still 'pending'.
    """
    timeline = Timeline.of(rule.label(events), [rule.key], ARRIVAL_ORDER, copies=True)
    is_superseded = col("next.arrival_ms") <= col("due_ms")
    outcome = (
        when(is_superseded & col("next.is_goal"), "cancelled")
        .when(is_superseded, "replaced")
        .when(col("due_ms") > clock_ms, "pending")
        .otherwise("fired")
    )
    return (
        timeline.annotate(next=following(struct("arrival_ms", "is_goal")))
        .rows.where(~col("is_goal"))
        .withColumn("due_ms", greatest("alert_ms", "arrival_ms"))
        .withColumn("outcome", outcome)
        .drop("next")
    )


def watermark_alerts(
    events: DataFrame, rule: InactivityRule = SHOP_INACTIVITY
) -> DataFrame:
    """Return the deadlines that fire when the watermark is the maximum event time so far, in arrival order.

    A deadline expires on the first arrival, for any key, with a later event time. It fires then, or when it is set if
    that is later, unless the key's next event arrives first. ``fired_ms`` is the arrival time at which it fires.
    """
    outcomes = watermark_outcomes(
        materialize(deadlines_by_arrival(events, rule)), events, rule
    )
    return outcomes.where("fires").select("seq", rule.key, "alert_ms", "fired_ms")


def deadlines_by_arrival(
    events: DataFrame,
    rule: InactivityRule = SHOP_INACTIVITY,
    extra_cols: Sequence[str] = (),
    of_next: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Return each non-goal event's deadline, with ``extra_cols`` and the arrival of the key's ``next`` event.

    ``next`` also includes that event's ``of_next`` columns. Pass ``size``, the estimated row count of ``events``, to
    skip a count.
    """
    timeline = Timeline.of(
        rule.label(events), [rule.key], ARRIVAL_ORDER, copies=True, size=size
    )
    annotated = timeline.annotate(next=following(struct(*ARRIVAL_ORDER, *of_next))).rows
    return annotated.where(~col("is_goal")).select(
        "alert_ms", *ARRIVAL_ORDER, rule.key, "next", *extra_cols
    )


def watermark_outcomes(
    deadlines: DataFrame,
    events: DataFrame,
    rule: InactivityRule = SHOP_INACTIVITY,
    size: int | None = None,
) -> DataFrame:
    """Add ``fires``, ``fired_ms`` and ``passed_ms`` to the output of ``deadlines_by_arrival``.

    ``passed_ms`` is the event time that expired the deadline. Pass ``size``, the estimated combined row count of both
    inputs, to skip a count.
    """
    arrival = struct(*ARRIVAL_ORDER)
    is_deadline = col("is_deadline")
    # Sort deadlines and event times on one timeline, so the events that can expire a deadline are those after it.
    event_times = events.select(
        col(rule.time).alias("alert_ms"),
        lit(False).alias("is_deadline"),
        *ARRIVAL_ORDER,
    )
    combined = deadlines.withColumn("is_deadline", lit(True)).unionByName(
        event_times, allowMissingColumns=True
    )
    timeline = Timeline.of(
        combined, [], ["alert_ms", "is_deadline", "seq"], copies=True, size=size
    )
    trigger_event = when(
        ~is_deadline, struct(arrival.alias("arrival"), col("alert_ms").alias("time_ms"))
    )
    fired_at = greatest(arrival, "passer.arrival")
    fires = col("passer").isNotNull() & coalesce(fired_at < col("next"), lit(True))
    new_cols = [
        fires.alias("fires"),
        fired_at["arrival_ms"].alias("fired_ms"),
        col("passer.time_ms").alias("passed_ms"),
    ]
    return (
        timeline.annotate(passer=min_after(trigger_event))
        .rows.where(is_deadline)
        .select(*deadlines.columns, *new_cols)
    )


def clock_differences(
    events: DataFrame, rule: InactivityRule = SHOP_INACTIVITY
) -> DataFrame:
    """Return the alerts that only one clock produces; ``only_by`` is 'event_time' or 'wall_clock'."""
    event_time_alerts = inactivity_alerts(events, rule).select(
        rule.key, "alert_ms", lit(False).alias("by_wall_clock")
    )
    wall_clock_alerts = (
        wall_clock_outcomes(events, col("due_ms"), rule)
        .where(col("outcome") == "fired")
        .select(rule.key, "alert_ms", lit(True).alias("by_wall_clock"))
    )
    return (
        event_time_alerts.unionByName(wall_clock_alerts)
        .groupBy(rule.key, "alert_ms")
        .agg(
            bool_and("by_wall_clock").alias("all"),
            bool_or("by_wall_clock").alias("any"),
        )
        .where(col("all") == col("any"))
        .select(
            rule.key,
            "alert_ms",
            when(col("all"), "wall_clock").otherwise("event_time").alias("only_by"),
        )
    )
