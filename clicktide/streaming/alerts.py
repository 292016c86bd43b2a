"""Streaming jobs that read page views and alert on users who become inactive before reaching the shop."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    greatest,
    lit,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.epoch import (
    EARLIEST_MS,
    HOURS,
    TumblingWindow,
    saturating_subtract,
)
from clicktide.operators import inactivity
from clicktide.operators.decode import select_valid, decode_views
from clicktide.operators.distinct import WINDOW_END
from clicktide.operators.inactivity import (
    SHOP_INACTIVITY,
    InactivityRule,
    missed_goal_events,
    pending,
    wall_clock_outcomes,
)
from clicktide.operators.lateness import with_high_water_mark
from clicktide.schemas import ARRIVAL_ORDER
from clicktide.session import cached
from clicktide.sinks import AppendTable, Sink, StopOnInvalid
from clicktide.streaming.carry import BatchStateStore, RowBuffer, Watermark
from clicktide.streaming.runner import (
    Batch,
    RunConfig,
    mark_all_valid,
    start_typed,
    start_validated,
    with_ticks,
)

ALERT = "user_id bigint, alert_ms bigint"
VIEW_ALERT = f"seq bigint, {ALERT}"
FIRED_ALERT = f"{VIEW_ALERT}, fired_ms bigint"
CLOCKED_ALERT = f"{VIEW_ALERT}, clock_ms bigint"
LATE_VIEW = "seq bigint, user_id bigint, time_ms bigint, clock_ms bigint"
ALERTS_PER_WINDOW = "window_end_ms bigint, alerts bigint, alerted_keys bigint"


def start_event_time_alert_job(
    messages: DataFrame,
    sink: Sink,
    config: RunConfig,
    *,
    quarantine: Sink,
    late_views: Sink | None = None,
    rule: InactivityRule = SHOP_INACTIVITY,
    delay_ms: int = 0,
) -> StreamingQuery:
    """Decode raw views and emit each alert once event time is more than ``delay_ms`` past its deadline.

    The call first drains the backlog without advancing the watermark, so those views are ordered by event time no
    matter how many batches they span. Later views are not dropped either: a view behind the watermark is written to
    ``late_views`` (by default a folder in the checkpoint) and evaluated with the user's views that are still in state.
    A view stays in state until its own deadline has passed.
    """
    return _start_event_time_query(
        decode_views(messages), sink, config, quarantine, late_views, rule, delay_ms
    )


def start_event_time_alerts(
    views: DataFrame,
    sink: Sink,
    config: RunConfig,
    rule: InactivityRule = SHOP_INACTIVITY,
    delay_ms: int = 0,
) -> StreamingQuery:
    """Start the equivalent of ``start_event_time_alert_job`` for typed views."""
    return _start_event_time_query(
        mark_all_valid(views), sink, config, StopOnInvalid(), None, rule, delay_ms
    )


def start_alerts_per_window(
    views: DataFrame,
    sink: Sink,
    config: RunConfig,
    rule: InactivityRule = SHOP_INACTIVITY,
    window: TumblingWindow = HOURS,
    delay_ms: int = 0,
) -> StreamingQuery:
    """Count event-time ``alerts`` and ``alerted_keys`` from typed views, emitting each window once when it closes."""
    alert_buffer = RowBuffer(config, "alerts")

    def count_alerts(
        batch: Batch, alerts: DataFrame, watermark: Watermark
    ) -> DataFrame:
        windowed = alerts.withColumn(WINDOW_END, window.end("alert_ms"))
        alert_buffer.add(
            batch,
            windowed.where(~watermark.has_passed(WINDOW_END)),
            watermark.after_ms + window.size_ms,
        )
        alert_buffer.free(watermark.before_ms)
        if watermark.closes_any(window):
            windowed = alert_buffer.joined_by(batch, windowed, watermark.before_ms)
        closed_windows = (
            windowed.where(watermark.passes(WINDOW_END)).distinct().groupBy(WINDOW_END)
        )
        return closed_windows.agg(
            count("*").alias("alerts"), count_distinct(rule.key).alias("alerted_keys")
        )

    return _start_event_time_query(
        mark_all_valid(views),
        sink,
        config,
        StopOnInvalid(),
        None,
        rule,
        delay_ms,
        count_alerts,
    )


def start_out_of_order_alert_job(
    messages: DataFrame,
    sink: Sink,
    config: RunConfig,
    *,
    quarantine: Sink,
    late_views: Sink,
    rule: InactivityRule = SHOP_INACTIVITY,
) -> StreamingQuery:
    """Decode raw views and process them in arrival order, using the maximum event time seen so far as the clock.

    A view behind the clock is written to ``late_views`` but still sets or clears its user's deadline. A deadline fires
    as soon as the clock passes it. State holds only the clock and the pending deadlines, and results do not depend on
    batch boundaries.
    """
    state_store = BatchStateStore(config)
    labelled_rule = rule.on_labelled()
    is_late = col(rule.time) < col("clock_ms")
    fires_immediately = col("alert_ms") < col("clock_ms")
    # Only a view that advances the clock can be the first to pass a deadline.
    advances_clock = ~is_late & ~col(rule.time).eqNullSafe(col("high_water_ms"))

    def process_batch(batch: Batch) -> None:
        state = state_store.load(batch)
        row_count = batch.totals.rows + state.count(batch.spark)
        views = _select_rule_columns(select_valid(batch.rows), rule, *ARRIVAL_ORDER)
        clock = greatest(
            "high_water_ms", rule.time, lit(state.marks.get("seen_ms")).cast("bigint")
        )
        with cached(
            with_high_water_mark(views, rule.time, size=batch.totals.rows).withColumn(
                "clock_ms", clock
            )
        ) as views_with_clock:
            late_views.write(
                views_with_clock.where(is_late).select(
                    "seq", rule.key, rule.time, "clock_ms"
                ),
                batch.label,
            )
            with cached(
                _uncancelled_deadlines(
                    state.joined_by(views_with_clock), labelled_rule, row_count
                )
            ) as uncancelled:
                outcomes = inactivity.watermark_outcomes(
                    uncancelled,
                    views_with_clock.where(advances_clock),
                    labelled_rule,
                    row_count,
                )
                fired_at = (
                    when(fires_immediately, col("clock_ms"))
                    .otherwise(col("passed_ms"))
                    .alias("clock_ms")
                )
                fired = outcomes.where(fires_immediately | col("fires"))
                sink.write(
                    fired.select("seq", rule.key, "alert_ms", fired_at), batch.label
                )
                watermark = Watermark.of(state, batch.totals.greatest_ms, 0)
                pending_deadlines = uncancelled.where(
                    col("next").isNull() & ~watermark.has_passed("alert_ms")
                )
                state_store.save(
                    batch,
                    pending_deadlines.select(*views.columns, "clock_ms"),
                    seen_ms=watermark.seen_ms,
                )

    return start_validated(
        decode_views(messages),
        process_batch,
        config,
        quarantine,
        greatest_ms=F.max(rule.time),
    )


def start_arrival_clock_alert_job(
    messages: DataFrame,
    sink: Sink,
    config: RunConfig,
    *,
    quarantine: Sink,
    rule: InactivityRule = SHOP_INACTIVITY,
    last_seq: int | None = None,
) -> StreamingQuery:
    """Decode raw views and emit alerts, using the messages' ``arrival_ms`` as the wall clock.

    Results are the same for live messages and for a backlog. A deadline fires only once the clock is strictly past
    it, because a view arriving in the same millisecond still cancels it. When replaying a recording, ``last_seq``
    identifies the final message: the clock stops there, and deadlines in that millisecond also fire.
    """
    state_store = BatchStateStore(config)

    def process_batch(batch: Batch) -> None:
        state = state_store.load(batch)
        last_message = batch.totals.newest
        cutoff_ms = state.highest(
            "settled_ms",
            last_message.arrival_ms - (0 if last_message.seq == last_seq else 1),
        )
        views = state.joined_by(
            _select_rule_columns(select_valid(batch.rows), rule, *ARRIVAL_ORDER)
        )
        outcomes = wall_clock_outcomes(views, lit(cutoff_ms), rule.on_labelled())
        with cached(
            outcomes.where(col("outcome").isin("fired", "pending"))
        ) as uncancelled:
            fired = uncancelled.where(col("outcome") == "fired")
            sink.write(
                fired.select(
                    "seq", rule.key, "alert_ms", col("due_ms").alias("fired_ms")
                ),
                batch.label,
            )
            pending_deadlines = uncancelled.where(col("outcome") == "pending").select(
                *views.columns
            )
            state_store.save(batch, pending_deadlines, settled_ms=cutoff_ms)

    return start_validated(
        decode_views(messages),
        process_batch,
        config,
        quarantine,
        newest=F.max(struct(*ARRIVAL_ORDER)),
    )


def start_live_alert_job(
    messages: DataFrame,
    sink: Sink,
    config: RunConfig,
    *,
    quarantine: Sink,
    rule: InactivityRule = SHOP_INACTIVITY,
    catch_up: bool = False,
) -> StreamingQuery:
    """Decode raw views and emit processing-time alerts, as ``start_live_alerts`` does for typed views.

    A rate-limited source splits a backlog into several batches, and stale deadlines would fire between them. With
    ``catch_up``, the call drains the whole backlog without firing any deadlines before it starts the job.
    """
    decoded = decode_views(messages)
    if catch_up:
        _start_processing_time_query(
            decoded, sink, replace(config, drain=True), quarantine, rule, hold=True
        ).awaitTermination()
    return _start_processing_time_query(decoded, sink, config, quarantine, rule)


def start_live_alerts(
    views: DataFrame,
    sink: Sink,
    config: RunConfig,
    rule: InactivityRule = SHOP_INACTIVITY,
) -> StreamingQuery:
    """Read typed views and emit an alert when processing time passes the deadline of a user's last-arrived view.

    A batch runs on every trigger, with or without input, so alert latency is at most the trigger interval plus the
    batch duration. Each batch applies its views before firing deadlines, so if the backlog from an outage arrives in
    one batch, only overdue alerts that were not cancelled are emitted. With ``config.drain``, the job then stops.
    """
    return _start_processing_time_query(
        mark_all_valid(views), sink, config, StopOnInvalid(), rule
    )


def start_goal_missed_alerts(
    views: DataFrame,
    sink: Sink,
    config: RunConfig,
    rule: InactivityRule = SHOP_INACTIVITY,
    delay_ms: int = 0,
) -> StreamingQuery:
    """Emit an alert for each typed view not followed by a goal before its deadline, even if the user keeps browsing.

    State holds only views with a pending deadline, and a view that arrives after its deadline has passed is ignored.
    This avoids a stream-stream join, which would pair every view of a very active user with each of their goals.
    """
    state_store = BatchStateStore(config)

    def process_batch(batch: Batch) -> None:
        state = state_store.load(batch)
        watermark_ms = state.highest("watermark_ms", batch.totals.watermark_ms)
        is_on_time = col("alert_ms") >= state.marks.get("watermark_ms", EARLIEST_MS)
        recent_views = state.joined_by(select_valid(batch.rows).where(is_on_time))
        is_expired = col("alert_ms") < watermark_ms
        missed_goals = missed_goal_events(recent_views, rule.on_labelled()).where(
            is_expired
        )
        sink.write(
            missed_goals.select(*rule.tie_break, rule.key, "alert_ms"), batch.label
        )
        state_store.save(
            batch, recent_views.where(~is_expired), watermark_ms=watermark_ms
        )

    stream = _select_rule_columns(views, rule, *rule.tie_break)
    return start_typed(
        stream,
        process_batch,
        config,
        watermark_ms=saturating_subtract(F.max(rule.time), delay_ms),
    )


def _start_event_time_query(
    decoded: DataFrame,
    sink: Sink,
    config: RunConfig,
    quarantine: Sink,
    late_views: Sink | None,
    rule: InactivityRule,
    delay_ms: int,
    transform_alerts: Callable[
        [Batch, DataFrame, Watermark], DataFrame
    ] = lambda _batch, alerts, _watermark: alerts,
) -> StreamingQuery:
    state_store = BatchStateStore(config)
    backlog = RowBuffer(config, "backlog")
    late_views = late_views or AppendTable(f"{config.checkpoint}/late")

    def process_batch(batch: Batch, hold: bool) -> None:
        state = state_store.load(batch)
        views = select_valid(batch.rows).where(col("is_tick").isNull())
        prev_watermark_ms = Watermark.of(state, None, delay_ms).before_ms
        first_unapplied_batch = state.marks.get("applied", -1) + 1
        has_views = batch.totals.least_ms is not None
        if has_views and batch.totals.least_ms < prev_watermark_ms:
            late_rows = views.where(col(rule.time) < prev_watermark_ms).select(
                *rule.tie_break, rule.key, rule.time
            )
            late_views.write(
                late_rows.withColumn(
                    "clock_ms", lit(state.marks["seen_ms"]).cast("bigint")
                ),
                batch.label,
            )
        new_spans = inactivity.activity_spans(views, rule)
        # Ignore ``hold`` when replaying a batch that already wrote alerts, or they would be emitted twice.
        if hold and not sink.holds(batch.spark, batch.label):
            if has_views:
                backlog.add(batch, new_spans, until=batch.number)
            return
        unapplied_spans = backlog.joined_by(batch, new_spans, first_unapplied_batch)
        backlog.free(first_unapplied_batch)
        if unapplied_spans is new_spans and not has_views:
            return
        with cached(
            inactivity.evaluate_span_alerts(state.joined_by(unapplied_spans), rule)
        ) as spans:
            watermark = Watermark.of(
                state, spans.agg(F.max(col("last")[rule.time])).first()[0], delay_ms
            )
            is_expired = watermark.has_passed("last.alert_ms")
            alerts = spans.where(is_expired & col("alerts")).select(
                rule.key, "last.alert_ms"
            )
            sink.write(transform_alerts(batch, alerts, watermark), batch.label)
            state_store.save(
                batch,
                spans.where(~is_expired).drop("alerts"),
                seen_ms=watermark.seen_ms,
                applied=batch.number,
            )

    def start_query(config: RunConfig, hold: bool) -> StreamingQuery:
        stream = with_ticks(decoded)
        min_time_ms = F.min(rule.time)
        return start_validated(
            stream,
            lambda batch: process_batch(batch, hold),
            config,
            quarantine,
            least_ms=min_time_ms,
        )

    start_query(replace(config, drain=True), hold=True).awaitTermination()
    return start_query(config, hold=False)


def _start_processing_time_query(
    decoded: DataFrame,
    sink: Sink,
    config: RunConfig,
    quarantine: Sink,
    rule: InactivityRule,
    hold: bool = False,
) -> StreamingQuery:
    state_store = BatchStateStore(config)
    # On a stream, current_timestamp() is the checkpointed batch start time, so a replay fires the same deadlines.
    stream = with_ticks(decoded).withColumn("now_ms", unix_millis(current_timestamp()))

    def process_batch(batch: Batch) -> None:
        state = state_store.load(batch)
        now_ms = batch.totals.now_ms
        next_deadline_ms = state.marks.get("next_deadline_ms")
        if batch.totals.rows == batch.totals.ticks and (
            next_deadline_ms is None or now_ms <= next_deadline_ms
        ):
            return
        new_views = select_valid(batch.rows).where(col("is_tick").isNull())
        views = state.joined_by(_select_rule_columns(new_views, rule, *ARRIVAL_ORDER))
        with cached(pending(views, rule.on_labelled(), ARRIVAL_ORDER)) as deadlines:
            # Ignore ``hold`` when replaying a batch that already wrote alerts, or they would be emitted twice.
            should_fire = not hold or sink.holds(batch.spark, batch.label)
            is_overdue = lit(should_fire) & (col("alert_ms") < now_ms)
            fired_ms = lit(now_ms).cast("bigint").alias("fired_ms")
            sink.write(
                deadlines.where(is_overdue).select(
                    "seq", rule.key, "alert_ms", fired_ms
                ),
                batch.label,
            )
            pending_deadlines = deadlines.where(~is_overdue)
            (next_deadline_ms,) = pending_deadlines.agg(F.min("alert_ms")).first()
            state_store.save(
                batch,
                None if next_deadline_ms is None else pending_deadlines,
                next_deadline_ms=next_deadline_ms,
            )

    return start_validated(
        stream,
        process_batch,
        config,
        quarantine,
        now_ms=F.max("now_ms"),
        ticks=count("is_tick"),
    )


def _uncancelled_deadlines(
    views: DataFrame, rule: InactivityRule, row_count: int
) -> DataFrame:
    """Return ``deadlines_by_arrival``, excluding those the user's next view cancels before the clock passes them."""
    retained_cols = [rule.time, "is_goal", "clock_ms"]
    deadlines = inactivity.deadlines_by_arrival(
        views, rule, retained_cols, of_next=["high_water_ms"], size=row_count
    )
    next_high_water_ms = col("next.high_water_ms")
    is_cancelled = next_high_water_ms.isNotNull() & (
        greatest("clock_ms", next_high_water_ms) <= col("alert_ms")
    )
    # Relabel here to keep ``alert_ms`` out of the shuffle.
    return (
        rule.label(deadlines)
        .where(~is_cancelled)
        .withColumn("next", col("next").dropFields("high_water_ms"))
    )


def _select_rule_columns(
    views: DataFrame, rule: InactivityRule, *order_cols: str
) -> DataFrame:
    """Select only the columns the rule needs, so long page names are neither shuffled nor stored in state."""
    return rule.label(views).select(
        *dict.fromkeys([rule.key, rule.time, *order_cols, "is_goal", "alert_ms"])
    )
