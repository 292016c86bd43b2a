"""Streaming reach jobs: compute exact distinct device counts per ad and hour from raw click lines.

Lateness is evaluated per click in arrival order, so results do not depend on micro-batch boundaries. Most of the
state is the set of devices seen in each open window. The job that emits only closed windows buffers the devices and
aggregates once. The jobs that emit an update for each new device deduplicate using Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.columns import evaluate_once
from clicktide.functions.epoch import DAY_MS, HOURS, TumblingWindow, saturating_subtract
from clicktide.operators.decode import select_valid, decode_clicks, clear_valid_payloads
from clicktide.operators.distinct import WINDOW_END, ReachSpec, with_window_end
from clicktide.operators.joins import lookup_join
from clicktide.operators.lateness import DEFAULT_DELAY_MS, mark_late, with_closing_time
from clicktide.operators.timeline import Timeline, row_number
from clicktide.schemas import ARRIVAL_ORDER, CLICK_FIELDS
from clicktide.session import cached
from clicktide.sinks import KeyedTable, Sink
from clicktide.streaming.carry import BatchState, BatchStateStore, RowBuffer, Watermark
from clicktide.streaming.event_time import distinct_in_window
from clicktide.streaming.runner import Batch, RunConfig, start_validated

CLOSED_REACH = "window_end_ms bigint, ad_id int, device_count bigint"
RUNNING_REACH = f"{CLOSED_REACH}, changed_ms bigint"
CORRECTED_REACH = "window_end_ms bigint, ad_id int, revision bigint, device_count bigint, emitted_ms bigint"
LATE_CLICK = "seq bigint, ad_id int, dev_id string, time_ms bigint, window_end_ms bigint, watermark_ms bigint"


def running_reach_table(path: str) -> KeyedTable:
    return KeyedTable(path, RUNNING_REACH, [WINDOW_END, "ad_id"])


def start_reach_job(
    messages: DataFrame,
    sink: Sink,
    run: RunConfig,
    *,
    quarantine: Sink,
    late_clicks: Sink,
    window: TumblingWindow = HOURS,
    delay_ms: int = DEFAULT_DELAY_MS,
) -> StreamingQuery:
    """Write each ad's reach to ``sink`` once per window, when the window closes."""
    spec = ReachSpec(window=window)
    device_buffer = RowBuffer(run, "devices")

    def process_batch(ctx: _BatchContext) -> None:
        batch, watermark = ctx.batch, ctx.watermark
        with ctx.on_time(with_window_end(ctx.clicks, spec), late_clicks) as clicks:
            devices = clicks.select(*spec.member)
            if watermark.closes_any(window):
                closed = device_buffer.joined_by(
                    batch, devices, watermark.before_ms
                ).where(watermark.passes(WINDOW_END))
                sink.write(
                    closed.distinct()
                    .groupBy(*spec.cell)
                    .agg(count("*").alias(spec.count)),
                    batch.label,
                )
            still_open = devices.where(~watermark.has_passed(WINDOW_END)).distinct()
            device_buffer.add(batch, still_open, until=batch.totals.last_window_ms)
        device_buffer.free(watermark.before_ms)

    return _start_reach_query(
        decode_clicks(messages), process_batch, run, quarantine, spec, delay_ms
    )


def start_running_reach_job(
    messages: DataFrame,
    sink: Sink,
    run: RunConfig,
    *,
    quarantine: Sink,
    late_clicks: Sink,
    window: TumblingWindow = HOURS,
    delay_ms: int = DEFAULT_DELAY_MS,
) -> StreamingQuery:
    """Write each batch's updated counts to ``sink``, with the latest new device's arrival time (``changed_ms``)."""
    spec = ReachSpec(window=window)

    def process_batch(ctx: _BatchContext) -> None:
        with ctx.on_time(ctx.first_clicks, late_clicks) as first_clicks:
            deltas = first_clicks.select(
                *spec.cell,
                _bigint(1).alias(spec.count),
                col("arrival_ms").alias("changed_ms"),
            )
            grouped = ctx.before.joined_by(deltas).groupBy(*spec.cell)
            counts = grouped.agg(
                F.sum(spec.count).alias(spec.count),
                F.max("changed_ms").alias("changed_ms"),
            )
            with cached(counts):
                sink.write(counts.where(col("changed_ms").isNotNull()), ctx.batch.label)
                still_open = counts.where(~ctx.watermark.has_passed(WINDOW_END))
                ctx.hand_on(still_open.withColumn("changed_ms", _bigint(None)))

    return _start_reach_query(
        _with_first_clicks(messages, spec, delay_ms),
        process_batch,
        run,
        quarantine,
        spec,
        delay_ms,
    )


def start_reach_corrections(
    messages: DataFrame,
    sink: Sink,
    run: RunConfig,
    *,
    quarantine: Sink,
    late_clicks: Sink,
    window: TumblingWindow = HOURS,
    delay_ms: int = DEFAULT_DELAY_MS,
    correction_ms: int = DAY_MS,
) -> StreamingQuery:
    """Emit each ad's reach as ``revision`` 0 when its window closes, then one revision per late-arriving new device.

    Clicks arriving more than ``correction_ms`` of event time after the window closes are dropped and written to
    ``late_clicks``.
    """
    spec = ReachSpec(window=window)
    is_too_late = coalesce(
        saturating_subtract("watermark_ms", correction_ms) > col(WINDOW_END), lit(False)
    )

    def process_batch(ctx: _BatchContext) -> None:
        with cached(ctx.late_clicks()) as late_df:
            late_clicks.write(late_df.where(is_too_late), ctx.batch.label)
            accepted_df = ctx.first_clicks.join(
                late_df.select("seq", "watermark_ms"), "seq", "left"
            ).where(~is_too_late)
            # Counts and corrections share this join. Keep arrival values only for late devices to reduce cache size.
            arrival_cols = (
                when(col("watermark_ms").isNotNull(), col(name)).alias(name)
                for name in ARRIVAL_ORDER
            )
            first_clicks = accepted_df.select(*spec.cell, *arrival_cols)
            is_late = col("seq").isNotNull()
            delta_cols = {
                spec.count: _bigint(1),
                "revision": _bigint(is_late),
                "fresh": _bigint(is_late),
            }
            combined_df = ctx.before.joined_by(
                first_clicks.withColumns(delta_cols).select(*spec.cell, *delta_cols)
            )
            counts = combined_df.groupBy(*spec.cell).agg(
                *(F.sum(name).alias(name) for name in delta_cols)
            )
            with cached(first_clicks), cached(counts):
                sink.write(
                    _revisions(ctx, counts, first_clicks.where(is_late)),
                    ctx.batch.label,
                )
                is_correctable = saturating_subtract(
                    lit(ctx.watermark.after_ms), correction_ms
                ) <= col(WINDOW_END)
                ctx.hand_on(
                    counts.where(is_correctable).withColumn("fresh", _bigint(0))
                )

    stream = _with_first_clicks(messages, spec, delay_ms + correction_ms)
    return _start_reach_query(stream, process_batch, run, quarantine, spec, delay_ms)


def start_late_click_report(
    messages: DataFrame,
    sink: Sink,
    run: RunConfig,
    *,
    quarantine: Sink,
    window: TumblingWindow = HOURS,
    delay_ms: int = DEFAULT_DELAY_MS,
) -> StreamingQuery:
    """Report only the late clicks that the reach jobs drop. The job's only state is the maximum event time."""

    def process_batch(ctx: _BatchContext) -> None:
        if ctx.may_be_late:
            sink.write(ctx.late_clicks(), ctx.batch.label)

    return _start_reach_query(
        decode_clicks(messages),
        process_batch,
        run,
        quarantine,
        ReachSpec(window=window),
        delay_ms,
    )


class _BatchContext:
    """A micro-batch with at least one click, the previous batch's state, and the watermark before and after it."""

    def __init__(
        self, batch: Batch, state_store: BatchStateStore, spec: ReachSpec, delay_ms: int
    ) -> None:
        self.batch = batch
        self.reach = spec
        self.delay_ms = delay_ms
        self._carry = state_store
        self.before: BatchState = state_store.load(batch)
        self.watermark = Watermark.of(self.before, batch.totals.greatest_ms, delay_ms)
        self.clicks = (
            select_valid(batch.rows)
            .where(col("seq").isNotNull())
            .select(*ARRIVAL_ORDER, *CLICK_FIELDS)
        )

    @property
    def first_clicks(self) -> DataFrame:
        """The first arrival of each new device per window and ad. Requires a stream from ``_with_first_clicks``."""
        return self.batch.rows.where(col("first_click").isNotNull()).select(
            *self.reach.cell, "first_click.*"
        )

    @property
    def may_be_late(self) -> bool:
        return self.batch.totals.first_window_ms < self.watermark.after_ms

    def late_clicks(self) -> DataFrame:
        """Return the late clicks, sorting only late candidates and the timestamps that may advance the watermark."""
        max_seen_ms = self.before.marks.get("seen_ms")
        is_candidate = self.watermark.has_passed(WINDOW_END)
        may_advance = lit(True) if max_seen_ms is None else col("time_ms") > max_seen_ms
        relevant_df = with_window_end(self.clicks, self.reach).where(
            lit(self.may_be_late) & (is_candidate | may_advance)
        )
        pruned_df = relevant_df.withColumns(
            {name: when(is_candidate, col(name)) for name in ("ad_id", "dev_id")}
        )
        flagged_df = mark_late(
            pruned_df,
            self.reach,
            self.delay_ms,
            max_seen_ms,
            self.batch.totals.rows * self.may_be_late,
        )
        return flagged_df.where("late").select(
            "seq", *CLICK_FIELDS, WINDOW_END, "watermark_ms"
        )

    @contextmanager
    def on_time(self, clicks: DataFrame, late_sink: Sink) -> Iterator[DataFrame]:
        """Write late clicks to ``late_sink`` and yield the remaining ``clicks``. Skip the sort if none can be late."""
        if not self.may_be_late:
            yield clicks
            return
        with cached(self.late_clicks()) as late_df:
            late_sink.write(late_df, self.batch.label)
            yield clicks.join(late_df, "seq", "left_anti")

    def hand_on(self, counts: DataFrame | None = None) -> None:
        """Save the watermark and ``counts`` for the next batch. Only the first call per batch has an effect."""
        self._carry.save(self.batch, counts, seen_ms=self.watermark.seen_ms)


def _start_reach_query(
    stream: DataFrame,
    handler: Callable[[_BatchContext], None],
    run: RunConfig,
    quarantine: Sink,
    spec: ReachSpec,
    delay_ms: int,
) -> StreamingQuery:
    state_store = BatchStateStore(run)

    def process_batch(batch: Batch) -> None:
        if batch.totals.greatest_ms is not None:
            ctx = _BatchContext(batch, state_store, spec, delay_ms)
            handler(ctx)
            ctx.hand_on()

    return start_validated(
        stream,
        process_batch,
        run,
        quarantine,
        output_mode="update",
        greatest_ms=F.max("time_ms"),
        first_window_ms=spec.window.end(F.min("time_ms")),
        last_window_ms=spec.window.end(F.max("time_ms")),
    )


def _with_first_clicks(
    messages: DataFrame, spec: ReachSpec, retention_ms: int
) -> DataFrame:
    """Return the decoded messages plus one row with ``first_click`` set for each new device per window and ad."""
    # Both branches reuse one shuffle, so the topic is read and decoded once. The generator blocks filter pushdown.
    shuffled = clear_valid_payloads(decode_clicks(messages)).repartition("seq")
    decoded = evaluate_once(shuffled, **{name: col(name) for name in shuffled.columns})
    new_devices = distinct_in_window(
        select_valid(decoded),
        spec,
        retention_ms,
        first_click=F.min(struct(*ARRIVAL_ORDER)),
    )
    return decoded.unionByName(new_devices.drop(spec.item), allowMissingColumns=True)


def _revisions(
    ctx: _BatchContext, counts: DataFrame, late_devices: DataFrame
) -> DataFrame:
    """Derive a batch's revisions by working back from its final ``counts``, which include ``fresh`` late devices."""
    spec = ctx.reach
    numbered = (
        Timeline.of(late_devices, spec.cell, ARRIVAL_ORDER)
        .annotate(number=row_number())
        .rows
    )
    corrections = numbered.select(
        *spec.cell, "number", col("arrival_ms").alias("emitted_ms")
    )
    emitted = lookup_join(corrections, counts, spec.cell)
    if ctx.watermark.closes_any(spec.window):
        closing = counts.where(
            ctx.watermark.passes(WINDOW_END) & (col(spec.count) > col("fresh"))
        )
        closed = with_closing_time(
            closing.withColumn("number", lit(0)), ctx.clicks, spec, ctx.delay_ms
        )
        emitted = emitted.unionByName(
            closed.withColumnRenamed("closed_ms", "emitted_ms")
        )
    revision_cols = [
        (col(name) - col("fresh") + col("number")).alias(name)
        for name in ("revision", spec.count)
    ]
    return emitted.select(*spec.cell, *revision_cols, "emitted_ms")


def _bigint(value: Column | int | None) -> Column:
    return lit(value).cast("bigint")
