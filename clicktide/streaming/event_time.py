"""Operators that use Spark's built-in watermark and state store.

All of them are aggregations, so partial aggregation combines rows before the shuffle and heavy duplication causes no
task skew. Spark's watermark is used only for state eviction. It cannot represent every 64-bit timestamp, so windows
close based on the actual maximum event time, which is persisted between batches with one result per open window and key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.epoch import DAY_MS, TumblingWindow, clamp, to_epoch_ms
from clicktide.operators.distinct import (
    HOURLY_AD_REACH,
    WINDOW_END,
    ReachSpec,
    with_window_end,
)
from clicktide.operators.lateness import DEFAULT_DELAY_MS
from clicktide.session import cached
from clicktide.sinks import Sink
from clicktide.streaming.carry import BatchStateStore, Watermark
from clicktide.streaming.runner import Batch, RunConfig, start_typed

EVENT_TIME = "event_time"

# Spark's watermark starts at 1970 and would drop earlier rows, so the watermark column is shifted forward by 100,000
# calendar years. Progress reports show 2025 as the year 102025. Out-of-range timestamps are clamped, which can only
# delay state eviction. Results are computed from the original timestamps.
_SHIFT_MS = 250 * 146_097 * DAY_MS


def with_event_time(stream: DataFrame, time_col: str, delay_ms: int) -> DataFrame:
    """Add a watermark that passes a timestamp once a row's event time is *more* than ``delay_ms`` after it."""
    shifted_time = timestamp_millis(
        clamp(to_epoch_ms(stream, time_col), 1 - _SHIFT_MS, _SHIFT_MS) + _SHIFT_MS
    )
    # Spark treats a timestamp as passed when the watermark equals it, hence the extra millisecond.
    return stream.withColumn(EVENT_TIME, shifted_time).withWatermark(
        EVENT_TIME, f"{delay_ms + 1} milliseconds"
    )


def distinct_in_window(
    stream: DataFrame,
    spec: ReachSpec = HOURLY_AD_REACH,
    delay_ms: int = DEFAULT_DELAY_MS,
    **extra_aggs: Column,
) -> DataFrame:
    """Deduplicate items per window and key, emitting each in its first micro-batch. Requires update output mode.

    ``extra_aggs`` are computed over the item's rows in that batch. ``dropDuplicates`` would shuffle every row and
    could not identify which one came first.
    """
    return (
        _updated_items(stream, spec, delay_ms, **extra_aggs)
        .where("is_new")
        .select(*spec.member, *extra_aggs)
    )


def start_windowed_distinct_count(
    stream: DataFrame,
    sink: Sink,
    config: RunConfig,
    spec: ReachSpec = HOURLY_AD_REACH,
    delay_ms: int = DEFAULT_DELAY_MS,
) -> StreamingQuery:
    """Emit the exact distinct item count per window and key once, after the batch that closes the window.

    Each item has its own state row, so the items of a hot key are distributed across all executors.
    """
    items = _updated_items(
        stream, spec, delay_ms, latest_ms=F.max(to_epoch_ms(stream, spec.time))
    )
    updates = items.select(
        *spec.cell, "latest_ms", col("is_new").cast("bigint").alias("step")
    )
    return _start_final_aggregation(
        updates, F.sum, col("step").alias(spec.count), sink, config, spec, delay_ms
    )


def start_windowed_aggregate(
    stream: DataFrame,
    agg_expr: Column,
    sink: Sink,
    config: RunConfig,
    spec: ReachSpec,
    delay_ms: int = DEFAULT_DELAY_MS,
) -> StreamingQuery:
    """Emit ``agg_expr``, aliased as ``spec.count``, once per window and key when the window closes."""
    grouped = _with_windows(stream, spec, delay_ms).groupBy("window", *spec.cell)
    versioned = struct(F.max("batch_time").alias("version"), agg_expr.alias("result"))
    updates = grouped.agg(
        F.max(to_epoch_ms(stream, spec.time)).alias("latest_ms"),
        versioned.alias("step"),
    ).drop("window")
    return _start_final_aggregation(
        updates,
        F.max,
        col("step.result").alias(spec.count),
        sink,
        config,
        spec,
        delay_ms,
    )


def _start_final_aggregation(
    updates: DataFrame,
    merge: Callable[[str], Column],
    result: Column,
    sink: Sink,
    config: RunConfig,
    spec: ReachSpec,
    delay_ms: int,
) -> StreamingQuery:
    """Merge the ``step`` values for each window and key across batches, and emit ``result`` when the window closes."""
    state_store = BatchStateStore(config)

    def process_batch(batch: Batch) -> None:
        state = state_store.load(batch)
        watermark = Watermark.of(state, batch.totals.greatest_ms, delay_ms)
        on_time_updates = batch.rows.where(~watermark.had_passed(WINDOW_END)).select(
            *spec.cell, "step"
        )
        with cached(
            state.joined_by(on_time_updates)
            .groupBy(*spec.cell)
            .agg(merge("step").alias("step"))
        ) as aggregates:
            sink.write(
                aggregates.where(watermark.has_passed(WINDOW_END)).select(
                    *spec.cell, result
                ),
                batch.label,
            )
            state_store.save(
                batch,
                aggregates.where(~watermark.has_passed(WINDOW_END)),
                seen_ms=watermark.seen_ms,
            )

    return start_typed(
        updates, process_batch, config, "update", greatest_ms=F.max("latest_ms")
    )


def _updated_items(
    stream: DataFrame, spec: ReachSpec, delay_ms: int, **extra_aggs: Column
) -> DataFrame:
    in_single_batch = F.min("batch_time") == F.max("batch_time")
    items = _with_windows(stream, spec, delay_ms).groupBy("window", *spec.member)
    return items.agg(
        in_single_batch.alias("is_new"),
        *(column.alias(name) for name, column in extra_aggs.items()),
    )


def _with_windows(stream: DataFrame, spec: ReachSpec, delay_ms: int) -> DataFrame:
    watermarked = with_event_time(with_window_end(stream, spec), spec.time, delay_ms)
    return watermarked.withColumns(
        {"window": _state_window(spec.window), "batch_time": current_timestamp()}
    )


def _state_window(window: TumblingWindow) -> Column:
    """Return the Spark window column used to key the aggregation state."""
    start_ms = (window.offset_ms + _SHIFT_MS) % window.size_ms
    return F.window(
        EVENT_TIME,
        f"{window.size_ms} milliseconds",
        startTime=f"{start_ms} milliseconds",
    )
