"""Per-row watermarks and late data detection.

A row's watermark is the maximum event time of the rows that arrived before it, minus an allowed delay. A window
closes when the watermark passes its end, and a row is late if its window has closed. Spark's built-in watermark
advances once per micro-batch; this one gives the same result regardless of batch boundaries.

Inputs need ``arrival_ms`` and ``seq``, and event times in epoch milliseconds. Duplicate rows are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from clicktide.functions.epoch import (
    EARLIEST_MS,
    LATEST_MS,
    MINUTE_MS,
    saturating_subtract,
    elapsed,
)
from clicktide.operators.distinct import (
    HOURLY_AD_REACH,
    WINDOW_END,
    ReachSpec,
    with_window_end,
)
from clicktide.operators.timeline import Timeline, max_before, min_after
from clicktide.schemas import ARRIVAL_ORDER
from clicktide.session import broadcast_if_small, materialize

DEFAULT_DELAY_MS = MINUTE_MS


def with_high_water_mark(
    df: DataFrame,
    time_col: str = "time_ms",
    per: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Add ``high_water_ms``, the maximum event time of the rows that arrived earlier; null for the first row."""
    timeline = Timeline.of(df, per, ARRIVAL_ORDER, copies=True, size=size)
    return timeline.annotate(high_water_ms=max_before(time_col)).rows


def out_of_order(df: DataFrame, time_col: str = "time_ms") -> DataFrame:
    """Return the rows whose event time is below the high-water mark on arrival, with the lag in ``behind_ms``."""
    out_of_order_df = with_high_water_mark(df, time_col).where(
        col(time_col) < col("high_water_ms")
    )
    return out_of_order_df.withColumn(
        "behind_ms", elapsed(time_col, "high_water_ms")
    ).drop("high_water_ms")


def mark_late(
    df: DataFrame,
    spec: ReachSpec = HOURLY_AD_REACH,
    delay_ms: int = DEFAULT_DELAY_MS,
    prior_max_ms: int | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add ``window_end_ms``, ``watermark_ms`` and ``late``. ``prior_max_ms`` is the maximum time in earlier batches."""
    high_water_mark = greatest("high_water_ms", lit(prior_max_ms).cast("bigint"))
    return (
        with_window_end(with_high_water_mark(df, spec.time, size=size), spec)
        .withColumn("watermark_ms", saturating_subtract(high_water_mark, delay_ms))
        .withColumn("late", _is_window_closed(col("watermark_ms")))
        .drop("high_water_ms")
    )


def split_late(
    df: DataFrame, spec: ReachSpec = HOURLY_AD_REACH, delay_ms: int = DEFAULT_DELAY_MS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into on-time and late rows. Unlike ``mark_late``, this does not sort or deduplicate them."""
    joined = with_window_end(df, spec).join(
        _closing_rows(df, spec, [delay_ms]), WINDOW_END
    )
    return joined.where(~_arrived_after_close()).select(*df.columns), joined.where(
        _arrived_after_close()
    ).select(*df.columns)


def late_by_slowest_shard(
    df: DataFrame, spec: ReachSpec = HOURLY_AD_REACH, delay_ms: int = DEFAULT_DELAY_MS
) -> DataFrame:
    """Return the late rows, with ``watermark_ms``, using the minimum of the per-shard watermarks.

    A shard's progress never decreases, so at any moment it equals the minimum progress seen by the shard's later rows
    on arrival, or its final progress if it has no later rows. A single running minimum over all later rows therefore
    gives the slowest shard's progress, at a cost independent of the number of shards.
    """
    min_final_progress = (
        df.groupBy("shard")
        .agg(F.max(spec.time).alias("last"))
        .agg(F.min("last"))
        .scalar()
    )
    progress = col("progress_ms")
    shard_progress = with_window_end(
        with_high_water_mark(df, spec.time, per=["shard"]), spec
    ).withColumn("progress_ms", coalesce("high_water_ms", lit(EARLIEST_MS)))
    # Only rows that advance their shard's progress, or are late within their own shard, affect the result.
    candidates = materialize(
        shard_progress.where(
            (col(spec.time) > progress)
            | _is_window_closed(saturating_subtract(progress, delay_ms))
        )
    )
    return (
        Timeline.of(candidates, [], ARRIVAL_ORDER)
        .annotate(later_progress_ms=min_after(progress))
        .rows.withColumn(
            "watermark_ms",
            saturating_subtract(
                least(progress, "later_progress_ms", min_final_progress), delay_ms
            ),
        )
        .where(_is_window_closed(col("watermark_ms")))
        .select(*df.columns, WINDOW_END, "watermark_ms")
    )


def window_closings(
    df: DataFrame, spec: ReachSpec = HOURLY_AD_REACH, delay_ms: int = DEFAULT_DELAY_MS
) -> DataFrame:
    """Return the ``on_time`` and ``late`` row counts of each non-empty window, and the row that closed it.

    ``closing_seq`` identifies that row and ``wait_ms`` is how long after the window's end it arrived. Both are null
    for a window that never closes.
    """
    closings = _closing_rows(df, spec, [delay_ms])
    closing = col("closings")[0]
    return (
        with_window_end(df, spec)
        .select(WINDOW_END, *ARRIVAL_ORDER)
        .distinct()
        .join(closings, WINDOW_END)
        .groupBy(
            WINDOW_END,
            closing.seq.alias("closing_seq"),
            elapsed(WINDOW_END, closing.arrival_ms).alias("wait_ms"),
        )
        .agg(
            count_if(~_arrived_after_close()).alias("on_time"),
            count_if(_arrived_after_close()).alias("late"),
        )
    )


def losses_to_lateness(
    df: DataFrame, spec: ReachSpec = HOURLY_AD_REACH, delay_ms: int = DEFAULT_DELAY_MS
) -> DataFrame:
    """Count items seen on time (``counted``) and only late (``lost``) for each window and key with ``late_rows``."""
    return (
        _aggregate_lateness_per_item(df, spec, [delay_ms])
        .groupBy(*spec.cell)
        .agg(
            F.sum(col("late_rows")[0]).alias("late_rows"),
            count_if(~col("is_lost")[0]).alias("counted"),
            count_if(col("is_lost")[0]).alias("lost"),
        )
        .where(col("late_rows") > 0)
    )


def delay_sweep(
    df: DataFrame, delays_ms: Sequence[int], spec: ReachSpec = HOURLY_AD_REACH
) -> DataFrame:
    """Count ``late_rows`` and items ``lost`` from their windows for each ``delay_ms``. All delays share one shuffle."""
    delay_metrics = (
        struct(
            lit(delay).cast("bigint").alias("delay_ms"),
            zeroifnull(F.sum(col("late_rows")[i])).alias("late_rows"),
            count_if(col("is_lost")[i]).alias("lost"),
        )
        for i, delay in enumerate(delays_ms)
    )
    return (
        _aggregate_lateness_per_item(df, spec, delays_ms)
        .agg(array(*delay_metrics).alias("all"))
        .select(inline("all"))
    )


def with_closing_time(
    windowed_df: DataFrame, events: DataFrame, spec: ReachSpec, delay_ms: int
) -> DataFrame:
    """Add ``closed_ms``, the arrival time of the first event to close each window, even if the window has no events."""
    # Add a sentinel row for each window. Sentinels arrive last, so they never close a window ahead of a real event.
    sentinels = windowed_df.select(
        saturating_subtract(WINDOW_END, 1), lit(LATEST_MS), lit(LATEST_MS)
    )
    closings = _closing_rows(
        events.select(spec.time, *ARRIVAL_ORDER).union(sentinels), spec, [delay_ms]
    )
    return (
        windowed_df.join(closings, WINDOW_END)
        .withColumn("closed_ms", col("closings")[0].arrival_ms)
        .drop("closings")
    )


def _closing_rows(
    df: DataFrame, spec: ReachSpec, delays_ms: Sequence[int]
) -> DataFrame:
    """Return ``closings`` per window: for each delay, the first arrival with an event time past window end + delay.

    Joining this small lookup table identifies late rows without sorting or shuffling them.
    """
    first_open_windows = array(
        *(
            spec.window.end(saturating_subtract(spec.time, delay + 1))
            for delay in delays_ms
        )
    )
    first_arrivals = (
        with_window_end(df, spec)
        .groupBy(WINDOW_END, first_open_windows.alias("first_open"))
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("arrival"))
    )
    # A row closes all windows before the first one it leaves open. Record it there; earlier windows look ahead for it.
    closing_cols = {
        f"closer_{i}": when(col("first_open")[i] == col("at"), col("arrival"))
        for i in range(len(delays_ms))
    }
    windows = materialize(
        first_arrivals.withColumn(
            "at", explode(array_append("first_open", col(WINDOW_END)))
        )
        .groupBy(col("at").alias(WINDOW_END))
        .agg(*(F.min(expr).alias(name) for name, expr in closing_cols.items()))
    )
    closings = (
        Timeline.of(windows, [], [WINDOW_END])
        .annotate(**{name: min_after(name) for name in closing_cols})
        .rows
    )
    return broadcast_if_small(
        closings.select(WINDOW_END, array(*closing_cols).alias("closings"))
    )


def _aggregate_lateness_per_item(
    df: DataFrame, spec: ReachSpec, delays_ms: Sequence[int]
) -> DataFrame:
    """Return ``late_rows`` and ``is_lost`` per window, key and item, as arrays with one element per delay."""
    is_late = [_arrived_after_close(i) for i in range(len(delays_ms))]
    is_ever_late = is_late[list(delays_ms).index(min(delays_ms))]
    joined = with_window_end(df, spec).join(
        _closing_rows(df, spec, delays_ms), WINDOW_END
    )
    joined = joined.select(
        *spec.member,
        "seq",
        array(*is_late).alias("late"),
        is_ever_late.alias("is_ever_late"),
    )
    # Only late rows are counted, so only that small subset needs deduplicating.
    deduplicated = (
        joined.where("is_ever_late")
        .distinct()
        .unionByName(joined.where(~col("is_ever_late")))
    )
    late_flags = [col("late")[i] for i in range(len(delays_ms))]
    return deduplicated.groupBy(*spec.member).agg(
        array(*map(count_if, late_flags)).alias("late_rows"),
        array(*map(bool_and, late_flags)).alias("is_lost"),
    )


def _arrived_after_close(delay_index: int = 0) -> Column:
    return coalesce(struct(*ARRIVAL_ORDER) > col("closings")[delay_index], lit(False))


def _is_window_closed(watermark: Column) -> Column:
    return coalesce(watermark > col(WINDOW_END), lit(False))
