"""Exact distinct counts per key and time window, such as the devices that an ad reached each hour.

Every operator first groups by key *and* item. This distributes hot keys across the cluster and leaves small partial
counts for the second aggregation, so no task ever holds a key's full set of items.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
)

from clicktide.functions.epoch import (
    HOURS,
    TumblingWindow,
    to_epoch_ms,
    floor_div,
    saturating_add,
)
from clicktide.operators.timeline import Timeline, row_number
from clicktide.schemas import ARRIVAL_ORDER

WINDOW_END = "window_end_ms"


@dataclass(frozen=True)
class ReachSpec:
    """Settings for counting distinct ``item`` values per ``key`` and ``window`` of ``time``. Columns must be non-null."""

    key: str = "ad_id"
    item: str = "dev_id"
    time: str = "time_ms"
    window: TumblingWindow = HOURS
    count: str = "device_count"

    @property
    def cell(self) -> list[str]:
        """The grouping columns that identify one count."""
        return [WINDOW_END, self.key]

    @property
    def member(self) -> list[str]:
        """The deduplication columns that identify one counted item."""
        return [WINDOW_END, self.key, self.item]


HOURLY_AD_REACH = ReachSpec()


def with_window_end(df: DataFrame, spec: ReachSpec = HOURLY_AD_REACH) -> DataFrame:
    """Add ``window_end_ms``, the exclusive end of each row's window."""
    return df.withColumn(WINDOW_END, spec.window.end(to_epoch_ms(df, spec.time)))


def distinct_in_window(df: DataFrame, spec: ReachSpec = HOURLY_AD_REACH) -> DataFrame:
    """Deduplicate items per window and key."""
    return with_window_end(df, spec).select(*spec.member).distinct()


def windowed_distinct_count(
    df: DataFrame, spec: ReachSpec = HOURLY_AD_REACH
) -> DataFrame:
    """Count distinct items per window and key. Empty windows are omitted."""
    return (
        distinct_in_window(df, spec)
        .groupBy(*spec.cell)
        .agg(F.count("*").alias(spec.count))
    )


def first_in_window(df: DataFrame, spec: ReachSpec = HOURLY_AD_REACH) -> DataFrame:
    """Return the first row to arrive per window, key and item, with the group's row count in ``occurrences``."""
    return (
        with_window_end(df, spec)
        .groupBy(*spec.member)
        .agg(
            F.min(struct(*ARRIVAL_ORDER, spec.time)).alias("first"),
            F.count("*").alias("occurrences"),
        )
        .select(*spec.member, "first.*", "occurrences")
    )


def running_distinct_count(
    df: DataFrame, spec: ReachSpec = HOURLY_AD_REACH
) -> DataFrame:
    """Return each item's first row per window and key, with the running distinct count in arrival order."""
    first_arrivals = first_in_window(df, spec).drop("occurrences")
    timeline = Timeline.of(
        first_arrivals, spec.cell, ARRIVAL_ORDER, like=with_window_end(df, spec)
    )
    return timeline.annotate(**{spec.count: row_number()}).rows


def sliding_distinct_count(
    df: DataFrame, num_windows: int, spec: ReachSpec = HOURLY_AD_REACH
) -> DataFrame:
    """Count distinct items per key over the last ``num_windows`` windows, at every window end with a non-zero count.

    Rows are not replicated across overlapping windows. Instead, each item yields the intervals in which it is counted,
    each interval emits +1 at its start and -1 at its end, and the running sum of these deltas is the count. Both
    window functions see at most one row per time window, regardless of how many rows a key has.
    """
    slide_ms = spec.window.size_ms
    length_ms = num_windows * slide_ms
    # Occurrences within one block of length_ms are too close together for the item to expire between them.
    blocks = (
        with_window_end(df, spec)
        .groupBy(spec.key, spec.item, floor_div(WINDOW_END, length_ms).alias("block"))
        .agg(
            F.min(WINDOW_END).alias("enters"),
            saturating_add(F.max(WINDOW_END), length_ms).alias("leaves"),
        )
    )
    next_start = lead("enters").over(
        Window.partitionBy(spec.key, spec.item).orderBy("block")
    )
    intervals = blocks.withColumn("leaves", least("leaves", next_start))
    deltas = (
        intervals.select(
            spec.key,
            stack(lit(2), "enters", lit(1), "leaves", lit(-1)).alias("at", "change"),
        )
        .groupBy(spec.key, "at")
        .agg(F.sum("change").alias("change"))
    )
    key_window = Window.partitionBy(spec.key).orderBy("at")
    counts = deltas.withColumns(
        {
            spec.count: F.sum("change").over(key_window),
            "until": lead("at").over(key_window),
        }
    )
    window_ends = sequence("at", col("until") - 1, lit(slide_ms))
    return counts.where(col(spec.count) > 0).select(
        explode(window_ends).alias(WINDOW_END), spec.key, spec.count
    )


def cumulative_distinct_count(
    df: DataFrame, spec: ReachSpec = HOURLY_AD_REACH
) -> DataFrame:
    """Count ``new`` and ``returning`` items per window and key, with the key's cumulative total in ``to_date``."""
    first_window = F.min(WINDOW_END).over(Window.partitionBy(spec.key, spec.item))
    return (
        distinct_in_window(df, spec)
        .withColumn("is_new", col(WINDOW_END) == first_window)
        .groupBy(*spec.cell)
        .agg(
            count_if("is_new").alias("new"), count_if(~col("is_new")).alias("returning")
        )
        .withColumn(
            "to_date",
            F.sum("new").over(Window.partitionBy(spec.key).orderBy(WINDOW_END)),
        )
    )


def distinct_count_rollup(
    df: DataFrame, spec: ReachSpec = HOURLY_AD_REACH
) -> DataFrame:
    """Count ``occurrences`` and distinct items over a cube of window and key. Null marks a rolled-up dimension."""
    item_counts = (
        with_window_end(df, spec)
        .groupBy(*spec.member)
        .agg(F.count("*").alias("occurrences"))
    )
    return item_counts.cube(*spec.cell).agg(
        F.sum("occurrences").alias("occurrences"),
        count_distinct(spec.item).alias(spec.count),
    )


def top_keys_per_window(
    df: DataFrame, top_n: int, spec: ReachSpec = HOURLY_AD_REACH
) -> DataFrame:
    """Return each window's ``top_n`` keys by distinct count, with their rank (``place``) and ``share`` of its items."""
    # Spark also applies the rank limit before the shuffle, so windows with many keys stay cheap.
    rank_window = Window.partitionBy(WINDOW_END).orderBy(desc(spec.count), spec.key)
    top_keys = (
        windowed_distinct_count(df, spec)
        .withColumn("place", F.row_number().over(rank_window))
        .where(col("place") <= top_n)
    )
    totals = (
        with_window_end(df, spec)
        .groupBy(WINDOW_END)
        .agg(count_distinct(spec.item).alias("total"))
    )
    return top_keys.join(totals, WINDOW_END).select(
        WINDOW_END,
        "place",
        spec.key,
        spec.count,
        (col(spec.count) / col("total")).alias("share"),
    )


def frequency_distribution(
    df: DataFrame, spec: ReachSpec = HOURLY_AD_REACH
) -> DataFrame:
    """Count the items per key with ``exactly`` and ``at_least`` each ``frequency`` (number of distinct timestamps)."""
    frequency_window = Window.partitionBy(spec.key).orderBy(desc("frequency"))
    return (
        df.groupBy(spec.key, spec.item)
        .agg(count_distinct(spec.time).alias("frequency"))
        .groupBy(spec.key, "frequency")
        .agg(F.count("*").alias("exactly"))
        .withColumn("at_least", F.sum("exactly").over(frequency_window))
    )
