"""Sharding by histogram sort (Kalé and Krishnan, 1993): key-ordered shards of near-equal size, with one shuffle."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType

from clicktide.functions.columns import as_column
from clicktide.functions.literals import array_literal
from clicktide.session import ScratchSpace, get_shuffle_partitions

PROBE_BITS = 6
_MIN_LONG = -(1 << 63)


class HistogramBin(NamedTuple):
    """Statistics for the rows between two adjacent probes: each key's min and max, and exact byte and row counts."""

    low: list[int]
    high: list[int]
    bytes: int
    rows: int


def shard_by_bytes(
    df: DataFrame,
    keys: Sequence[Column | str],
    size_col: Column | str,
    shards: int,
    tolerance: float = 0.005,
) -> DataFrame:
    """Sort ``df`` by the integer ``keys`` and add a zero-based ``shard`` and a consecutive zero-based ``slot`` in it.

    Each shard's starting byte offset differs from the ideal by at most ``tolerance`` times the shard size, or else by
    half the bytes of one key, since rows with equal keys are never split. Put a hash first to randomise the corpus
    order or co-locate duplicates, and a unique id last, so that a group of any size can be split.

    Only keys and sizes are read to find the split points. The rows are then shuffled once, into roughly task-sized
    range partitions, regardless of shard size.

    Null keys sort first, a null size counts as 0, and rows with equal keys get adjacent slots. Shards may be empty if
    there are few rows. Existing ``shard`` and ``slot`` columns are replaced, and empty input gives empty output.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive and tolerance must not be negative")
    sort_key = array(
        *(coalesce(as_column(key).cast("long"), lit(_MIN_LONG)) for key in keys)
    ).alias("key")
    num_tasks = max(shards, get_shuffle_partitions(df.sparkSession))
    with ScratchSpace(df.sparkSession) as scratch:
        sizes_df = scratch.table(
            df.select(
                sort_key,
                coalesce(as_column(size_col).cast("long"), lit(0)).alias("bytes"),
            )
        )
        bins = build_histogram(sizes_df, len(keys), shards, tolerance, num_tasks)

    lower_bounds, shard_ids, slot_offsets = (
        zip(*_build_partition_ranges(bins, shards, num_tasks)) if bins else ([], [], [])
    )
    data_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    binned_df = _with_bin_index(
        df.select(
            sort_key, struct(*(df[f"`{name}`"] for name in data_columns)).alias("row")
        ),
        lower_bounds,
    )
    rank = row_number().over(
        Window.partitionBy("cell").orderBy(*(col("key")[i] for i in range(len(keys))))
    )
    return binned_df.repartitionById(max(len(lower_bounds), 1), "cell").select(
        "row.*",
        get(array_literal(shard_ids, IntegerType()), "cell").alias("shard"),
        (get(array_literal(slot_offsets, LongType()), "cell") + rank - 1).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, each file sorted by ``slot``, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def build_histogram(
    sizes_df: DataFrame, num_keys: int, shards: int, tolerance: float, num_tasks: int
) -> list[HistogramBin]:
    """Refine a ``(key, bytes)`` histogram until every ideal split point is near a bin edge and each bin fits a task.

    Each pass splits at most ``shards + num_tasks`` bins into ``2 ** PROBE_BITS`` parts each. The number of bins
    therefore depends on those settings and on the key width, not on the number of rows.
    """
    bins = _count(sizes_df.groupBy(lit("all")), num_keys)
    while bins_to_split := _find_bins_to_split(bins, shards, tolerance, num_tasks):
        probes = [
            _probe_spacing(hist_bin) if index in bins_to_split else None
            for index, hist_bin in enumerate(bins)
        ]
        probe = get(array_literal(probes, ArrayType(IntegerType())), "cell")
        binned_df = _with_bin_index(
            sizes_df, [hist_bin.low for hist_bin in bins]
        ).withColumn("probe", probe)
        bins = _count(
            binned_df.groupBy("cell", expr("shiftright(key[probe[0]], probe[1])")),
            num_keys,
        )
    return bins


def _count(grouped_data, num_keys: int) -> list[HistogramBin]:
    key_columns = [col("key")[index] for index in range(num_keys)]
    low = array(*map(F.min, key_columns))
    high = array(*map(F.max, key_columns))
    return sorted(
        HistogramBin(*row[-4:])
        for row in grouped_data.agg(low, high, F.sum("bytes"), count("*")).collect()
    )


def _probe_spacing(hist_bin: HistogramBin) -> tuple[int, int]:
    """Return the index of the first key that varies within the bin, and the log2 of its probe spacing."""
    index = next(
        index
        for index, (low, high) in enumerate(zip(hist_bin.low, hist_bin.high))
        if low != high
    )
    return index, max(
        0, (hist_bin.high[index] - hist_bin.low[index]).bit_length() - PROBE_BITS
    )


def _find_bins_to_split(
    bins: list[HistogramBin], shards: int, tolerance: float, num_tasks: int
) -> set[int]:
    """Return the indices of splittable bins that contain an unresolved split point or are too large for one task."""
    byte_offsets = [0, *accumulate(hist_bin.bytes for hist_bin in bins)]
    total_bytes = byte_offsets[-1]
    candidates = {
        index
        for index, hist_bin in enumerate(bins)
        if hist_bin.bytes * num_tasks > total_bytes
    }
    for target in _ideal_split_offsets(total_bytes, shards):
        if (
            abs(byte_offsets[_nearest_index(byte_offsets, target)] - target)
            > tolerance * total_bytes / shards
        ):
            candidates.add(bisect_right(byte_offsets, target) - 1)
    return {index for index in candidates if bins[index].low != bins[index].high}


def _ideal_split_offsets(total_bytes: int, shards: int) -> list[float]:
    return [total_bytes * shard / shards for shard in range(1, shards)]


def _nearest_index(sorted_values: list[int], target: float) -> int:
    upper_index = bisect_left(sorted_values, target)
    return min(
        max(upper_index - 1, 0),
        upper_index,
        key=lambda index: abs(sorted_values[index] - target),
    )


def _build_partition_ranges(
    bins: list[HistogramBin], shards: int, num_tasks: int
) -> list[tuple[list[int], int, int]]:
    """Merge bins into range partitions and return each partition's lower bound, shard and first slot."""
    byte_offsets = [0, *accumulate(hist_bin.bytes for hist_bin in bins)]
    split_indices = [
        _nearest_index(byte_offsets, target)
        for target in _ideal_split_offsets(byte_offsets[-1], shards)
    ]
    ranges, row_counts = {}, [0] * shards
    for index, hist_bin in enumerate(bins):
        shard = bisect_right(split_indices, index)
        ranges.setdefault(
            (shard, byte_offsets[index] * num_tasks // (byte_offsets[-1] + 1)),
            (hist_bin.low, shard, row_counts[shard]),
        )
        row_counts[shard] += hist_bin.rows
    return list(ranges.values())


def _with_bin_index(df: DataFrame, lower_bounds: Sequence[list[int]]) -> DataFrame:
    """Add a ``cell`` column with the index of the last lower bound <= the row's key, found by binary search."""
    bounds = array_literal(lower_bounds, ArrayType(LongType()))
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))],
        IntegerType(),
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= col("key"), index + step).otherwise(
            index
        )

    return df.withColumn("cell", aggregate(steps, lit(0), advance_index))
