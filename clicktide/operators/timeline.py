"""Ordered window functions that stay parallel under key skew.

``Window.partitionBy(key)`` sends all rows of a key to one task, and an unpartitioned window sends it the whole
table. A ``Timeline`` first samples its input and range-partitions each skewed key into slices of about equal size
along the sort order. The window then runs per key and slice, still with one shuffle. Values that depend on other
slices (the next row, the running maximum, the preceding row count) come from a summary table with one row per slice.

The sample only determines the slice boundaries. Results are exact for any boundaries, and when no key is skewed the
plan is an ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from clicktide.functions.columns import as_column, evaluate_once
from clicktide.session import materialize, get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.clicktide.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 2_000

# Caps the list of slice boundaries and the broadcast table of slice summaries, regardless of input size.
MAX_CUTS = 65_535

# Many small slices balance the partitions, and sort faster than a few large ones.
_SLICES_PER_PARTITION = 32
_SAMPLES_PER_SLICE = 16
_MAX_INLINE_CUTS = 512
_SLICE = "_slice"
_ALL_BEFORE = (Window.unboundedPreceding, -1)
_ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed per slice and then merged.

    ``over`` is applied to ``value`` within a slice, and to the slices' ``summary`` within a key, in reverse order
    if ``backwards``. ``combine`` merges the two results. ``counts_rows`` marks scans that are sensitive to duplicates.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False
    counts_rows: bool = False


def preceding(value: Column | str) -> Scan:
    """Return ``value`` from the key's previous row (lag), or null for its first row."""
    return Scan(
        # The struct distinguishes an adjacent row whose value is null from an adjacent row in another slice.
        struct(as_column(value).alias("value")),
        over=lambda wrapped, window: lag(wrapped).over(window),
        summary=max_by,
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def following(value: Column | str) -> Scan:
    """Return ``value`` from the key's next row (lead), or null for its last row."""
    return replace(preceding(value), summary=min_by, backwards=True)


def max_before(value: Column | str) -> Scan:
    """Return the maximum ``value`` over the key's earlier rows."""
    return _aggregate_scan(value, F.max, _ALL_BEFORE, greatest)


def min_after(value: Column | str) -> Scan:
    """Return the minimum ``value`` over the key's later rows."""
    return replace(_aggregate_scan(value, F.min, _ALL_BEFORE, least), backwards=True)


def row_number() -> Scan:
    """Return the 1-based, 64-bit row number within the key."""
    scan = _aggregate_scan(
        lit(1),
        F.sum,
        _ALL_BEFORE,
        lambda local, carry: zeroifnull(local) + zeroifnull(carry) + 1,
    )
    return replace(scan, counts_rows=True)


def key_total(value: Column | str) -> Scan:
    """Return the sum of ``value`` over all rows of the key."""
    return replace(
        _aggregate_scan(
            value, F.sum, _ALL, lambda local, total: coalesce(total, local)
        ),
        counts_rows=True,
    )


def key_least(value: Column | str) -> Scan:
    """Return the minimum ``value`` over all rows of the key."""
    return _aggregate_scan(value, F.min, _ALL, least)


def _aggregate_scan(
    value: Column | str, agg_func: Callable, frame: tuple[int, int], combine: Callable
) -> Scan:
    return Scan(
        as_column(value),
        over=lambda column, window: agg_func(column).over(window.rowsBetween(*frame)),
        summary=lambda column, _position: agg_func(column),
        combine=combine,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and sorted within it. Create with ``Timeline.of``; chained steps share one shuffle."""

    _sliced: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _has_copies: bool
    _key_is_cut: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        copies: bool = False,
        like: DataFrame | None = None,
        size: int | None = None,
    ) -> Timeline:
        """Plan the slices, which triggers a count and a sample of the key and order columns.

        ``keys`` may be empty. Together with ``order_by`` they must uniquely identify a row. With ``copies``, rows that
        match on those columns are treated as duplicates and counted once. If ``df`` is expensive to compute, ``like``
        can supply a cheaper DataFrame with a similar distribution of those columns to sample instead. Pass an
        approximate row count as ``size`` to skip the count.
        """
        keys, order_by = tuple(keys), tuple(order_by)
        bounds = _sample_slice_boundaries(
            df if like is None else like, keys, order_by, size
        )
        if not bounds:
            return cls(df, keys, order_by, copies)
        if copies and len(set(bounds)) < len(bounds):
            # Duplicates of one row fill whole slices. No boundary can split them, so deduplicate before the shuffle.
            df = df.dropDuplicates([*keys, *order_by])
            copies = False
        sliced = _with_slice_id(
            df, struct(*keys, *order_by), [bound.position for bound in bounds]
        )
        return cls(
            sliced,
            keys,
            order_by,
            copies,
            _key_hash(keys).isin(sorted({bound.key_hash for bound in bounds})),
        )

    @property
    def rows(self) -> DataFrame:
        return self._without_copies()._sliced.drop(_SLICE)

    def where(self, condition: Column) -> Timeline:
        return replace(self, _sliced=self._sliced.where(condition))

    def annotate(self, **scans: Scan) -> Timeline:
        """Add one column for each scan."""
        directions = {scan.backwards for scan in scans.values()}
        if self._has_copies and (
            len(directions) > 1 or any(scan.counts_rows for scan in scans.values())
        ):
            return self._without_copies().annotate(**scans)

        local = {
            name: scan.over(scan.value, self._window(scan.backwards))
            for name, scan in scans.items()
        }
        if self._has_copies:
            # The first occurrence in scan order is unaffected by its duplicates, so one pass can scan and deduplicate.
            position = struct(*self._order)
            is_duplicate = position.eqNullSafe(
                lag(position).over(self._window(any(directions)))
            )
            df = self._sliced.withColumns({**local, "_is_copy": is_duplicate}).where(
                ~col("_is_copy")
            )
        else:
            df = self._sliced.withColumns(local)

        carry = dict.fromkeys(scans, lit(None))
        if scans and self._key_is_cut is not None:
            same_slice = [
                col(name).eqNullSafe(col("_group")[name]) for name in self._groups
            ]
            summaries = self._other_slices(scans)
            # The row count is bounded, but variable-width columns are not, so Spark decides whether to broadcast those.
            df = df.join(
                (
                    broadcast(summaries)
                    if _is_fixed_width(summaries.schema)
                    else summaries
                ),
                same_slice,
                "left",
            )
            carry = {name: col("_others")[name] for name in scans}
        df = df.withColumns(
            {name: scan.combine(col(name), carry[name]) for name, scan in scans.items()}
        )
        return replace(
            self, _sliced=df.drop("_is_copy", "_group", "_others"), _has_copies=False
        )

    @property
    def _groups(self) -> tuple[str, ...]:
        return self._keys if self._key_is_cut is None else (*self._keys, _SLICE)

    def _window(self, backwards: bool) -> WindowSpec:
        return _window(self._groups, self._order, backwards)

    def _without_copies(self) -> Timeline:
        return self.annotate() if self._has_copies else self

    def _other_slices(self, scans: Mapping[str, Scan]) -> DataFrame:
        """Compute the values carried into each slice of a skewed key from its others: at most two rows per boundary."""
        position = struct(*self._order)
        local = struct(
            *(
                scan.summary(scan.value, position).alias(name)
                for name, scan in scans.items()
            )
        )
        summaries = (
            self._sliced.where(self._key_is_cut)
            .groupBy(*self._groups)
            .agg(local.alias("_own"))
        )
        carry = (
            scan.over(
                col("_own")[name], _window(self._keys, [_SLICE], scan.backwards)
            ).alias(name)
            for name, scan in scans.items()
        )
        return summaries.select(
            struct(*self._groups).alias("_group"), struct(*carry).alias("_others")
        )


def _window(
    keys: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(desc(name) if backwards else asc(name) for name in order_by)
    )


def _is_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_fixed_width(field.dataType) for field in data_type)
    return isinstance(
        data_type, (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _with_slice_id(
    df: DataFrame, position: Column, bounds_json: Sequence[str]
) -> DataFrame:
    """Add the slice ID (number of boundaries at or before the row) by binary search, with one projection per bit."""
    bounds_type = ArrayType(df.select(position).schema[0].dataType)
    bounds = sort_array(from_json(lit(f"[{','.join(bounds_json)}]"), bounds_type))
    if len(bounds_json) > _MAX_INLINE_CUTS:
        # A large literal would be printed and serialized at every step; a scalar subquery result is one block of bytes.
        bounds = materialize(
            df.sparkSession.range(0, 1, numPartitions=1).select(bounds.alias("cuts"))
        ).scalar()
    slice_id = col("_passed")
    df = df.withColumns({"_position": position, "_passed": lit(0)})
    for bit in reversed(range(len(bounds_json).bit_length())):
        in_upper_half = get(bounds, slice_id + (2**bit - 1)) <= col("_position")
        df = df.withColumn(
            "_passed", when(in_upper_half, slice_id + 2**bit).otherwise(slice_id)
        )
    return evaluate_once(df, **{_SLICE: slice_id}).drop("_position", "_passed")


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int | None
) -> list[Row]:
    """Sample boundaries (``key_hash``, JSON ``position``) for keys that would fill over half a shuffle partition."""
    spark = df.sparkSession
    positions = df.select(*keys, *order_by)
    row_count = positions.count() if size is None else size
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    num_slices = min(
        row_count // min_slice_rows,
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark),
        MAX_CUTS,
    )
    if num_slices < 2:
        return []
    step = min(_SAMPLES_PER_SLICE, row_count // num_slices)
    skew_threshold = step * max(2, num_slices // (2 * get_shuffle_partitions(spark)))
    return (
        positions.sample(fraction=num_slices * step / row_count, seed=0)
        .groupBy(_key_hash(keys).alias("key_hash"))
        .agg(sort_array(collect_list(struct(*keys, *order_by))).alias("sample"))
        .where(F.size("sample") >= skew_threshold)
        .select(
            "key_hash",
            explode(F.filter("sample", lambda _, i: (i > 0) & (i % step == 0))).alias(
                "cut"
            ),
        )
        .select("key_hash", to_json("cut").alias("position"))
        .take(MAX_CUTS)
    )
