"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clicktide.functions.literals import create_small_dataframe
from clicktide.session import fits_broadcast, get_shuffle_partitions

_KEY = "_lookup_key"
_LANE = "_lookup_lane"
_LANES = "_lookup_lanes"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per key. Both inputs should be cheap to read.

    The lookup table is broadcast if its measured size is small enough. Otherwise hot keys are salted: each gets one
    salt bucket per partition's worth of rows in ``df``, assigned by a hash of ``salt_cols`` (default: all columns),
    and its lookup rows are replicated to every bucket. ``how`` is any join type that drops unmatched lookup rows.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)

    hot_keys = broadcast(_find_hot_keys(df, join_keys))

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return side_df.join(hot_keys, xxhash64(*join_keys) == col(_KEY), "left").fillna(
            {_LANES: 1}
        )

    salted = with_salt_count(df).withColumn(
        _LANE, pmod(xxhash64(*(salt_cols or df.columns)), col(_LANES))
    )
    replicated = with_salt_count(lookup_df).withColumn(
        _LANE, explode(sequence(lit(0), col(_LANES) - 1))
    )
    return (
        salted.drop(_KEY, _LANES)
        .join(replicated.drop(_KEY, _LANES), [*join_keys, _LANE], how)
        .drop(_LANE)
    )


def _find_hot_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return each hot key's hash and salt bucket count. There are always fewer hot keys than shuffle partitions."""
    rows_per_partition = df.count() // get_shuffle_partitions(df.sparkSession) + 1
    hot_keys = (
        df.groupBy(xxhash64(*join_keys))
        .agg(ceil(count("*") / rows_per_partition).alias(_LANES))
        .where(col(_LANES) > 1)
    )
    return create_small_dataframe(
        df.sparkSession, hot_keys.collect(), f"{_KEY} long, {_LANES} long"
    )
