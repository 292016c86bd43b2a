"""Approximate aggregations using bounded-size sketches. Only the sketches are shuffled, never the input rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from clicktide.functions.epoch import TumblingWindow
from clicktide.operators.distinct import (
    HOURLY_AD_REACH,
    WINDOW_END,
    ReachSpec,
    with_window_end,
)

# Sketch sizes, and the standard errors that they give: 1.2% of a count, 0.8% of a union, 0.02% of a rank.
HLL_LOG_BUCKETS = 13
THETA_LOG_ENTRIES = 14
QUANTILE_SKETCH_SIZE = 16_384

# A group's sketches are merged in two stages using a salt, so that no task receives one from every input partition.
_MERGE_SALT_BUCKETS = 512


def audience_sketch(item: Column | str) -> Column:
    """Aggregate the distinct values of ``item`` into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(_hash_item(item), HLL_LOG_BUCKETS)


def audience_summaries(df: DataFrame, reach: ReachSpec = HOURLY_AD_REACH) -> DataFrame:
    """Build one ``sketch`` of at most 8 KB per window and key."""
    return (
        with_window_end(df, reach)
        .groupBy(*reach.cell)
        .agg(audience_sketch(reach.item).alias("sketch"))
    )


def estimate_rollup(
    summaries: DataFrame, period: TumblingWindow, key: str = "ad_id"
) -> DataFrame:
    """Roll up sketches into an ``estimate`` per longer period and key, per key, per period and overall (null)."""
    merged = hll_union_agg("sketch")
    periods = summaries.groupBy(
        period.end(col(WINDOW_END) - 1).alias(WINDOW_END), key
    ).agg(merged.alias("sketch"))
    return periods.cube(WINDOW_END, key).agg(
        hll_sketch_estimate(merged).alias("estimate")
    )


def estimate_overlap(
    df: DataFrame, top_n: int, key: str = "ad_id", item: str = "dev_id"
) -> DataFrame:
    """Estimate the intersection (``shared``) and union (``combined``) of items for each pair ``key_a < key_b``.

    Only the ``top_n`` keys by row count are compared.
    """
    top_keys = (
        df.groupBy(key).count().orderBy(desc("count"), key).limit(top_n).select(key)
    )
    sketches = (
        df.join(broadcast(top_keys), key, "left_semi")
        .withColumn("lane", _merge_salt())
        .groupBy(key, "lane")
        .agg(theta_sketch_agg(_hash_item(item), THETA_LOG_ENTRIES).alias("sketch"))
        .groupBy(key)
        .agg(theta_union_agg("sketch", THETA_LOG_ENTRIES).alias("sketch"))
        .withColumn("size", theta_sketch_estimate("sketch"))
    )
    # At most ``top_n`` sketches remain at this point, regardless of input size.
    pairs = (
        sketches.agg(
            sort_array(collect_list(struct(key, "size", "sketch"))).alias("all")
        )
        .select("all", posexplode("all").alias("place", "a"))
        .select("a", explode(F.slice("all", col("place") + 2, top_n)).alias("b"))
    )
    return pairs.withColumn(
        "shared", theta_sketch_estimate(theta_intersection("a.sketch", "b.sketch"))
    ).select(
        col("a")[key].alias("key_a"),
        col("b")[key].alias("key_b"),
        "shared",
        (col("a.size") + col("b.size") - col("shared")).alias("combined"),
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, value: Column, permilles: Sequence[int]
) -> DataFrame:
    """Estimate a ``quantile`` (always an observed value) per group and ``permille``, with an exact ``rows`` count."""
    ranks = array(*(lit(permille / 1_000) for permille in permilles))
    merged = call_function(
        "kll_merge_agg_bigint", col("sketch"), lit(QUANTILE_SKETCH_SIZE)
    )
    return (
        df.withColumn("lane", _merge_salt())
        .groupBy(group_col, "lane")
        .agg(
            count("*").alias("rows"),
            kll_sketch_agg_bigint(value, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(group_col)
        .agg(
            F.sum("rows").alias("rows"),
            kll_sketch_get_quantile_bigint(merged, ranks).alias("quantile"),
        )
        .withColumn("permille", lit(list(permilles)))
        .select(group_col, "rows", inline(arrays_zip("permille", "quantile")))
    )


def heavy_hitters(df: DataFrame, item: str, min_share: float) -> DataFrame:
    """Return the items with at least ``min_share`` of all rows, each with an ``estimate`` of its row count.

    The estimate never undercounts, and overcounts by less than half that share. There are therefore no false
    negatives, and no item with under half the share is reported.
    """
    # The frequent-items sketch has an error of at most 3.5 rows per ``max_tracked`` input rows.
    max_tracked = lit(math.ceil(7 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    partial_sketch = call_function("approx_top_k_accumulate", col(item), max_tracked)
    merged = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    return (
        df.withColumn("lane", _merge_salt())
        .groupBy("lane")
        .agg(count("*").alias("rows"), partial_sketch.alias("sketch"))
        # Grouping by a constant gives no row for an empty input, on which the merge would fail.
        .groupBy(lit(True))
        .agg(F.sum("rows").alias("rows"), merged.alias("sketch"))
        .select(
            "rows", inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
        )
        .where(
            col("count") >= col("rows") * lit(str(min_share)).cast("decimal(18, 17)")
        )
        .select(col("item").alias(item), col("count").alias("estimate"))
    )


def _hash_item(item: Column | str) -> Column:
    """Hash ``item`` so that sketches do not skip the empty string, which is a valid device ID."""
    return xxhash64(item)


def _merge_salt() -> Column:
    return spark_partition_id() % _MERGE_SALT_BUCKETS
