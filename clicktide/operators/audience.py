"""Exact audience overlap and coverage. An audience is the set of items (devices) seen with a key (an ad)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
)

from clicktide.functions.literals import array_literal, create_small_dataframe
from clicktide.operators.timeline import Timeline, key_total, row_number
from clicktide.session import cached, materialize, get_shuffle_partitions


def audience_overlap(
    df: DataFrame, key: str = "ad_id", item: str = "dev_id", tile: int = 256
) -> DataFrame:
    """Return the ``shared`` item count and ``jaccard`` similarity of each overlapping key pair ``key_a < key_b``.

    This is a tiled product of the sparse item-by-key matrix with its transpose. Each item's keys are split into
    blocks of at most ``tile`` keys, and each block pair becomes a separate row, so an item with very many keys is
    distributed across the cluster. Each task pre-aggregates its tiles before the next shuffle.
    """
    members = df.select(col(key).alias("key"), col(item).alias("item"))
    blocks = materialize(
        Timeline.of(members, ["item"], ["key"], copies=True)
        .annotate(place=row_number(), keys_of_item=key_total(lit(1)))
        .rows.withColumns(
            {
                "block": ceil(col("place") / tile),
                "blocks": ceil(col("keys_of_item") / tile),
            }
        )
        .groupBy("item", "block", "blocks")
        .agg(sort_array(collect_list("key")).alias("keys"))
    )
    diagonal_pairs = blocks.select(
        "keys", posexplode("keys").alias("place", "key_a")
    ).select("key_a", explode(F.slice("keys", col("place") + 2, tile)).alias("key_b"))
    left_blocks = blocks.where(col("block") < col("blocks")).select(
        "item",
        "block",
        "keys",
        explode(sequence(col("block") + 1, "blocks")).alias("other"),
    )
    right_blocks = (
        blocks.where(col("block") > 1)
        .withColumnsRenamed({"block": "other", "keys": "other_keys"})
        .select(
            "item",
            "other",
            "other_keys",
            explode(sequence(lit(1), col("other") - 1)).alias("block"),
        )
    )
    # Use a fixed partition count, because AQE would coalesce tiles that are only small until they are exploded.
    join_keys = ["item", "block", "other"]
    num_partitions = get_shuffle_partitions(df.sparkSession)
    off_diagonal_pairs = (
        left_blocks.repartition(num_partitions, *join_keys)
        .join(
            right_blocks.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
        )
        .select(explode("keys").alias("key_a"), "other_keys")
        .select("key_a", explode("other_keys").alias("key_b"))
    )
    overlaps = (
        diagonal_pairs.unionByName(off_diagonal_pairs)
        .groupBy("key_a", "key_b")
        .agg(count("*").alias("shared"))
    )
    audience_sizes = blocks.select(explode("keys").alias("key")).groupBy("key").count()
    for side in ("a", "b"):
        overlaps = overlaps.join(
            audience_sizes.toDF(f"key_{side}", f"size_{side}"), f"key_{side}"
        )
    union_size = col("size_a") + col("size_b") - col("shared")
    return overlaps.select(
        "key_a", "key_b", "shared", (col("shared") / union_size).alias("jaccard")
    )


def greedy_coverage(
    df: DataFrame,
    max_picks: int,
    key: str = "ad_id",
    item: str = "dev_id",
    shortlist: int = 64,
) -> DataFrame:
    """Greedily select keys by the number of uncovered items each adds, breaking ties by lowest key.

    Returns ``pick_no``, the key, its marginal gain (``added``) and the running ``total``. A key's gain never
    increases, so after one full count, picks are made from the top ``shortlist`` candidates for as long as they beat
    the best excluded key (Minoux's lazy greedy algorithm). The result matches a full recount before every pick, but
    usually needs only one.
    """
    uncovered = materialize(
        df.select(col(key).alias("key"), col(item).alias("item")).distinct()
    )
    picks: list[Row] = []
    while top_keys := _rank_by_gain(uncovered.withColumn("items", lit(1))).take(
        shortlist + 1
    ):
        picks += _iter_guaranteed_picks(
            uncovered,
            top_keys[:shortlist],
            top_keys[shortlist:],
            max_picks - len(picks),
        )
        if len(picks) == max_picks:
            break
        covered = uncovered.where(col("key").isin([pick.key for pick in picks])).select(
            "item"
        )
        uncovered = materialize(uncovered.join(covered, "item", "left_anti"))
    totals = accumulate(pick.gain for pick in picks)
    result = [
        (pick_no, pick.key, pick.gain, total)
        for pick_no, (pick, total) in enumerate(zip(picks, totals), 1)
    ]
    key_type = df.schema[key].dataType.simpleString()
    return create_small_dataframe(
        df.sparkSession,
        result,
        f"pick_no int, {key} {key_type}, added bigint, total bigint",
    )


def _iter_guaranteed_picks(
    uncovered: DataFrame, candidates: list[Row], excluded: list[Row], max_picks: int
) -> Iterator[Row]:
    """Yield greedy picks from ``candidates``, stopping once a key outside the shortlist could rank higher."""
    key_set_counts = (
        uncovered.where(col("key").isin([candidate.key for candidate in candidates]))
        .groupBy("item")
        .agg(sort_array(collect_list("key")).alias("keys"))
        .groupBy("keys")
        .agg(count("*").alias("items"))
    )
    picked_keys: list = []
    with cached(key_set_counts):
        while len(picked_keys) < max_picks:
            is_covered = arrays_overlap(
                "keys", array_literal(picked_keys, uncovered.schema["key"].dataType)
            )
            remaining = key_set_counts.where(~is_covered).select(
                explode("keys").alias("key"), "items"
            )
            best = _rank_by_gain(remaining).first() if picked_keys else candidates[0]
            if best is None or any(
                (-other.gain, other.key) < (-best.gain, best.key) for other in excluded
            ):
                return
            picked_keys.append(best.key)
            yield best


def _rank_by_gain(item_counts: DataFrame) -> DataFrame:
    return (
        item_counts.groupBy("key")
        .agg(F.sum("items").alias("gain"))
        .orderBy(desc("gain"), "key")
    )
