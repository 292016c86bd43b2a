"""Find items (devices) that act in lockstep: on the same key (ad) in the same tick, for three different keys.

Rows are bucketed by (key, tick). A self-join on every bucket would be quadratic, so each item is linked using
whichever of two exact strategies is cheaper for it:

* By signature: each triple of the item's buckets is a signature, and items that share a signature are linked. The
  cost is independent of bucket size, so this suits a typical item in a very large bucket.
* By lookup: the item is joined to the other items in its buckets. This suits a very active item in small buckets.

For any linked pair, either both items use signatures or one finds the other by lookup, so the groups are complete.

A large group that co-occurs often is expensive under both strategies, but easy to detect. In that case a pre-pass
with a few signatures per item connects most of it. Its members then only need to be matched with items outside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clicktide.functions.epoch import SECOND_MS, floor_div
from clicktide.operators.components import connected_components
from clicktide.operators.joins import lookup_join
from clicktide.operators.timeline import (
    Timeline,
    following,
    key_least,
    key_total,
    preceding,
)
from clicktide.session import materialize

_SIGNATURE = ("first", "second", "third")

# Items in more buckets than this always use lookups, which bounds the list collected to build signatures.
_MAX_SIGNED_MOMENTS = 512

# The lookup join salts each bucket into parts of about this size, to spread it across tasks.
_CROWD_PART = 4_096

# Above this average number of signatures and lookups per row, the grouping pre-pass is worth its cost.
_MAX_WORK_PER_ROW = 64


def lockstep_groups(
    df: DataFrame,
    key: str = "ad_id",
    item: str = "dev_id",
    time: str = "time_ms",
    tick_ms: int = SECOND_MS,
) -> DataFrame:
    """Return each linked item with its ``group_id`` (the smallest item in its group) and ``group_size``."""
    activity = df.select(
        col(key).alias("key"),
        floor_div(time, tick_ms).alias("tick"),
        col(item).alias("item"),
    )
    bucketed = (
        Timeline.of(activity, ["key", "tick"], ["item"], copies=True)
        .annotate(crowd=key_total(lit(1)))
        .rows
    )
    candidates = _choose_link_strategy(
        bucketed.withColumns({"bloc": lit(0), "in_bloc": lit(False)})
    )
    edges = []
    if (candidates.agg(avg("work")).first()[0] or 0) > _MAX_WORK_PER_ROW:
        seed_groups = connected_components(
            _links_by_signature(_adjacent_signatures(candidates))
        )
        edges.append(
            seed_groups.where(col("node") != col("least")).select("node", "least")
        )
        candidates = _choose_link_strategy(
            _with_dominant_group(candidates, seed_groups)
        )
    edges += [
        _links_by_signature(_all_signatures(candidates.where("signs"))),
        _links_by_lookup(candidates),
    ]
    return connected_components(reduce(DataFrame.union, edges).toDF("a", "b")).toDF(
        item, "group_id", "group_size"
    )


def count_distinct_actors(
    df: DataFrame, groups: DataFrame, key: str = "ad_id", item: str = "dev_id"
) -> DataFrame:
    """Count distinct ``items``, ``grouped`` items and ``actors`` (where a whole group counts once) per key."""
    actors = count_if(col("group_id").isNull()) + count_distinct("group_id")
    per_key = lookup_join(
        df.select(key, item).distinct(), groups, item, "left"
    ).groupBy(key)
    return per_key.agg(
        count("*").alias("items"),
        count("group_id").alias("grouped"),
        actors.alias("actors"),
    )


def _choose_link_strategy(bucketed: DataFrame) -> DataFrame:
    """Filter to link candidates, and set ``signs`` for the items that should use signatures instead of lookups.

    A row is kept if its bucket has items not yet linked to its own, and the item has such rows for enough keys.
    ``crowd`` is the bucket size, ``bloc`` counts its items known to share one group, and ``in_bloc`` flags them.
    """
    unlinked = col("crowd") - when(col("in_bloc"), col("bloc")).otherwise(1)
    is_new_key = ~col("key").eqNullSafe(col("previous_key"))
    num_buckets = col("moments").cast("double")
    num_triples = num_buckets * (num_buckets - 1) * (num_buckets - 2) / 6
    use_signatures = (num_triples < col("lookups")) & (
        num_buckets <= _MAX_SIGNED_MOMENTS
    )
    cost = when(use_signatures, num_triples).otherwise(col("lookups")) / num_buckets
    return materialize(
        Timeline.of(
            materialize(bucketed.where(unlinked > 0)), ["item"], ["key", "tick"]
        )
        .annotate(previous_key=preceding("key"))
        .annotate(
            keys=key_total(is_new_key.cast("int")),
            moments=key_total(lit(1)),
            lookups=key_total(unlinked),
        )
        .rows.where(col("keys") >= len(_SIGNATURE))
        .select(
            "key",
            "tick",
            "item",
            "crowd",
            "bloc",
            "in_bloc",
            use_signatures.alias("signs"),
            cost.alias("work"),
        )
    )


def _with_dominant_group(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the size (``bloc``) and membership flag (``in_bloc``) of the largest known group in each bucket."""
    grouped = lookup_join(
        candidates, groups.withColumnRenamed("node", "item"), "item", "left"
    ).select("key", "tick", "item", coalesce("least", "item").alias("group"))
    counted = (
        Timeline.of(grouped, ["key", "tick", "group"], ["item"])
        .annotate(members=key_total(lit(1)))
        .rows
    )
    largest_first = struct((-col("members")).alias("minus_members"), "group")
    return (
        Timeline.of(materialize(counted), ["key", "tick"], ["item"])
        .annotate(crowd=key_total(lit(1)), largest=key_least(largest_first))
        .rows.withColumns(
            {
                "bloc": -col("largest.minus_members"),
                "in_bloc": expr("group = largest.group"),
            }
        )
        .select("key", "tick", "item", "crowd", "bloc", "in_bloc")
    )


def _all_signatures(candidates: DataFrame) -> DataFrame:
    signatures = candidates.groupBy("item").agg(
        collect_list(struct("key", "tick")).alias("rest")
    )
    for col_name in _SIGNATURE:
        signatures = signatures.withColumn(col_name, explode("rest"))
        signatures = signatures.withColumn(
            "rest", expr(f"filter(rest, moment -> moment.key > {col_name}.key)")
        )
    return signatures


def _adjacent_signatures(candidates: DataFrame) -> DataFrame:
    """Build one signature per bucket from its neighbours by size, an order that clusters a large group's buckets."""
    buckets = candidates.withColumn("second", struct("key", "tick")).withColumn(
        "shuffled", xxhash64("second")
    )
    return (
        Timeline.of(buckets, ["item"], ["crowd", "shuffled", "key", "tick"])
        .annotate(first=preceding("second"), third=following("second"))
        .rows.where(
            "first.key != second.key AND second.key != third.key AND first.key != third.key"
        )
    )


def _links_by_signature(signatures: DataFrame) -> DataFrame:
    """Link each item to the smallest item with the same signature, giving the same components as all pairs would."""
    by_signature = Timeline.of(
        materialize(signatures.select("item", *_SIGNATURE)), _SIGNATURE, ["item"]
    )
    linked = by_signature.annotate(b=key_least("item")).rows
    return linked.where(col("item") != col("b")).select(col("item").alias("a"), "b")


def _links_by_lookup(candidates: DataFrame) -> DataFrame:
    # A bucket's lowest salts hold the items outside its dominant group. Members of that group probe only those salts.
    non_member_salts = ceil((col("crowd") - col("bloc")) / _CROWD_PART)
    member_salts = ceil(col("bloc") / _CROWD_PART)
    is_member = col("in_bloc")
    item_hash = xxhash64("item")
    salt = when(is_member, non_member_salts + pmod(item_hash, member_salts)).otherwise(
        pmod(item_hash, non_member_salts)
    )
    probe_salts = sequence(
        lit(0), non_member_salts + when(is_member, 0).otherwise(member_salts) - 1
    )
    salted = candidates.select(
        "key", "tick", col("item").alias("b"), "signs", salt.alias("part")
    )
    return (
        candidates.where(~col("signs"))
        .select(
            "key", "tick", col("item").alias("a"), explode(probe_salts).alias("part")
        )
        .join(salted, ["key", "tick", "part"])
        .where(col("signs") | (col("a") < col("b")))
        .groupBy("a", "b")
        .agg(count_distinct("key").alias("keys"))
        .where(col("keys") >= len(_SIGNATURE))
        .select("a", "b")
    )
