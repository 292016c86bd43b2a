from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from clicktide.operators import timeline
from clicktide.operators.timeline import Timeline
from clicktide.session import settings
from tests.support import row_multiset, create_df, get_physical_plan

SCHEMA = "key string, at bigint, seq bigint, value bigint"


def non_null_values(values):
    return [value for value in values if value is not None]


SCANS = {
    "preceding": (
        lambda: timeline.preceding("value"),
        lambda values, i: values[i - 1] if i else None,
    ),
    "following": (
        lambda: timeline.following("value"),
        lambda values, i: [*values, None][i + 1],
    ),
    "max_before": (
        lambda: timeline.max_before("value"),
        lambda values, i: max(non_null_values(values[:i]), default=None),
    ),
    "min_after": (
        lambda: timeline.min_after("value"),
        lambda values, i: min(non_null_values(values[i + 1 :]), default=None),
    ),
    "row_number": (timeline.row_number, lambda values, i: i + 1),
    "key_least": (
        lambda: timeline.key_least("value"),
        lambda values, i: min(non_null_values(values), default=None),
    ),
    "key_total": (
        lambda: timeline.key_total("value"),
        lambda values, i: (
            sum(non_null_values(values)) if non_null_values(values) else None
        ),
    ),
}


def skewed_rows(count):
    rng = random.Random(count)
    keys = ["hot"] * 10 + [None] * 6 + ['"é\\'] * 5 + list("abcdefghi")
    return [
        (
            rng.choice(keys),
            rng.choice([0, rng.randrange(-50, 50)]),
            seq,
            rng.choice([None, seq * 37 % 101]),
        )
        for seq in range(count)
    ]


def brute_force(rows, scan_names, keyed):
    def partition_key(row):
        return repr(row[0]) if keyed else ""

    for _, group in groupby(
        sorted(set(rows), key=lambda row: (partition_key(row), row[1:3])), partition_key
    ):
        group = list(group)
        values = [row[3] for row in group]
        yield from (
            (*row, *(SCANS[name][1](values, i) for name in scan_names))
            for i, row in enumerate(group)
        )


def run_scans(spark, rows, scan_names, keyed=True):
    event_timeline = Timeline.of(
        create_df(spark, rows, SCHEMA),
        ["key"] if keyed else [],
        ["at", "seq"],
        copies=True,
    )
    return event_timeline.annotate(
        **{name: SCANS[name][0]() for name in scan_names}
    ).rows


@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize(
    "names",
    [[], ["preceding", "max_before"], ["following", "min_after"], list(SCANS)],
    ids=str,
)
def test_sliced_scans_match_brute_force(spark, tiny_slices, names, keyed):
    rows = skewed_rows(400)
    rows += rows[::3] + rows[::7]
    assert row_multiset(run_scans(spark, rows, names, keyed)) == row_multiset(
        brute_force(rows, names, keyed)
    )


@pytest.mark.parametrize("count", [0, 1, 300])
def test_small_input_uses_window_without_join(spark, count):
    rows = skewed_rows(count)
    result_df = run_scans(spark, rows, list(SCANS))
    assert row_multiset(result_df) == row_multiset(
        brute_force(rows, list(SCANS), keyed=True)
    )
    assert "Join" not in get_physical_plan(result_df)


def test_scans_handle_slice_boundaries_exceeding_inline_limit(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(timeline, "_MAX_INLINE_CUTS", 3)
    rows = skewed_rows(300)
    assert row_multiset(run_scans(spark, rows, list(SCANS))) == row_multiset(
        brute_force(rows, list(SCANS), keyed=True)
    )


def test_scans_skip_slices_emptied_by_filter(spark, tiny_slices):
    filtered_timeline = Timeline.of(spark.range(400), [], ["id"]).where(
        col("id").isin(3, 200, 399)
    )
    result_df = filtered_timeline.annotate(
        next=timeline.following("id"), place=timeline.row_number()
    ).rows
    assert row_multiset(result_df) == row_multiset(
        [(3, 200, 1), (200, 399, 2), (399, None, 3)]
    )


@pytest.mark.parametrize(
    "at", ["id", "0"], ids=["spread over time", "all in one instant"]
)
def test_hot_key_is_distributed_across_partitions(spark, at):
    skewed_df = spark.range(400_000).selectExpr(
        "if(id < 200000, 0, id) AS key", f"{at} AS at", "xxhash64(id) AS seq"
    )
    result_df = (
        Timeline.of(skewed_df, ["key"], ["at", "seq"])
        .annotate(next=timeline.following("seq"))
        .rows
    )
    counts_df = (
        result_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.count("next"))
    )
    # At this size AQE would coalesce the partitions, hiding the row distribution.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes, non_null_next_counts = zip(
            *(row[1:] for row in counts_df.collect())
        )
    assert sum(non_null_next_counts) == 199_999
    assert max(partition_sizes) < 0.2 * 400_000


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark):
    df = spark.range(30_000).selectExpr("if(id < 10000, 0, id) AS seq")
    result_df = (
        Timeline.of(df, [], ["seq"], copies=True)
        .annotate(place=timeline.row_number())
        .rows
    )
    assert tuple(result_df.agg(F.count("*"), F.max("place")).first()) == (
        20_001,
        20_001,
    )
    assert "HashAggregate(keys=[seq" in get_physical_plan(result_df)
