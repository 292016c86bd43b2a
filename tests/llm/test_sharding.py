from __future__ import annotations

import random
from itertools import accumulate, groupby

from clicktide.llm.sharding import shard_by_bytes, write_shards
from clicktide.session import settings
from tests.llm.corpus import uses_python_udf
from tests.support import row_multiset, create_df, get_physical_plan

ROW = "key bigint, id bigint, bytes bigint"


def collect_shards(sharded):
    rows = sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    shards = [list(group) for _, group in groupby(rows, key=lambda row: row.shard)]
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    return shards


def test_shard_boundaries_stay_within_tolerance_with_hot_key(spark):
    rng = random.Random(1)
    keys = [
        rng.choice([7, rng.randrange(100), rng.randrange(-(2**63), 2**63)])
        for _ in range(6_000)
    ]
    rows = [
        (key, i, rng.randint(1, 20))
        for i, key in enumerate([*keys, -(2**63), 2**63 - 1])
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        sharded = shard_by_bytes(
            create_df(spark, rows, ROW),
            ["key", "id"],
            "bytes",
            shards=5,
            tolerance=0.002,
        )
    assert get_physical_plan(sharded).count("Exchange") == 1 and not uses_python_udf(
        get_physical_plan(sharded)
    )
    shards = collect_shards(sharded)
    assert [row[:3] for shard in shards for row in shard] == sorted(rows)
    end_offsets = list(accumulate(sum(row.bytes for row in shard) for shard in shards))
    assert all(
        abs(end - i * end_offsets[-1] / 5) <= 0.002 * end_offsets[-1] / 5
        for i, end in enumerate(end_offsets, 1)
    )


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    rows = [
        (None, None, None),
        (1, 1, 5),
        (1, 1, 5),
        (2, None, 0),
        (3, 3, 10**12),
        (4, 4, 1),
    ]
    sharded = shard_by_bytes(
        create_df(spark, rows, ROW).selectExpr("*", "'x' AS shard"),
        ["key", "id"],
        "bytes",
        24,
    )
    assert [row[:3] for shard in collect_shards(sharded) for row in shard] == rows
    write_shards(sharded, str(tmp_path / "shards"))
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded.columns)
    ) == row_multiset(sharded)


def test_empty_input_returns_no_shards(spark):
    assert shard_by_bytes(create_df(spark, [], ROW), ["key"], "bytes", 3).isEmpty()
