from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from clicktide import session
from clicktide.operators.joins import lookup_join
from clicktide.plans.reach import distinct_clicks_stream
from tests.support import row_multiset, get_physical_plan


def test_materialize_writes_under_shared_root(spark):
    root = urlsplit(session.shared_root(spark)).path
    files = session.materialize(spark.range(3)).inputFiles()
    assert files and all(urlsplit(file).path.startswith(root) for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert session.shared_root(configured_session) == "hdfs:///shared"


@pytest.mark.parametrize(
    ("rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcast_respects_row_limit(spark, monkeypatch, rows, join):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 10)
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert join in get_physical_plan(
            spark.range(100).join(session.broadcast_if_small(spark.range(rows)), "id")
        )


def test_broadcast_respects_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", 1_000)
    dfs = [
        spark.sql(f"SELECT named_struct('a', array(repeat('x', {size})))")
        for size in (10, 2_000)
    ]
    assert [session.fits_broadcast(df) for df in dfs] == [True, False]


def test_lookup_join_distributes_hot_key_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 0)
    skewed_df = spark.range(6_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(3_000).selectExpr("id AS key", "-id AS found")
    with session.settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = lookup_join(skewed_df, lookup_df, "key", "left")
        assert row_multiset(joined_df) == row_multiset(
            skewed_df.join(lookup_df, "key", "left")
        )
        assert (
            joined_df.selectExpr("key", "spark_partition_id()")
            .where("key = 7")
            .distinct()
            .count()
            > 1
        )


def test_scratch_tables_are_deleted_on_replacement_and_exit(spark):
    def exists(df):
        return Path(urlsplit(df.inputFiles()[0]).path).exists()

    external_df = session.materialize(spark.range(3))
    with session.ScratchSpace(spark) as scratch:
        first_df = scratch.table(external_df, replacing=external_df)
        second_df = scratch.table(first_df, replacing=first_df)
        assert [exists(df) for df in (external_df, first_df, second_df)] == [
            True,
            False,
            True,
        ]
    assert exists(external_df) and not exists(second_df)


def test_stream_restores_session_config_and_leaves_no_active_queries(spark, odd_dir):
    original_conf = spark.conf.getAll
    distinct_clicks_stream(spark, odd_dir)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
