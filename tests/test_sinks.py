from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import assert_true, col

from clicktide.functions.epoch import DAY_MS
from clicktide.sinks import (
    AppendTable,
    ConsoleSink,
    DailyTable,
    DistinctTable,
    KeyedTable,
)
from clicktide.sinks.tables import DayFilter
from tests.support import (
    row_multiset,
    create_df,
    get_physical_plan,
    parquet_file_mtimes,
)


def test_console_sink_prints_all_rows_without_truncation(spark, capsys):
    rows = [(i, None if i else "é\n" * 100) for i in range(50)]
    ConsoleSink().write(create_df(spark, rows, "id int, text string"))
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert row_multiset((row["id"], row["text"]) for row in printed) == row_multiset(
        rows
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(str(tmp_path / "table"), "id bigint")
    assert row_multiset(table.read(spark)) == row_multiset([])
    with pytest.raises(Exception, match="broken"):
        table.write(
            spark.range(9).where(assert_true(col("id") < 8, "broken").isNull()), "a"
        )
    table.write(spark.range(0), "nothing")
    assert not list((tmp_path / "table").glob("batch=*"))
    for label in ("a", "a", "b"):
        table.write(spark.range(2), label)
    assert row_multiset(table.read(spark)) == row_multiset([(0,), (1,)] * 2)


def test_distinct_table_prunes_day_partitions(spark, tmp_path):
    schema = "name string, time_ms bigint, note string"
    table = DistinctTable(str(tmp_path), schema, ["name", "time_ms"], "time_ms")
    table.write(create_df(spark, [(None, 0, "first"), ("a", DAY_MS, "first")], schema))
    table.write(create_df(spark, [(None, 0, "second"), ("", 0, "second")], schema))
    first_day_df = table.read(spark, DayFilter([0]))
    assert row_multiset(first_day_df) == row_multiset(
        [(None, 0, "first"), ("", 0, "second")]
    )
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(first_day_df)


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(str(tmp_path), "key string, value int", ["key"], compact_every=3)
    rng = random.Random(0)
    expected = {}
    file_mtimes = {}
    for batch_id in range(8):
        changes = [
            (key, batch_id, rng.random() < 0.3)
            for key in rng.sample([None, "", "a", "b", "c"], 3)
        ]
        for _ in range(2):
            table.write(
                create_df(spark, changes, "key string, value int, deleted boolean"),
                f"batch-{batch_id}",
            )
        for key, value, deleted in changes:
            expected[key] = None if deleted else value
        assert row_multiset(table.read(spark)) == row_multiset(
            row for row in expected.items() if row[1] is not None
        )
        assert file_mtimes.items() <= parquet_file_mtimes(tmp_path).items()
        file_mtimes = parquet_file_mtimes(tmp_path)
    assert len(list(tmp_path.glob("generation=*"))) == 3
    assert len(list(tmp_path.glob("*/changes=*"))) == 8


def test_versioned_keyed_table_handles_duplicate_and_out_of_order_changes(
    spark, tmp_path
):
    table = KeyedTable(
        str(tmp_path),
        "key string, value int",
        ["key"],
        compact_every=2,
        version=["value"],
    )
    rng, written = random.Random(1), []
    history = {
        key: [(key, value, rng.random() < 0.4) for value in range(6)]
        for key in (None, *"abcdef")
    }
    for _ in range(6):
        batch = [
            rng.choice(changes) for changes in rng.sample(list(history.values()), 5)
        ]
        table.write(create_df(spark, batch, "key string, value int, deleted boolean"))
        written += batch
        latest_by_key = {
            change[0]: change
            for change in sorted(written, key=lambda change: change[1])
        }
        assert row_multiset(table.read(spark)) == row_multiset(
            (key, value)
            for key, value, deleted in latest_by_key.values()
            if not deleted
        )


def test_partially_renamed_batch_is_treated_as_uncommitted(spark, tmp_path):
    table = AppendTable(str(tmp_path), "id bigint")
    spark.range(1).write.parquet(f"{table.path}/batch=a")
    assert not table.holds(spark, "a") and table.read(spark).isEmpty()
    table.write(spark.range(3), "a")
    assert table.holds(spark, "a") and row_multiset(table.read(spark)) == row_multiset(
        [(0,), (1,), (2,)]
    )


def test_extreme_day_partitions_do_not_overwrite_each_other(spark, tmp_path):
    table = DailyTable(str(tmp_path), "time_ms bigint", "time_ms")
    rows = [(4 * 10**15,), (2**63 - 1,), (-(2**63),)]
    for row in rows:
        table.write(create_df(spark, [row], table.schema))
    assert row_multiset(table.read(spark)) == row_multiset(rows)


def test_day_filter_falls_back_to_full_scan_for_too_many_days(spark):
    assert DayFilter.covering(spark.range(5_000), col("id") * DAY_MS) == DayFilter(None)
