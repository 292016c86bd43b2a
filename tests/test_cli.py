from __future__ import annotations

import json
import uuid

import pytest

from clicktide.batch.loads import daily_reach_table
from clicktide.batch.merges import ReachTable
from clicktide.cli import main
from clicktide.plans.reach_sql import REACH_TABLE_MERGE
from clicktide.plans.visits_sql import PENDING_VIEWS
from clicktide.sinks import AppendTable
from clicktide.sources.tables import read_clicks
from clicktide.sources.topics import FolderTopic
from clicktide.streaming.reach import running_reach_table
from tests.support import (
    StreamHarness,
    as_messages,
    assert_matches_sql,
    row_multiset,
    parquet_file_mtimes,
)

CLICKS = ["1,a,10", "1,b,20", "1,a,30", "2,a,200", "1,late,40"]
SHORT_WINDOWS = ["--window-ms", "100", "--delay-ms", "50"]
VIEWS = ["1,home,0", "2,home,0", "2,till,1", "3,till,500", "3,till,500"]
SHORT_RULE = ["--goal-page", "till", "--timeout-ms", "2"]


@pytest.fixture
def run_job(spark, tmp_path):
    def run(command, values, *options):
        harness = StreamHarness(spark, tmp_path)
        harness.deliver(as_messages(values))
        args = [
            command,
            "--source",
            harness.folder,
            "--checkpoint",
            harness.run.checkpoint,
            "--drain",
            *options,
        ]
        main([str(arg) for arg in args])

    return run


def read_stdout_json(capsys):
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_reach_writes_to_console(spark, tmp_path, run_job, capsys):
    run_job("reach", [*CLICKS, "bad"], *SHORT_WINDOWS)
    assert read_stdout_json(capsys) == [
        {"window_end_ms": 100, "ad_id": 1, "device_count": 2}
    ]
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/checkpoint/late").select("dev_id")
    ) == row_multiset([("late",)])
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/checkpoint/quarantine").select("value")
    ) == row_multiset([("bad",)])


def test_reach_writes_corrections_to_console(run_job, capsys):
    run_job("reach", CLICKS, *SHORT_WINDOWS, "--correction-ms", "100")
    emitted = [
        (row["revision"], row["device_count"], row["emitted_ms"])
        for row in read_stdout_json(capsys)
    ]
    assert sorted(emitted) == [(0, 2, 3), (1, 3, 4)]


def test_replay_fires_alert_due_in_final_millisecond(run_job, capsys):
    run_job(
        "alerts",
        ["1,home,0", "2,till,0", "2,till,0"],
        "--clock",
        "arrival",
        "--last-seq",
        "2",
        *SHORT_RULE,
    )
    assert [alert["fired_ms"] for alert in read_stdout_json(capsys)] == [2]


def test_folder_load_honours_writers_and_batch_size_and_commits_group_offsets(
    spark, tmp_path, run_job
):
    options = [
        "--writers",
        "2",
        "--batch-size",
        "3",
        "--group",
        "load",
        "--start",
        "earliest",
    ]
    run_job("load-students", ["{id:1}"] * 10, "--sink", tmp_path / "table", *options)
    assert len(parquet_file_mtimes(tmp_path / "table")) == 4
    assert FolderTopic(f"{tmp_path}/inbox", group="load").saved_positions(spark) == {
        0: [9, 9]
    }


def test_rejects_writers_option_when_sink_does_not_support_it(run_job):
    with pytest.raises(SystemExit, match="--writers"):
        run_job("reach", [], "--writers", "2")


def test_retry_reprocesses_quarantined_messages(spark, tmp_path, run_job):
    run_job("late-clicks", ["1,a, 5", "bad"])
    output_args = ["--quarantine", f"{tmp_path}/left", "--sink", f"{tmp_path}/clicks"]
    main(
        [
            "retry",
            "clicks",
            "--source",
            f"{tmp_path}/checkpoint/quarantine",
            *output_args,
        ]
    )
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/clicks").select("ad_id", "dev_id", "time_ms")
    ) == row_multiset([(1, "a", 5)])


def test_late_clicks_writes_to_console(run_job, capsys):
    run_job("late-clicks", CLICKS, *SHORT_WINDOWS)
    assert [
        (click["dev_id"], click["watermark_ms"]) for click in read_stdout_json(capsys)
    ] == [("late", 150)]


@pytest.mark.parametrize("clock", ["event", "watermark", "arrival", "machine"])
def test_alerts_fire_in_each_clock_mode(run_job, capsys, clock):
    run_job("alerts", VIEWS, "--clock", clock, *SHORT_RULE)
    assert [
        (alert["user_id"], alert["alert_ms"]) for alert in read_stdout_json(capsys)
    ] == [(1, 2)]


def test_backfill_from_text(spark, tmp_path):
    (tmp_path / "clicks.log").write_text("\n".join(CLICKS))
    main(
        [
            "backfill-reach",
            "--source",
            f"{tmp_path}/clicks.log",
            "--sink",
            f"{tmp_path}/reach",
            "--on-error",
            "fail",
        ]
    )
    assert row_multiset(
        daily_reach_table(f"{tmp_path}/reach").read(spark)
    ) == row_multiset([(3_600_000, 1, 4, 3), (3_600_000, 2, 1, 1)])


def test_build_and_merge(spark, tmp_path, odd_dir):
    table_args = [
        "reach",
        "--path",
        f"{tmp_path}/table",
        "--archive",
        f"{odd_dir}/ad_clicks.parquet",
    ]
    main(["build", *table_args])
    main(
        [
            "merge",
            *table_args,
            "--source",
            f"{odd_dir}/click_messages.parquet",
            "--quarantine",
            f"{tmp_path}/quarantine",
        ]
    )
    merged_df = ReachTable(f"{tmp_path}/table", read_clicks(spark, odd_dir)).read(spark)
    assert_matches_sql(merged_df, REACH_TABLE_MERGE, odd_dir)


def test_runs_query_by_name(spark, tmp_path, odd_dir):
    main(["query", "pending_views", "--data", odd_dir, "--sink", str(tmp_path)])
    assert_matches_sql(AppendTable(str(tmp_path)).read(spark), PENDING_VIEWS, odd_dir)


@pytest.mark.parametrize(
    ("command", "complaint"),
    [("load-students", "--table"), ("pending-views", "replaces rows")],
)
def test_rejects_invalid_sink_config(run_job, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run_job(command, [], "--sink", "jdbc:derby:memory:unused")
