"""Test physical plan properties that affect scalability, and query behavior on empty or extreme inputs."""

from __future__ import annotations

import re

import pytest

from clicktide.functions.epoch import DAY_MS, EARLIEST_MS, HOUR_MS, LATEST_MS
from clicktide.operators.visits import page_transitions
from clicktide.plans import alerts, audience, lateness, reach, students, topics, visits
from clicktide.plans.catalog import all_queries
from clicktide.session import settings
from clicktide.sources.tables import read_views
from tests.odd_tables import write_tables
from tests.support import as_messages, row_multiset, get_physical_plan


def test_scan_prunes_columns_and_pushes_down_filters(spark, odd_dir):
    df = reach.hourly_ad_reach_backfill(spark, odd_dir)
    assert (
        "ReadSchema: struct<ad_id:int,dev_id:string,time_ms:bigint>"
        in get_physical_plan(df)
    )
    assert (
        "PushedFilters: [IsNotNull(ad_id), IsNotNull(dev_id), IsNotNull(time_ms)]"
        in get_physical_plan(df)
    )


def test_reach_shuffles_by_device_before_it_shuffles_by_ad(spark, odd_dir):
    last_keys, first_keys = re.findall(
        r"hashpartitioning\((.*?)\)",
        get_physical_plan(reach.hourly_ad_reach_backfill(spark, odd_dir)),
    )
    assert "dev_id" in first_keys and "dev_id" not in last_keys


def test_top_ads_applies_partial_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(reach.top_ads_per_hour(spark, odd_dir)),
    )


def test_validity_filter_does_not_reparse_messages(spark, odd_dir):
    assert (
        get_physical_plan(topics.topic_health_by_hour(spark, odd_dir)).count(
            "split(value"
        )
        == 2
    )
    assert (
        get_physical_plan(students.student_load_reconcile(spark, odd_dir)).count(
            "from_json("
        )
        == 2
    )


@pytest.mark.parametrize(
    "query", [alerts.inactivity_alerts_backfill, lateness.late_click_split]
)
def test_key_slicing_adds_no_extra_row_shuffle(spark, odd_dir, tiny_slices, query):
    rows_plan, summaries_plan = get_physical_plan(query(spark, odd_dir)).split(
        "BroadcastExchange"
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*_slice", rows_plan))
        == rows_plan.count("Exchange")
        == 1
    )
    assert "partial_" in summaries_plan.rsplit("Exchange", 1)[1]


def test_sessions_scan_once_and_preaggregate_before_user_shuffle(
    spark, odd_dir, tiny_slices
):
    plan = get_physical_plan(visits.browsing_sessions(spark, odd_dir))
    by_user, by_span, by_view = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert (
        plan.count("FileScan") == 1
        and "seq" in by_view
        and [by_span.count("#"), by_user.count("#")] == [2, 1]
    )


def test_summaries_with_string_columns_do_not_force_broadcast(
    spark, odd_dir, tiny_slices
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastExchange" not in get_physical_plan(
            page_transitions(read_views(spark, odd_dir))
        )


@pytest.mark.parametrize(
    "name",
    [
        "ad_reach_rollup",
        "alert_table_merge",
        "co_click_device_groups",
        "heavy_click_devices",
        "hourly_reach_forecast",
        "max_reach_ad_selection",
        "running_ad_reach_job",
        "shop_arrival_probability",
        "silence_prediction",
        "wall_clock_alert_job",
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, name):
    assert all_queries()[name](spark, write_tables(tmp_path)).isEmpty()


def test_jobs_handle_extreme_timestamps(spark, tmp_path):
    messages = as_messages([f"1,a,{time}" for time in (EARLIEST_MS, 5, LATEST_MS)])
    data_dir = write_tables(tmp_path, click_messages=messages, view_messages=messages)
    first_window_end = (EARLIEST_MS // HOUR_MS + 1) * HOUR_MS
    assert row_multiset(reach.hourly_ad_reach_job(spark, data_dir)) == row_multiset(
        [(first_window_end, 1, 1), (HOUR_MS, 1, 1)]
    )
    assert row_multiset(alerts.event_time_alert_job(spark, data_dir)) == row_multiset(
        [(1, EARLIEST_MS + 120_000), (1, 120_005)]
    )


FAR_FUTURE_MS = 4 * 10**15
FAR_FUTURE_HOUR = (FAR_FUTURE_MS // HOUR_MS + 1) * HOUR_MS


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (alerts.event_time_alert_job, (1, FAR_FUTURE_MS + 120_000)),
        (alerts.hourly_alerted_users_stream, (FAR_FUTURE_HOUR, 1, 1)),
        (audience.approx_hourly_ad_reach_stream, (FAR_FUTURE_HOUR, 1, 1)),
        (
            reach.local_day_ad_reach_stream,
            (FAR_FUTURE_MS + (16 * HOUR_MS - FAR_FUTURE_MS) % DAY_MS, 1, 1),
        ),
    ],
    ids=["alerts", "alerted users", "estimates", "local days"],
)
def test_streams_emit_results_for_far_future_timestamps(
    spark, tmp_path, query, expected
):
    events = [
        (seq, 0, seq, 1, "a", time)
        for seq, time in enumerate([FAR_FUTURE_MS, 5 * 10**15])
    ]
    messages = as_messages([f"1,a,{event[-1]}" for event in events])
    data_dir = write_tables(
        tmp_path, ad_clicks=events, page_views=events, view_messages=messages
    )
    assert row_multiset(query(spark, data_dir)) == row_multiset([expected])
