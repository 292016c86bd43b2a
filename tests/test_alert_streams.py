from __future__ import annotations

import time
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from clicktide import schemas
from clicktide.operators import inactivity
from clicktide.streaming import alerts
from clicktide.streaming.runner import stop_between_batches
from tests import by_hand
from tests.by_hand import (
    HOUR,
    TIMEOUT,
    as_lines,
    as_rows,
    split_into_batches,
    generate_random_events,
)
from tests.support import (
    FailAfterWriteSink,
    StreamHarness,
    as_messages,
    row_multiset,
    read_batch_state_rows,
    await_query,
    read_buffered_rows,
)

USERS = [1, 1, 2, 2**53 + 1]
PAGES = ["home", "", "shop_page"]
STEPS = [0, 0, 60_000, 60_000, 120_000]
IN_ORDER = generate_random_events(1, 240, USERS, PAGES, STEPS, [0])
OUT_OF_ORDER = generate_random_events(
    2, 240, USERS, PAGES, [*STEPS, 1], [0, 0, 1, -5_000, 60_000, 500_000]
)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def run_arrival_clock_job(harness, sink, last_seq):
    options = {"quarantine": harness.quarantine, "last_seq": last_seq}
    await_query(
        alerts.start_arrival_clock_alert_job(
            harness.stream(), sink, harness.run, **options
        )
    )


def run_out_of_order_job(harness):
    output = harness.table("alerts", alerts.CLOCKED_ALERT)
    late = harness.table("late", alerts.LATE_VIEW)
    sinks = {"quarantine": harness.quarantine, "late_views": late}
    await_query(
        alerts.start_out_of_order_alert_job(
            harness.stream(), output, harness.run, **sinks
        )
    )
    return row_multiset(output.read(harness.spark)), row_multiset(
        late.read(harness.spark)
    )


def now_ms() -> int:
    return time.time_ns() // 1_000_000


@pytest.mark.parametrize(
    ("views", "delay_ms"),
    [(IN_ORDER, 0), (OUT_OF_ORDER, 505_000)],
    ids=["in order", "disordered"],
)
def test_event_time_alerts_survive_restarts(spark, inbox, views, delay_ms):
    output = inbox.table("alerts", alerts.ALERT)
    for batch in split_into_batches([*as_lines(views), (999, 0, 0, None)], 81, 160):
        inbox.deliver(batch)
        query = alerts.start_event_time_alert_job(
            inbox.stream(),
            output,
            inbox.run,
            quarantine=inbox.quarantine,
            delay_ms=delay_ms,
        )
        await_query(query)
    watermark = max(view[-1] for view in views) - delay_ms
    assert row_multiset(output.read(spark)) == row_multiset(
        alert
        for alert in by_hand.expected_event_time_alerts(views)
        if alert[1] < watermark
    )
    assert row_multiset(
        inbox.quarantine.read(spark).select("seq", "error")
    ) == row_multiset([(999, "empty")])
    assert read_batch_state_rows(inbox).count() <= sum(
        view[-1] + TIMEOUT >= watermark for view in views
    )


def test_out_of_order_backlog_alerts_are_independent_of_batching(spark, inbox):
    output = inbox.table("alerts", alerts.ALERT)
    inbox.deliver(*split_into_batches(as_lines(OUT_OF_ORDER), 40, 81, 160, 200))
    with pytest.raises(StreamingQueryException):
        failing_sink = FailAfterWriteSink(output)
        await_query(
            alerts.start_event_time_alert_job(
                inbox.stream(), failing_sink, inbox.run, quarantine=inbox.quarantine
            )
        )
    await_query(
        alerts.start_event_time_alert_job(
            inbox.stream(), output, inbox.run, quarantine=inbox.quarantine
        )
    )
    watermark = max(view[-1] for view in OUT_OF_ORDER)
    assert row_multiset(output.read(spark)) == row_multiset(
        alert
        for alert in by_hand.expected_event_time_alerts(OUT_OF_ORDER)
        if alert[1] < watermark
    )


def test_views_made_late_by_clock_skew_are_reported_and_still_alert(spark, inbox):
    output = inbox.table("alerts", alerts.ALERT)
    late = inbox.table("late", alerts.LATE_VIEW)
    skewed_time, *late_times = [
        1578466369000,
        1578269580000,
        1578269760000,
        1578271800000,
    ]
    for message in as_messages(
        [f"411,page1,{time_ms}" for time_ms in (skewed_time, *late_times)]
    ):
        inbox.deliver([message])
        sinks = {"quarantine": inbox.quarantine, "late_views": late}
        await_query(
            alerts.start_event_time_alert_job(
                inbox.stream(), output, inbox.run, **sinks
            )
        )
    assert row_multiset(output.read(spark)) == row_multiset(
        [(411, 1578269700000), (411, 1578269880000), (411, 1578271920000)]
    )
    assert row_multiset(late.read(spark)) == row_multiset(
        (seq, 411, time_ms, skewed_time) for seq, time_ms in enumerate(late_times, 1)
    )


def test_out_of_order_views_are_processed_in_arrival_order_across_batches(spark, inbox):
    output = inbox.table("alerts", alerts.CLOCKED_ALERT)
    late = inbox.table("late", alerts.LATE_VIEW)

    def run_job(sink):
        sinks = {"quarantine": inbox.quarantine, "late_views": late}
        await_query(
            alerts.start_out_of_order_alert_job(
                inbox.stream(), sink, inbox.run, **sinks
            )
        )

    first_batch, *remaining_batches = split_into_batches(
        as_lines(OUT_OF_ORDER), 60, 61, 170
    )
    inbox.deliver(first_batch)
    with pytest.raises(StreamingQueryException):
        run_job(FailAfterWriteSink(output))
    inbox.deliver([(999, 0, 0, "not a view")], *remaining_batches)
    run_job(output)
    expected_alerts, expected_late, expected_pending = (
        by_hand.expected_watermark_alerts(OUT_OF_ORDER)
    )
    assert (row_multiset(output.read(spark)), row_multiset(late.read(spark))) == (
        row_multiset(expected_alerts),
        row_multiset(expected_late),
    )
    assert row_multiset(
        read_batch_state_rows(inbox).select("seq", "user_id", "alert_ms")
    ) == row_multiset(expected_pending)


def test_sorts_only_active_deadlines_and_views_that_advance_watermark(
    inbox, monkeypatch
):
    calls = []
    original_watermark_outcomes = inactivity.watermark_outcomes

    def record_call(deadlines, events, rule, *size_args):
        calls.append(
            (
                *(
                    sorted(row.seq for row in df.collect())
                    for df in (deadlines, events)
                ),
                *size_args,
            )
        )
        return original_watermark_outcomes(deadlines, events, rule, *size_args)

    monkeypatch.setattr(inactivity, "watermark_outcomes", record_call)
    messages = as_messages(
        [
            "1,home,0",
            "1,home,0",
            "1,home,5",
            "2,home,5",
            "2,shop_page,3",
            f"3,home,{HOUR}",
        ]
    )
    inbox.deliver(*split_into_batches(messages, 5))
    fired_alerts, _ = run_out_of_order_job(inbox)
    assert fired_alerts == row_multiset([(2, 1, 5 + TIMEOUT, HOUR)])
    # The size hint, passed to avoid a count(), includes the deadline carried over from the previous batch.
    assert calls == [([2], [0, 2], 5), ([2, 5], [5], 2)]


def test_out_of_order_job_handles_duplicate_null_and_empty_messages(inbox, tiny_slices):
    first_batch, second_batch = split_into_batches(as_lines(OUT_OF_ORDER), 130)
    inbox.deliver(
        [*first_batch, *first_batch[::3], (998, 0, 0, None)],
        [],
        [(999, 0, 0, "")],
        second_batch * 2,
    )
    expected_alerts, expected_late, expected_pending = (
        by_hand.expected_watermark_alerts(OUT_OF_ORDER)
    )
    assert run_out_of_order_job(inbox) == (
        row_multiset(expected_alerts),
        row_multiset(expected_late),
    )
    assert row_multiset(
        read_batch_state_rows(inbox).select("seq", "user_id", "alert_ms")
    ) == row_multiset(expected_pending)


def test_alerts_per_hour_survive_restarts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.VIEW)
    output = harness.table(
        "hours", "window_end_ms bigint, alerts bigint, alerted_keys bigint"
    )
    views = sorted(
        [*IN_ORDER, (1_000, HOUR - TIMEOUT, 9, "due on the hour", HOUR - TIMEOUT)],
        key=lambda v: v[1],
    )
    for batch in split_into_batches(as_rows(views), 100):
        harness.deliver(batch)
        await_query(
            alerts.start_alerts_per_window(harness.stream(), output, harness.run)
        )
    windowed_alerts = [
        ((deadline // HOUR + 1) * HOUR, user)
        for user, deadline in by_hand.expected_event_time_alerts(views)
    ]
    pending_count = sum(
        deadline >= views[-1][-1]
        for _, deadline in by_hand.expected_event_time_alerts(views)
    )
    alert_counts = Counter(end for end, _ in windowed_alerts)
    user_counts = Counter(end for end, _ in set(windowed_alerts))
    assert row_multiset(output.read(spark)) == row_multiset(
        (end, alert_counts[end], user_counts[end])
        for end in alert_counts
        if end < views[-1][-1]
    )
    assert read_batch_state_rows(harness).count() <= 2 * len(set(USERS))
    assert (
        read_buffered_rows(harness, "alerts", views[-1][-1]).count()
        == sum(end >= views[-1][-1] for end, _ in windowed_alerts) - pending_count
    )


def test_arrival_clock_alerts_are_independent_of_batching_and_failures(spark, inbox):
    output = inbox.table("alerts", alerts.FIRED_ALERT)
    first_batch, *remaining_batches = split_into_batches(
        as_lines(OUT_OF_ORDER), 60, 61, 170
    )
    inbox.deliver(first_batch)
    with pytest.raises(StreamingQueryException):
        run_arrival_clock_job(inbox, FailAfterWriteSink(output), last_seq=239)
    inbox.deliver(*remaining_batches)
    run_arrival_clock_job(inbox, output, last_seq=239)
    assert row_multiset(output.read(spark)) == row_multiset(
        by_hand.expected_arrival_alerts(OUT_OF_ORDER)
    )


def test_view_in_next_batch_cancels_alert_due_in_same_millisecond(spark, inbox):
    output = inbox.table("alerts", alerts.FIRED_ALERT)
    inbox.deliver(
        [
            (0, 0, 0, "1,home,0"),
            (1, 0, 0, "2,home,0"),
            (2, 0, 1, "3,home,1"),
            (3, 0, TIMEOUT, "only moves the clock"),
        ],
        [(4, 0, TIMEOUT, "1,shop_page,5")],
    )
    run_arrival_clock_job(inbox, output, last_seq=4)
    assert row_multiset(output.read(spark)) == row_multiset([(1, 2, TIMEOUT, TIMEOUT)])


def test_live_job_fires_on_time_without_new_messages(spark, inbox):
    output = inbox.table("alerts", alerts.FIRED_ALERT)
    deadline_ms = now_ms() + 8_000
    lines = [
        "1,home,1000000",
        "2,home,1000000",
        "2,shop_page,1000001",
        f"3,home,{deadline_ms + HOUR}",
    ]
    inbox.deliver(
        as_messages(
            [*lines, f"4,home,{deadline_ms}", f"4,home,{deadline_ms - TIMEOUT}"]
        )
    )
    run_config = replace(inbox.run, drain=False, interval_ms=1_000)
    query = alerts.start_live_alert_job(
        inbox.stream(), output, run_config, quarantine=inbox.quarantine
    )
    try:
        while output.read(spark).count() < 2 and now_ms() < deadline_ms + 60_000:
            query.awaitTermination(1)
    finally:
        stop_between_batches(query)
    fired_alerts = output.read(spark)
    assert row_multiset(fired_alerts.select("user_id", "alert_ms")) == row_multiset(
        [(1, 1_120_000), (4, deadline_ms)]
    )
    assert fired_alerts.where("fired_ms < alert_ms").isEmpty()


def test_catch_up_retains_future_deadlines_for_next_run(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.VIEW)
    output = harness.table("alerts", alerts.ALERT)
    # Warm up with an empty run so that startup time does not consume the few seconds before the deadline.
    await_query(alerts.start_live_alerts(harness.stream(), output, harness.run))
    deadline_ms = now_ms() + 8_000
    harness.deliver(
        as_rows(
            [
                (0, 0, 1, "home", 5),
                (1, 1, 1, None, 3),
                (2, 2, 2, "home", deadline_ms - TIMEOUT),
            ]
        )
    )
    await_query(alerts.start_live_alerts(harness.stream(), output, harness.run))
    assert row_multiset(output.read(spark)) == row_multiset([(1, 3 + TIMEOUT)])

    time.sleep(max(deadline_ms + 1 - now_ms(), 0) / 1_000)
    for _ in range(2):
        await_query(alerts.start_live_alerts(harness.stream(), output, harness.run))
        assert row_multiset(output.read(spark)) == row_multiset(
            [(1, 3 + TIMEOUT), (2, deadline_ms)]
        )


def test_multi_batch_backlog_is_processed_before_alerts_fire(spark, inbox):
    output = inbox.table("alerts", alerts.ALERT)
    messages = as_messages(
        ["9,home,1", "1,home,5", "2,home,6", "1,shop_page,7", "2,home,8"]
    )
    inbox.deliver(messages[:1])
    with pytest.raises(StreamingQueryException):
        failing_sink = FailAfterWriteSink(output)
        await_query(
            alerts.start_live_alert_job(
                inbox.stream(), failing_sink, inbox.run, quarantine=inbox.quarantine
            )
        )
    inbox.deliver(messages[1:3], messages[3:])
    await_query(
        alerts.start_live_alert_job(
            inbox.stream(),
            output,
            inbox.run,
            quarantine=inbox.quarantine,
            catch_up=True,
        )
    )
    assert row_multiset(output.read(spark)) == row_multiset(
        [(9, 1 + TIMEOUT), (2, 8 + TIMEOUT)]
    )


def test_goal_missed_views_alert_once_and_are_evicted_from_state(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.VIEW)
    output = harness.table("alerts", alerts.VIEW_ALERT)
    first_batch, second_batch, third_batch = split_into_batches(
        as_rows(IN_ORDER), 70, 151
    )
    for batches in ([first_batch], [second_batch + first_batch, third_batch]):
        harness.deliver(*batches)
        await_query(
            alerts.start_goal_missed_alerts(harness.stream(), output, harness.run)
        )
    watermark = IN_ORDER[-1][-1]
    assert row_multiset(output.read(spark)) == row_multiset(
        view
        for view in by_hand.expected_goal_missed_alerts(IN_ORDER)
        if view[2] < watermark
    )
    state_df = spark.read.parquet(
        f"{max((tmp_path / 'checkpoint/carry').glob('after=*'))}/rows"
    )
    assert state_df.count() == sum(view[-1] + TIMEOUT >= watermark for view in IN_ORDER)
