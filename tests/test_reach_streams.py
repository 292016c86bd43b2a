from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from clicktide import schemas
from clicktide.operators.lateness import split_late
from clicktide.sinks import Sink, StopOnInvalid
from clicktide.streaming import event_time, reach
from clicktide.streaming.runner import start_stream
from tests.by_hand import (
    DELAY,
    HOUR,
    as_lines,
    as_rows,
    expected_reach_corrections,
    expected_reach,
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
    create_df,
    read_buffered_rows,
    count_state_rows,
)

DEVICES = ["", "a", "A", "b", "c", "d"]
CLICKS = generate_random_events(
    3, 240, [1, 1, 2], DEVICES, [0, 1, DELAY, 4 * DELAY], [0, 0, 1, DELAY, HOUR]
)
COUNTS, LATE, WATERMARK = expected_reach(CLICKS)
CLOSED_WINDOW_COUNTS = [count[:3] for count in COUNTS if count[0] < WATERMARK]


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def run_job(inbox, start_job, sink, quarantine=None):
    late_table = inbox.table("late", reach.LATE_CLICK)
    query = await_query(
        start_job(
            inbox.stream(),
            sink,
            inbox.run,
            quarantine=quarantine or inbox.quarantine,
            late_clicks=late_table,
        )
    )
    return query, late_table.read(inbox.spark)


def test_window_closes_when_watermark_passes_its_end_by_one_millisecond(spark, inbox):
    output = inbox.table("reach", reach.CLOSED_REACH)
    lines = [
        "1,a,3000000",
        "1,b,3630000",
        "1,a,3599995",
        "1,c,1800000",
        "1,d,3660000",
        "1,e,3599990",
    ]
    messages = as_messages([*lines, "1,b,3660001", "1,f,3599990"])
    inbox.deliver(messages[:6])
    run_job(inbox, reach.start_reach_job, output)
    assert row_multiset(output.read(spark)) == row_multiset([])

    inbox.deliver(messages[6:])
    query, late_df = run_job(inbox, reach.start_reach_job, output)
    assert query.lastProgress.numInputRows == 2
    assert row_multiset(output.read(spark)) == row_multiset([(3_600_000, 1, 3)])
    assert row_multiset(late_df) == row_multiset(
        [(7, 1, "f", 3_599_990, 3_600_000, 3_600_001)]
    )
    open_windows_df = (
        read_buffered_rows(inbox, "devices", 3_600_001)
        .where("window_end_ms > 3600000")
        .distinct()
    )
    assert row_multiset(open_windows_df) == row_multiset(
        [(7_200_000, 1, "b"), (7_200_000, 1, "d")]
    )


def test_closed_windows_are_evicted_and_on_time_batches_skip_sorting(
    spark, inbox, monkeypatch
):
    monkeypatch.delattr(reach, "mark_late")
    output = inbox.table("reach", reach.CLOSED_REACH)
    inbox.deliver(
        *(
            [message]
            for message in as_messages(
                [f"1,a,{hour * HOUR + 2 * DELAY}" for hour in range(4)]
            )
        )
    )
    run_job(inbox, reach.start_reach_job, output)
    assert row_multiset(output.read(spark)) == row_multiset(
        (hour * HOUR, 1, 1) for hour in (1, 2, 3)
    )
    assert row_multiset(read_buffered_rows(inbox, "devices", 0)) == row_multiset(
        [(3 * HOUR, 1, "a"), (4 * HOUR, 1, "a")]
    )


def test_corrections_are_independent_of_batching_and_failures(spark, inbox):
    lags = [0, 0, DELAY, HOUR, 2 * HOUR, 3 * HOUR]
    clicks = generate_random_events(
        5, 200, [1, 1, 2], DEVICES, [0, 1, DELAY, 9 * DELAY], lags
    )
    output = inbox.table("reach", reach.CORRECTED_REACH)
    start_job = partial(reach.start_reach_corrections, correction_ms=2 * HOUR)
    first, *rest = split_into_batches(as_lines(clicks), 70, 71, 150)
    inbox.deliver(first)
    with pytest.raises(StreamingQueryException, match="connection lost"):
        run_job(inbox, start_job, FailAfterWriteSink(output))
    inbox.deliver(*rest)
    query, late_df = run_job(inbox, start_job, output)

    emitted, dropped = expected_reach_corrections(clicks, 2 * HOUR)
    assert row_multiset(output.read(spark)) == row_multiset(emitted)
    assert row_multiset(late_df.select("seq")) == row_multiset(dropped)
    cutoff_ms = max(click[-1] for click in clicks) - DELAY - 2 * HOUR
    correctable_keys = {
        (time // HOUR, ad, device)
        for *_, ad, device, time in clicks
        if time // HOUR >= cutoff_ms // HOUR
    }
    assert dropped and count_state_rows(query) == len(correctable_keys)
    assert read_batch_state_rows(inbox).count() == len(
        {key[:2] for key in correctable_keys}
    )


def test_corrections_do_not_rescan_counted_clicks(inbox):
    columns_read = set()

    class ColumnRecordingSink(Sink):
        def deliver(self, df, label):
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            columns_read.update(
                name
                for i in range(leaves.size())
                for name in leaves.apply(i).schema().fieldNames()
            )

    inbox.deliver(as_messages(["1,a,0", f"1,a,{2 * HOUR}", "1,b,1"]))
    run_job(inbox, reach.start_reach_corrections, ColumnRecordingSink())
    assert "arrival_ms" in columns_read and not columns_read & {
        "first_click",
        "watermark_ms",
    }


def test_corrections_handle_hot_key_duplicates_and_null_or_empty_messages(
    spark, inbox, tiny_slices
):
    clicks = [(0, 0, 1, "", 0), (1, 1, 2, "a", 2 * HOUR)]
    clicks += [(seq, seq // 2, 1, f"d{seq % 70}", 5) for seq in range(2, 100)]
    first, second = split_into_batches(as_lines(clicks), 50)
    inbox.deliver(
        [*first, *first[::3], (998, 0, 0, None)], [(999, 0, 0, "")], second * 2
    )
    output = inbox.table("reach", reach.CORRECTED_REACH)
    run_job(inbox, reach.start_reach_corrections, output)
    assert row_multiset(output.read(spark)) == row_multiset(
        expected_reach_corrections(clicks, 24 * HOUR)[0]
    )


def test_closed_windows_are_independent_of_batching_and_failures(spark, inbox):
    output = inbox.table("reach", reach.CLOSED_REACH)
    first, second, *rest = split_into_batches(as_lines(CLICKS), 50, 111, 112, 190)
    inbox.deliver([*first, (999, 0, 0, "not a click")])
    run_job(inbox, reach.start_reach_job, output)
    inbox.deliver(second)
    with pytest.raises(StreamingQueryException, match="connection lost"):
        run_job(inbox, reach.start_reach_job, FailAfterWriteSink(output))
    inbox.deliver(*rest)
    _, late_df = run_job(inbox, reach.start_reach_job, output)

    assert len(LATE) > 10
    assert row_multiset(output.read(spark)) == row_multiset(CLOSED_WINDOW_COUNTS)
    assert row_multiset(late_df) == row_multiset(LATE)
    assert row_multiset(inbox.quarantine.read(spark)) == row_multiset(
        [(999, 0, 0, "not a click", "too_few_fields")]
    )
    state_dirs = sorted((inbox.root / "checkpoint/carry").glob("after=*"))
    assert len(state_dirs) == 3
    open_windows_df = read_buffered_rows(inbox, "devices", WATERMARK).where(
        f"window_end_ms >= {WATERMARK}"
    )
    assert open_windows_df.drop("dev_id").distinct().count() == len(COUNTS) - len(
        CLOSED_WINDOW_COUNTS
    )


def test_running_counts_are_current_after_every_run(spark, inbox):
    table = reach.running_reach_table(str(inbox.root / "reach"))
    first, *rest = split_into_batches(as_lines(CLICKS), 77, 150)
    inbox.deliver(first)
    query, _ = run_job(inbox, reach.start_running_reach_job, table)
    assert row_multiset(table.read(spark)) == row_multiset(
        expected_reach(CLICKS[:77])[0]
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == 77
    inbox.deliver(*rest)
    run_job(inbox, reach.start_running_reach_job, table)
    assert row_multiset(table.read(spark)) == row_multiset(COUNTS)


def test_late_click_report_preserves_watermark_across_restarts(spark, inbox):
    report = inbox.table("late", reach.LATE_CLICK)
    for batch in split_into_batches(as_lines(CLICKS), LATE[0][0], LATE[-1][0]):
        inbox.deliver(batch, [])
        await_query(
            reach.start_late_click_report(
                inbox.stream(), report, inbox.run, quarantine=inbox.quarantine
            )
        )
    assert row_multiset(report.read(spark)) == row_multiset(LATE)


def test_stop_on_invalid_fails_on_first_invalid_message(spark, inbox):
    output = inbox.table("reach", reach.CLOSED_REACH)
    inbox.deliver(as_messages(["1,a,0", "x,a,0", "1,a,x", "1,a,99999999"])[::-1])
    with pytest.raises(
        StreamingQueryException, match="seq=1, shard=0, arrival_ms=1, error=bad_id"
    ):
        run_job(inbox, reach.start_reach_job, output, StopOnInvalid())
    assert output.is_empty(spark)


def test_distinct_in_window_deduplicates_devices_and_evicts_state(spark, tmp_path):
    inbox = StreamHarness(spark, tmp_path, "ad_id int, dev_id string, time_ms bigint")
    output = inbox.table("devices", "window_end_ms bigint, ad_id int, dev_id string")

    def run_stream(sink):
        return await_query(
            start_stream(
                event_time.distinct_in_window(inbox.stream()), sink, inbox.run, "update"
            )
        )

    inbox.deliver([(1, "a", 5), (1, "a", 6), (1, "z", -1)])
    with pytest.raises(StreamingQueryException):
        run_stream(FailAfterWriteSink(output))
    inbox.deliver([(1, "a", 4), (1, "b", 7)], [(1, "b", 8), (1, "a", 2 * HOUR)])
    query = run_stream(output)
    assert row_multiset(output.read(spark)) == row_multiset(
        [(0, 1, "z"), (HOUR, 1, "a"), (HOUR, 1, "b"), (3 * HOUR, 1, "a")]
    )
    assert count_state_rows(query) == 1


def test_native_watermark_counts_restore_open_windows_after_restart(spark, tmp_path):
    inbox = StreamHarness(spark, tmp_path, "ad_id int, dev_id string, time_ms bigint")
    output = inbox.table("reach", reach.CLOSED_REACH)
    for batch in (
        [(1, "a", -1), (1, "a", 1), (1, "b", HOUR + DELAY)],
        [(1, "late", -1), (1, "a", 2), (1, "c", 3)],
    ):
        inbox.deliver(batch)
        await_query(
            event_time.start_windowed_distinct_count(inbox.stream(), output, inbox.run)
        )
        assert row_multiset(output.read(spark)) == row_multiset([(0, 1, 1)])
    inbox.deliver([(1, "b", HOUR + DELAY + 1)])
    query = await_query(
        event_time.start_windowed_distinct_count(inbox.stream(), output, inbox.run)
    )
    assert row_multiset(output.read(spark)) == row_multiset([(0, 1, 1), (HOUR, 1, 2)])
    assert count_state_rows(query) == 1


def test_batch_split_finds_same_late_clicks_as_streaming(spark):
    on_time_df, late_df = split_late(create_df(spark, as_rows(CLICKS), schemas.CLICK))
    assert row_multiset(late_df.select("seq")) == row_multiset(row[:1] for row in LATE)
    assert row_multiset(on_time_df.unionByName(late_df)) == row_multiset(
        as_rows(CLICKS)
    )
