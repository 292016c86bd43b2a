"""Test queries on small synthetic tables against hand-computed results."""

from __future__ import annotations

import pytest

from clicktide.plans.catalog import all_queries
from tests.odd_tables import write_tables
from tests.support import as_messages, row_multiset

HOUR = 3_600_000
MIDNIGHT = 1_578_268_800_000

TABLES = {
    # (seq, shard, arrival, ad, device, time). Click 3 closes the first window, and shard 1 catches up at click 5.
    "ad_clicks": [
        (2, 0, 10, 1, "a", 100),
        (1, 1, 20, 1, "a", 50),
        (1, 1, 20, 1, "a", 50),
        (3, 0, 30, 1, "b", HOUR + 60_001),
        (4, 1, 40, 1, "c", 200),
        (5, 1, 700_000, 1, "a", HOUR + 70_000),
        (6, 1, 700_010, 2, "a", 300),
        (7, 1, 700_020, None, "a", 300),
    ],
    # (seq, shard, arrival, user, page, time). The shop view meets the deadline but arrives after user 2 advances the watermark.
    "page_views": [
        (1, 0, 10, 1, "home", 0),
        (2, 0, 20, 2, None, 200_000),
        (2, 0, 20, 2, None, 200_000),
        (3, 0, 30, 1, "shop_page", 120_000),
        (4, 0, 40, 1, "news", 240_001),
    ],
    # Overnight clicks on three ads. The second click is exactly on the hour, and the third exactly one minute later.
    "click_messages": as_messages(
        [
            "411,1,1578269460000",
            "411,2,1578272400000",
            "411,3,1578272460000",
            "411,2,1578278940000",
            "412,3,1578282540000",
            "412,4,1578282900000",
            "411,6,1578282920000",
            "416,5,1578283080000",
            "416,5,1578283080000",
            "416, 5, 7",
            "416,5,x",
        ]
    ),
    # Views from a single user. The second falls exactly on the inactivity deadline of the first.
    "view_messages": as_messages(
        [
            f"411,page1,{time}"
            for time in (1578269460000, 1578269580000, 1578269760000, 1578271800000)
        ]
        + [None]
    ),
    "student_messages": as_messages(
        ["{id:1,age:5}", "{id:1,age:5}", "{id:1,age:6}", "{id:1,age:5}", "{age:1.5}"]
    ),
    "students": [
        (1, "a", None, 5),
        (1, "a", None, 5),
        (1, "a", "", 5),
        (2, None, None, 0),
    ],
}

CLOSED_HOURS = [
    (MIDNIGHT + HOUR, 411, 1),
    (MIDNIGHT + 2 * HOUR, 411, 2),
    (MIDNIGHT + 3 * HOUR, 411, 1),
]

EXPECTED = {
    "hourly_ad_reach_job": CLOSED_HOURS,
    "running_ad_reach_job": [
        *(
            (*row, last_change_seq)
            for row, last_change_seq in zip(CLOSED_HOURS, (0, 2, 3))
        ),
        *(
            (MIDNIGHT + 4 * HOUR, *rest)
            for rest in [(411, 1, 6), (412, 2, 5), (416, 1, 7)]
        ),
    ],
    "event_time_alert_job": [(411, 1578269700000), (411, 1578269880000)],
    "first_clicks_per_hour": [
        (HOUR, 1, "a", 2, 100, 2),
        (HOUR, 1, "c", 4, 200, 1),
        (HOUR, 2, "a", 6, 300, 1),
        (2 * HOUR, 1, "b", 3, HOUR + 60_001, 1),
        (2 * HOUR, 1, "a", 5, HOUR + 70_000, 1),
    ],
    "running_ad_reach_history": [
        (HOUR, 1, "a", 10, 1),
        (HOUR, 1, "c", 40, 2),
        (HOUR, 2, "a", 700_010, 1),
        (2 * HOUR, 1, "b", 30, 1),
        (2 * HOUR, 1, "a", 700_000, 2),
    ],
    "trailing_day_ad_reach": [
        *((hour * HOUR, 1, 2 if hour in (1, 25) else 3) for hour in range(1, 26)),
        *((hour * HOUR, 2, 1) for hour in range(1, 25)),
    ],
    "cumulative_ad_reach": [
        (HOUR, 1, 2, 0, 2),
        (2 * HOUR, 1, 1, 1, 3),
        (HOUR, 2, 1, 0, 1),
    ],
    "late_clicks_by_slowest_shard": [(6, 1, 2, HOUR, HOUR + 1)],
    "window_close_times": [(HOUR, 3, 30 - HOUR, 2, 2), (2 * HOUR, None, None, 2, 0)],
    "watermark_delay_sweep": [
        *((delay, 2, 2) for delay in (0, 10_000, 60_000)),
        *((delay, 0, 0) for delay in (300_000, 1_800_000, 7_200_000)),
    ],
    "out_of_order_views": [(3, 1, 120_000, 80_000)],
    "watermark_alerts_replay": [(1, 1, 120_000, 20)],
    "browsing_sessions": [
        (1, 0, 240_000, 2, 1, "shop_page", False),
        (1, 240_001, 360_001, 1, 0, "news", True),
        (2, 200_000, 320_000, 1, 0, None, True),
    ],
    "student_change_history": [
        (1, 1, None, None, 5, 0, 2),
        (1, 2, None, None, 6, 2, 3),
        (1, 3, None, None, 5, 3, None),
    ],
    "student_table_dedup": [
        (1, "a", None, 5, 2, 2),
        (1, "a", "", 5, 1, 2),
        (2, None, None, 0, 1, 1),
    ],
    "shard_stalls": [(0, 30, None), (1, 40, 700_000)],
    "rejected_message_reasons": [
        ("click_messages", "bad_time", 2, 9, 9, 10),
        ("view_messages", "empty", 1, 4, 4, 4),
        ("student_messages", "bad_age", 1, 4, 4, 4),
    ],
    "resent_message_profile": [
        ("click_messages", 1, 7, 0),
        ("click_messages", 2, 1, 1),
        ("view_messages", 1, 4, 0),
        ("student_messages", 1, 1, 0),
        ("student_messages", 3, 1, 3),
    ],
    "quarantine_replay_job": [
        ("click_messages", 9, True, 416, "5", 7),
        ("click_messages", 10, False, None, None, None),
        ("view_messages", 4, False, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("examples"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(spark, data_dir, name):
    assert row_multiset(all_queries()[name](spark, data_dir)) == row_multiset(
        EXPECTED[name]
    )


def test_lockstep_devices_are_counted_once(spark, tmp_path):
    pairs = [(ad, device) for ad in (1, 2, 3) for device in "ab"] + [(1, "c"), (2, "c")]
    clicks = [
        (seq, 0, 0, ad, device, 1_000 * ad + seq)
        for seq, (ad, device) in enumerate(pairs)
    ]
    counts_df = all_queries()["ad_reach_without_lockstep"](
        spark, write_tables(tmp_path, ad_clicks=clicks)
    )
    assert row_multiset(counts_df) == row_multiset(
        [(1, 3, 2, 2), (2, 3, 2, 2), (3, 2, 2, 1)]
    )
