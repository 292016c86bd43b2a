"""Check that estimates stay within their error bounds on edge-case rows and at device cardinalities beyond a sketch's exact range."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from clicktide.functions.epoch import DAY_MS, HOUR_MS
from clicktide.plans import audience, lateness
from tests.odd_tables import write_tables
from tests.support import connect_duckdb


@pytest.fixture(scope="module", params=["odd", "large"])
def data_dir(request, odd_dir, tmp_path_factory):
    if request.param == "odd":
        return odd_dir
    rng, clicks = random.Random(0), []
    for seq in range(200_000):
        time = rng.choice([0, HOUR_MS, DAY_MS, 2 * DAY_MS])
        ad = int(60 * rng.random() ** 6)
        device = int(150_000 * rng.random() ** 3)
        clicks.append(
            (
                seq,
                seq // 150_000,
                time + int(rng.paretovariate(0.7)),
                ad,
                str(device or ""),
                time,
            )
        )
    return write_tables(tmp_path_factory.mktemp("large"), ad_clicks=clicks)


@pytest.fixture(scope="module")
def clicks(data_dir):
    rows = (
        connect_duckdb(data_dir)
        .sql("SELECT ad_id, dev_id, time_ms, shard, arrival_ms FROM ad_clicks")
        .fetchall()
    )
    return [row for row in rows if None not in row]


def devices_by(clicks, get_group_keys):
    devices = defaultdict(set)
    for ad, device, time, *_ in clicks:
        for key in get_group_keys(ad, time):
            devices[key].add(device)
    return devices


def assert_close(estimates_df, devices_by_key):
    rows = estimates_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(list(devices_by_key))
    errors = [
        (abs(row[2] - len(devices_by_key[row[:2]])), len(devices_by_key[row[:2]]))
        for row in rows
    ]
    assert all(error <= max(0.15 * count, 5) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.99 * len(
        errors
    )


def test_hourly_reach(spark, data_dir, clicks):
    watermark = max(click[2] for click in clicks) - 60_000
    hourly_devices = devices_by(
        clicks, lambda ad, time: [((time // HOUR_MS + 1) * HOUR_MS, ad)]
    )
    closed_windows = {
        key: devices for key, devices in hourly_devices.items() if key[0] < watermark
    }
    assert_close(
        audience.approx_hourly_ad_reach_stream(spark, data_dir), closed_windows
    )


def test_reach_from_summaries(spark, data_dir, clicks):
    def get_cube_keys(ad, time):
        return [
            (day, key)
            for day in ((time // DAY_MS + 1) * DAY_MS, None)
            for key in (ad, None)
        ]

    assert_close(
        audience.approx_reach_from_summaries(spark, data_dir),
        devices_by(clicks, get_cube_keys),
    )


def test_overlap(spark, data_dir, clicks):
    counts = Counter(click[0] for click in clicks)
    devices_by_ad = devices_by(clicks, lambda ad, _: [ad])
    top_ads = sorted(counts, key=lambda ad: (-counts[ad], ad))[:50]
    rows = audience.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(top_ads), 2))
    for a, b, intersection_estimate, union_estimate in rows:
        intersection_size = len(devices_by_ad[a] & devices_by_ad[b])
        union_size = len(devices_by_ad[a]) + len(devices_by_ad[b]) - intersection_size
        assert max(
            abs(intersection_estimate - intersection_size),
            abs(union_estimate - union_size),
        ) <= max(0.05 * union_size, 2)


def test_heavy_hitter_devices(spark, data_dir, clicks):
    counts = Counter(click[1] for click in clicks)
    estimates = dict(audience.heavy_click_devices(spark, data_dir).collect())
    assert {
        device for device, count in counts.items() if 1_000 * count >= len(clicks)
    } <= set(estimates)
    for device, estimate in estimates.items():
        assert (
            2_000 * counts[device]
            >= len(clicks)
            >= 2_000 * abs(estimate - counts[device])
        )


def test_delay_quantiles(spark, data_dir, clicks):
    delays = defaultdict(list)
    for delay, shard in sorted(
        (arrival - time, shard) for _, _, time, shard, arrival in clicks
    ):
        delays[shard].append(delay)
    rows = sorted(lateness.click_delay_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (s, p, len(delays[s])) for s in sorted(delays) for p in lateness.PERMILLES
    ]
    assert rows == sorted(rows, key=lambda row: (row.shard, row.delay_ms))
    for shard, permille, count, delay in rows:
        lower_rank = bisect_left(delays[shard], delay)
        upper_rank = bisect_right(delays[shard], delay)
        assert lower_rank < upper_rank
        assert (
            1_000 * lower_rank <= (permille + 1) * count
            and 1_000 * upper_rank >= (permille - 1) * count
        )
