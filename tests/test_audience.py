from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from clicktide.operators import lockstep
from clicktide.operators.audience import audience_overlap, greedy_coverage
from clicktide.operators.components import connected_components
from clicktide.operators.lockstep import lockstep_groups
from tests.support import row_multiset, create_df

CLICK = "ad_id int, dev_id string, time_ms bigint"


def random_clicks(seed, num_clicks, num_ads, num_devices, duration_seconds):
    rng = random.Random(seed)
    return [
        (
            rng.randrange(num_ads),
            str(int(num_devices * rng.random() ** 2)),
            rng.randrange(duration_seconds * 1_000) - 1_000,
        )
        for _ in range(num_clicks)
    ]


def audiences(clicks):
    devices_by_ad = defaultdict(set)
    for ad, device, _ in clicks:
        devices_by_ad[ad].add(device)
    return dict(sorted(devices_by_ad.items()))


def groups_of(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def brute_force_lockstep_groups(clicks):
    buckets_by_device = defaultdict(set)
    for ad, device, time in clicks:
        buckets_by_device[device].add((ad, time // 1_000))
    return groups_of(
        (a, b)
        for a, b in combinations(buckets_by_device, 2)
        if len({ad for ad, _ in buckets_by_device[a] & buckets_by_device[b]}) >= 3
    )


@pytest.mark.parametrize("tile", [1, 4])
def test_overlap_is_exact_when_a_device_spans_many_tiles(spark, tiny_slices, tile):
    clicks = random_clicks(1, 150, 25, 40, 1) + [(ad, "", 0) for ad in range(70)]
    pairs = combinations(audiences(clicks).items(), 2)
    expected = [(a, b, len(x & y), len(x & y) / len(x | y)) for (a, x), (b, y) in pairs]
    assert row_multiset(
        audience_overlap(create_df(spark, clicks, CLICK), tile=tile)
    ) == row_multiset(expected)


@pytest.mark.parametrize("shortlist", [2, 64])
def test_greedy_coverage_is_independent_of_shortlist_size(spark, shortlist):
    clicks = random_clicks(2, 90, 12, 20, 1)
    devices_by_ad, covered, expected = audiences(clicks), set(), []
    while (
        new_devices := devices_by_ad[
            ad := max(devices_by_ad, key=lambda ad: len(devices_by_ad[ad] - covered))
        ]
        - covered
    ):
        covered |= new_devices
        expected.append((len(expected) + 1, ad, len(new_devices), len(covered)))
    assert 3 < len(expected) < 10
    assert row_multiset(
        greedy_coverage(create_df(spark, clicks, CLICK), 10, shortlist=shortlist)
    ) == row_multiset(expected)


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(999, n) for n in range(300, 340)]
    edges = [*chain, *star, (500, 501), (501, 500), (503, 502)]
    assert row_multiset(
        connected_components(create_df(spark, edges, "a int, b int"))
    ) == row_multiset(groups_of(edges))


@pytest.mark.parametrize(
    ("count", "ads", "devices", "seconds"), [(420, 6, 120, 4), (900, 8, 25, 150)]
)
def test_lockstep_groups_match_brute_force_for_dense_and_sparse_buckets(
    spark, count, ads, devices, seconds
):
    clicks = random_clicks(3, count, ads, devices, seconds)
    clicks += [
        (ad, device, second * 1_000)
        for ad in (100, 101)
        for device in "xy"
        for second in range(3)
    ]
    expected = brute_force_lockstep_groups(clicks)
    assert 2 < len(expected) < len({device for _, device, _ in clicks}) - 2
    assert row_multiset(
        lockstep_groups(create_df(spark, clicks, CLICK))
    ) == row_multiset(expected)


def test_large_buckets_avoid_pairwise_comparison(spark):
    clicks = spark.range(60_000).selectExpr(
        "explode(if(id < 30000, array(1, 2, 3), array(1, 2))) AS ad_id",
        "format_string('%05d', id) AS dev_id",
        "0L AS time_ms",
    )
    assert row_multiset(
        lockstep_groups(clicks).groupBy("group_id", "group_size").count()
    ) == row_multiset([("00000", 30_000, 30_000)])


def test_premerging_groups_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(lockstep, "_MAX_WORK_PER_ROW", 0)
    monkeypatch.setattr(lockstep, "_CROWD_PART", 3)
    rng = random.Random(0)
    buckets = [(rng.randrange(8), rng.randrange(40) * 1_000) for _ in range(25)]
    clicks = random_clicks(4, 700, 8, 90, 40)
    clicks += [
        (ad, f"bot-{bot}", time)
        for bot in range(20)
        for ad, time in buckets
        if rng.random() < 0.6
    ]
    expected = brute_force_lockstep_groups(clicks)
    assert 25 < len(expected) < 100
    assert row_multiset(
        lockstep_groups(create_df(spark, clicks, CLICK))
    ) == row_multiset(expected)
