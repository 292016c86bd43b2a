"""Check that model labels are exact and compare predictions with simple baselines on the held-out day."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from clicktide.functions.epoch import DAY_MS, HOUR_MS
from clicktide.models import markov
from clicktide.models.markov import goal_probabilities
from clicktide.models.rates import RateModel
from clicktide.models.rhythm import DailySeasonality
from clicktide.plans import predictions
from clicktide.plans.reach_sql import HOURLY_AD_REACH_BACKFILL
from clicktide.plans.shared_sql import ALERTS
from clicktide.plans.visits_sql import ALERT_FOLLOW_UP
from tests.by_hand import as_rows, generate_random_events
from tests.odd_tables import write_tables
from tests.support import connect_duckdb, create_df

MOVE = "page string, move string, next_page string"

SILENCES = f"WITH {ALERTS} SELECT (seq, user_id), page, time_ms, CAST(silent AS INT) FROM followed WHERE NOT is_shop"

RETURNS = f"""
WITH {ALERTS} SELECT (user_id, alert_ms), page, alert_ms, CAST(coalesce(shop_ms <= alert_ms + 1800000, false) AS INT)
FROM alerts JOIN ({ALERT_FOLLOW_UP}) USING (user_id, alert_ms)"""


@pytest.fixture(params=["odd", "sf0.01", "sf0.1"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else f"{data_root}/{request.param}"


@pytest.mark.parametrize(
    ("query", "examples_sql", "label_takes_ms", "slack"),
    [
        (predictions.silence_prediction, SILENCES, 120_000, 1.03),
        (predictions.alert_return_propensity, RETURNS, 1_800_000, 1.05),
    ],
    ids=["silence", "return"],
)
def test_scores_against_page_mean_baseline(
    spark, data_dir, query, examples_sql, label_takes_ms, slack
):
    conn = connect_duckdb(data_dir)
    examples = conn.sql(examples_sql).fetchall()
    cutoff_ms = (
        conn.sql("SELECT max(arrival_ms) FROM page_views").fetchall()[0][0] - DAY_MS
    )
    held_out = {
        key: (page, label) for key, page, time, label in examples if time >= cutoff_ms
    }
    rows = query(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, label) for key, (_, label) in held_out.items()
    )
    assert rows and all(0 <= row.score <= 1 for row in rows)

    train_labels = defaultdict(list)
    for _, page, time, label in examples:
        if time < cutoff_ms - label_takes_ms:
            train_labels[page].append(label)
    if len(rows) >= 300:
        page_means = {page: fmean(labels) for page, labels in train_labels.items()}
        global_mean = fmean(
            label for labels in train_labels.values() for label in labels
        )
        baseline_mse = fmean(
            (page_means.get(page, global_mean) - label) ** 2
            for page, label in held_out.values()
        )
        assert (
            fmean((row.score - row.label) ** 2 for row in rows) <= slack * baseline_mse
        )


@pytest.mark.parametrize(
    "query", [predictions.silence_prediction, predictions.alert_return_propensity]
)
def test_future_views_do_not_leak_into_scores(spark, tmp_path_factory, query):
    views = generate_random_events(
        4,
        600,
        [1, 2, 3],
        ["a", "b", None, "shop_page"],
        [1_000, 60_000, 1_200_000],
        [0],
    )
    changed = views[:540] + [
        (seq, arrival, user, "shop_page", time)
        for seq, arrival, user, _, time in views[540:]
    ]
    data_dirs = (
        write_tables(tmp_path_factory.mktemp("views"), page_views=as_rows(rows))
        for rows in (views, changed)
    )
    before, after = (
        {row[:2]: row.score for row in query(spark, path).collect()}
        for path in data_dirs
    )
    assert len(after) > 20
    assert after == pytest.approx({key: before[key] for key in after})


def test_forecast_against_seasonal_naive_baseline(spark, data_dir):
    conn = connect_duckdb(data_dir)
    reach = Counter(
        {
            (end, ad): count
            for end, ad, count in conn.sql(HOURLY_AD_REACH_BACKFILL).fetchall()
        }
    )
    cutoff_ms = (
        conn.sql("SELECT max(arrival_ms) FROM ad_clicks").fetchall()[0][0]
        // HOUR_MS
        * HOUR_MS
        - DAY_MS
    )
    keys = [
        (cutoff_ms + hour * HOUR_MS, ad)
        for ad in {ad for end, ad in reach if end <= cutoff_ms}
        for hour in range(1, 25)
    ]
    rows = predictions.hourly_reach_forecast(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted((*key, reach[key]) for key in keys)
    assert rows and all(
        math.isfinite(row.forecast) and row.forecast >= 0 for row in rows
    )
    if len(rows) >= 1_000:
        baseline_mse = fmean(
            (reach[end - DAY_MS, ad] - reach[end, ad]) ** 2 for end, ad in keys
        )
        assert (
            fmean((row.forecast - row.device_count) ** 2 for row in rows)
            <= baseline_mse
        )


def test_forecast_learns_seasonality_and_level_shift_but_ignores_spike(spark):
    cutoff_ms = 20_000 * DAY_MS
    counts = [
        (
            cutoff_ms - day * DAY_MS + (hour + 1) * HOUR_MS,
            ad,
            2_000 if day == 1 else 1_000,
        )
        for day in range(1, 6)
        for hour in range(24)
        for ad in (1, 2)
        if ad == 1 or hour >= 6
    ]
    spike_row = (cutoff_ms - 2 * DAY_MS + HOUR_MS, 2, 500_000)
    bad_timestamp_row = (0, 3, 5)
    history_df = create_df(
        spark,
        [*counts, spike_row, bad_timestamp_row],
        "window_end_ms bigint, ad_id int, devices bigint",
    )
    forecast = {
        row[:2]: row.forecast
        for row in DailySeasonality.fit(history_df, "ad_id", "devices", cutoff_ms)
        .forecast()
        .collect()
    }
    expected = {
        (end + DAY_MS, ad): count
        for end, ad, count in counts
        if end > cutoff_ms - DAY_MS
    }
    assert forecast == pytest.approx(
        {key: expected.get(key, 0) for key in forecast}, abs=20
    )
    assert len(forecast) == 3 * 24


def test_forecast_adapts_to_ad_launch(spark):
    cutoff_ms, rng = 20_000 * DAY_MS, random.Random(1)
    steady = [
        (cutoff_ms - hour * HOUR_MS, ad, rng.randint(1, 3))
        for hour in range(5 * 24)
        for ad in range(20)
    ]
    launched = [
        (cutoff_ms - 3 * DAY_MS, 99, 1),
        *((cutoff_ms - hour * HOUR_MS, 99, 30) for hour in range(24)),
    ]
    history_df = create_df(
        spark, steady + launched, "window_end_ms bigint, ad_id int, devices bigint"
    )
    for row in (
        DailySeasonality.fit(history_df, "ad_id", "devices", cutoff_ms)
        .forecast()
        .collect()
    ):
        assert row.forecast == (
            pytest.approx(30, abs=2) if row.ad_id == 99 else pytest.approx(2, abs=1.6)
        )


def test_max_hour_weight_caps_high_volume_hour(spark):
    low_volume_rows = [
        (hour * HOUR_MS, "a", 0) for hour in range(100) for _ in range(5)
    ]
    examples_df = create_df(
        spark,
        low_volume_rows + [(-1, "a", 1)] * 500,
        "time_ms bigint, page string, label int",
    )
    odds = [
        math.exp(
            RateModel.fit(examples_df, [], "time_ms", max_hour_weight=cap).intercept
        )
        for cap in (None, 8)
    ]
    assert odds == pytest.approx([1, 41 / 501])


def test_shop_probabilities_satisfy_absorption_equations(spark, data_dir):
    transitions_sql = f"""
    WITH {ALERTS} SELECT page, silent, next_is_shop, lead(page) OVER (PARTITION BY user_id ORDER BY time_ms, seq)
    FROM followed QUALIFY NOT is_shop"""
    rows = predictions.shop_arrival_probability(spark, data_dir).collect()
    actual = {row.page: row.shop_probability for row in rows}
    next_state_probs = defaultdict(list)
    for page, silent, next_is_shop, next_page in (
        connect_duckdb(data_dir).sql(transitions_sql).fetchall()
    ):
        next_state_probs[page].append(
            0 if silent else 1 if next_is_shop else actual[next_page]
        )
    assert Counter(row[:2] for row in rows) == Counter(
        (page, len(values)) for page, values in next_state_probs.items()
    )
    assert actual == pytest.approx(
        {page: fmean(values) for page, values in next_state_probs.items()}, abs=1e-12
    )


def test_long_page_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    length = 20_000
    calls = []
    original_narrow = markov._MarkovChain.narrow
    monkeypatch.setattr(
        markov._MarkovChain,
        "narrow",
        lambda chain, bounds: calls.append(chain) or original_narrow(chain, bounds),
    )
    transitions = [(str(page), "other", str(page + 1)) for page in range(1, length)]
    terminal_transitions = [(str(length), "goal", None), (str(length), "silence", None)]
    rows = goal_probabilities(
        create_df(spark, transitions + terminal_transitions, MOVE)
    ).collect()
    assert [row.probability for row in rows] == pytest.approx([0.5] * length, abs=1e-12)
    assert len(calls) <= math.log2(length)


def test_goal_probabilities_handle_cycles_dead_ends_and_rare_pages(spark):
    cycles = [("a", "other", None), (None, "other", "a"), ("a", "other", "a")] * 5_000
    exits = [
        ("a", "goal", None),
        ("a", "silence", None),
        ("a", "other", "rare"),
        ("a", "other", "dead"),
    ]
    long_tail = [("rare", "goal", None)] * 99 + [
        ("rare", "other", "a"),
        ("dead", "other", "end"),
        ("end", "silence", None),
    ]
    result_df = goal_probabilities(create_df(spark, cycles + exits + long_tail, MOVE))
    actual = {page: probability for page, _, probability in result_df.collect()}
    prob_from_a = 1.99 / 3.99
    expected = {
        "a": prob_from_a,
        None: prob_from_a,
        "rare": 0.99 + prob_from_a / 100,
        "dead": 0,
        "end": 0,
    }
    assert actual == pytest.approx(expected, abs=1e-10)
    assert actual["dead"] == actual["end"] == 0
