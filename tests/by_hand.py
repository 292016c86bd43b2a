"""Reference implementations of the jobs that process one event at a time. Events are (seq, arrival, key, text, time)."""

from __future__ import annotations

import random
from collections import defaultdict

HOUR, DELAY, TIMEOUT = 3_600_000, 60_000, 120_000


def generate_random_events(seed, count, keys, texts, arrival_gaps, lags):
    """Generate events in arrival order, many of them in the same millisecond."""
    rng, arrival, events = random.Random(seed), 0, []
    for seq in range(count):
        arrival += rng.choice(arrival_gaps)
        events.append(
            (
                seq,
                arrival,
                rng.choice(keys),
                rng.choice(texts),
                arrival - rng.choice(lags),
            )
        )
    return events


def as_lines(events):
    return [
        (seq, 0, arrival, f"{key},{text},{time}")
        for seq, arrival, key, text, time in events
    ]


def as_rows(events):
    return [(seq, 0, *rest) for seq, *rest in events]


def split_into_batches(rows, *boundaries):
    """Split ``rows`` at ``boundaries`` and reverse each batch, since order is only guaranteed between batches."""
    return [
        rows[start:end][::-1]
        for start, end in zip((0, *boundaries), (*boundaries, len(rows)))
    ]


def expected_reach(clicks):
    """Return the counts (window end, ad, devices, update time), the late clicks, and the final watermark."""
    devices = defaultdict(set)
    updated_at = {}
    late = []
    watermark = float("-inf")
    for seq, arrival, ad, device, time in clicks:
        window_end = (time // HOUR + 1) * HOUR
        if watermark > window_end:
            late.append((seq, ad, device, time, window_end, watermark))
        elif device not in devices[window_end, ad]:
            devices[window_end, ad].add(device)
            updated_at[window_end, ad] = arrival
        watermark = max(watermark, time - DELAY)
    return (
        [(*key, len(seen), updated_at[key]) for key, seen in devices.items()],
        late,
        watermark,
    )


def expected_reach_corrections(clicks, allowed_lateness_ms):
    """Return the emitted rows (window end, ad, revision, devices, arrival) and the dropped clicks' sequence numbers."""
    devices, revisions, emitted, dropped, watermark = (
        defaultdict(set),
        defaultdict(int),
        [],
        [],
        float("-inf"),
    )
    for seq, arrival, ad, device, time in clicks:
        group_key = ((time // HOUR + 1) * HOUR, ad)
        if watermark > group_key[0] + allowed_lateness_ms:
            dropped.append((seq,))
        elif device not in devices[group_key]:
            devices[group_key].add(device)
            if watermark > group_key[0]:
                revisions[group_key] += 1
                emitted.append(
                    (*group_key, revisions[group_key], len(devices[group_key]), arrival)
                )
        emitted += [
            (*key, 0, len(seen), arrival)
            for key, seen in devices.items()
            if watermark <= key[0] < time - DELAY
        ]
        watermark = max(watermark, time - DELAY)
    return emitted, dropped


def expected_watermark_alerts(views):
    """Return the alerts and late views, both as (seq, user, time, watermark), and the pending timers."""
    timers, fired, late, watermark = {}, [], [], float("-inf")
    for seq, _, user, page, time in views:
        watermark = max(watermark, time)
        late += [(seq, user, time, watermark)] * (time < watermark)
        timers[user] = None if page == "shop_page" else (seq, user, time + TIMEOUT)
        fired += [
            (*timer, watermark)
            for timer in timers.values()
            if timer and timer[-1] < watermark
        ]
        timers = {
            user: timer
            for user, timer in timers.items()
            if timer and timer[-1] >= watermark
        }
    return fired, late, list(timers.values())


def expected_arrival_alerts(views):
    """Return the alerts (seq, user, deadline, fired) from arrival-time timers that fire by the last arrival."""
    timers, fired = {}, []
    for seq, arrival, user, page, time in views:
        timer = timers.pop(user, None)
        if timer and timer[-1] < arrival:
            fired.append(timer)
        if page != "shop_page":
            timers[user] = (seq, user, time + TIMEOUT, max(time + TIMEOUT, arrival))
    return fired + [timer for timer in timers.values() if timer[-1] <= views[-1][1]]


def expected_event_time_alerts(views):
    """Return the event-time alerts (user, deadline)."""
    return [
        (user, time + TIMEOUT)
        for seq, _, user, page, time in views
        if page != "shop_page"
        and not any(
            u == user and (time, seq) < (t, s) and t <= time + TIMEOUT
            for s, _, u, _, t in views
        )
    ]


def expected_goal_missed_alerts(views):
    """Return (seq, user, deadline) for each view whose user does not reach the shop page within the timeout."""
    return [
        (seq, user, time + TIMEOUT)
        for seq, _, user, _, time in views
        if not any(
            u == user and page == "shop_page" and time <= t <= time + TIMEOUT
            for _, _, u, page, t in views
        )
    ]
