"""Small test tables covering edge cases. All data, including passwords and malformed messages, is synthetic."""

from __future__ import annotations

import datetime
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from clicktide import schemas
from tests.support import arrow_table

HOUR = 3_600_000
START = 1_741_305_600_000
EVENT = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"

ADS = [7] * 4 + [-3, 0, 11, 12, 13, 14, 15, 16, 17, 18, 19, 2**31 - 1]
DEVICES = ["hot"] * 12 + [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "￿",
    "\U0001f331",
    *map(str, range(15)),
]
USERS = [0] * 3 + [-1, 5, 6, 2**53 + 1, 2**53 + 2, 2**63 - 1]
PAGES = (
    ["shop_page"] * 3 + ["home"] * 3 + ["search", "", "SHOP_PAGE", "shop_page ", "商店"]
)
GAPS = [
    0,
    0,
    1,
    999,
    30_000,
    60_000,
    60_000,
    119_999,
    120_000,
    120_000,
    120_001,
    900_000,
    HOUR,
]
DELAYS = [0] * 8 + [1, 1_000, -1_000, 60_000, 60_001, 120_000, 400_000, HOUR, 5 * HOUR]
BAD_LINES = [
    None,
    "",
    ",,",
    "1,a",
    "1,a,",
    " 1,a,5",
    "1,a,5\n",
    "1,a,1.5",
    '1,"a,b",5',
    "x,a,5",
    f"1,a,{2**63}",
]
EDGE_CASE_JSON = [
    None,
    "",
    "null",
    "{}",
    '[{"id":1}]',
    '{"id":1}{"id":2}',
    '{"id":1} x',
    '{"id":1,}',
    '{"id":',
    '{"id":1.5}',
    '{"id":2147483648}',
    '{"id":1,"age":true}',
    '{"id":1,"age":""}',
    '{"id":1,"name":{"a":1}}',
    '{"id":1,"password":["a"]}',
    '{"id":1,"name":"{\\"a\\":1}"}',
    '{"id":"2","name":1.50,"password":false,"age":18.0}',
    "{id:3,name:'O\\'Neil \"x\"','age':1e1}",
    ' {"ID":4,"age":"x","age":5,"tutor":{"id":9},"tags":[]}\n',
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    clicks = _make_events(rng, 520, ADS, DEVICES)
    views = _make_events(rng, 520, USERS, PAGES)
    # The topics overlap the end of the archives, so some events appear in both.
    tables = {
        "ad_clicks": _archive(rng, clicks[:350] + _make_lockstep_clicks()),
        "page_views": _archive(rng, views[:350]),
        "click_messages": _make_line_messages(rng, clicks[330:] + clicks[40:50]),
        "view_messages": _make_line_messages(
            rng,
            views[330:]
            + [
                (arrival_ms, user, "home", ts + 5)
                for arrival_ms, user, _, ts in views[40:60]
            ],
        ),
        "student_messages": _make_student_messages(rng),
        "students": [_make_student(rng, range(4, 14)) for _ in range(60)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            arrow_table(rows, schemas.TABLES[name]), output_dir / f"{name}.parquet"
        )
    pq.write_table(
        arrow_table(_make_timestamped_events(rng, views), EVENT),
        output_dir / "events.parquet",
    )


def write_tables(output_dir: Path, **rows_by_table) -> str:
    """Write every table as Parquet and return the directory. Tables not in ``rows_by_table`` are empty."""
    for name, schema in {**schemas.TABLES, "events": EVENT}.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_events(rng, count, keys, texts):
    """Generate (arrival_ms, key, text, event_ms) rows, including tied, window-boundary and near-epoch timestamps."""
    events, time_ms, key = [], START, keys[0]
    for _ in range(count):
        time_ms += rng.choice(GAPS)
        if rng.random() < 0.15:
            time_ms = (time_ms // HOUR + 1) * HOUR + rng.choice(
                [-120_000, -1, 0, 60_000, 60_001]
            )
        key = key if rng.random() < 0.5 else rng.choice(keys)
        event_ms = rng.choices(
            [time_ms, 0, -1, -HOUR, -5 * HOUR - 7, time_ms + 2 * HOUR],
            [200, 2, 2, 2, 2, 1],
        )[0]
        events.append((time_ms + rng.choice(DELAYS), key, rng.choice(texts), event_ms))
        if rng.random() < 0.05:
            events.append((events[-1][0] + rng.choice(GAPS), *events[-1][1:]))
    return events


def _make_lockstep_clicks():
    """Generate clicks for a chain of six devices, where each adjacent pair clicks three ads less than a second apart."""
    return [
        (time_ms, ad_id, f"chain-{pair + member}", time_ms + 999 * member)
        for pair in range(5)
        for ad_id in (11, 12, 13)
        for member in (0, 1)
        for time_ms in [START + pair * HOUR + ad_id * 1_000]
    ]


def _with_seq_and_shard(rng, rows):
    """Prefix each (arrival_ms, ...) row with a sequence number, unrelated to arrival order, and a shard."""
    seq_numbers = rng.sample(range(10 * len(rows)), len(rows))
    return [
        (seq, rng.choice([0, 0, 1, 5]), *row) for seq, row in zip(seq_numbers, rows)
    ]


def _archive(rng, events):
    with_nulls = [
        (arrival_ms, *(None if rng.random() < 0.03 else field for field in fields))
        for arrival_ms, *fields in events
    ]
    rows = _with_seq_and_shard(rng, with_nulls)
    return rows + rng.choices(rows, k=40)


def _make_line_messages(rng, events):
    templates = ["{},{},{}"] * 6 + [
        "{:+},{},{:+}",
        "{:025},{},{:025}",
        "{},{},{},extra,",
    ]
    lines = [
        (arrival_ms, rng.choice(templates).format(*fields))
        for arrival_ms, *fields in events
    ]
    return _with_seq_and_shard(
        rng, lines + [(rng.choice(lines)[0], bad_line) for bad_line in BAD_LINES]
    )


def _make_student(rng, ids):
    return (
        rng.choice([0, 0, 0, *ids]),
        rng.choice([None, "", "Ada", "ada "]),
        rng.choice([None, "pw"]),
        20,
    )


def _make_student_messages(rng):
    values = [
        json.dumps(dict(zip(schemas.STUDENT_FIELDS, _make_student(rng, range(8)))))
        for _ in range(90)
    ]
    return _with_seq_and_shard(
        rng, [(START + rng.randrange(40), value) for value in values + EDGE_CASE_JSON]
    )


def _make_timestamped_events(rng, views):
    def to_timestamp(time_ms):
        return datetime.datetime(1970, 1, 1) + datetime.timedelta(
            microseconds=time_ms * 1000 + rng.choice([0, 999])
        )

    event_types = ["purchase", "Purchase", "view", "view", None]
    rows = [
        (rng.randrange(5), to_timestamp(event_ms), user, rng.choice(event_types))
        for _, user, _, event_ms in views
    ]
    return (
        rows
        + rng.choices(rows, k=20)
        + [(1, None, 5, "view"), (2, to_timestamp(START), None, "view")]
    )
