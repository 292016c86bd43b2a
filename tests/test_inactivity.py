from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from clicktide.operators.inactivity import (
    InactivityRule,
    inactivity_alerts,
    wall_clock_outcomes,
)
from clicktide.operators.visits import with_cooldown
from tests.support import row_multiset, create_df

CASES = {
    "silence": ("p@1000000", [1_120_000]),
    "reaches the shop": ("p@1000000 shop_page@1060000", []),
    "keeps browsing": ("p@1000000 p@1060000", [1_180_000]),
    "shop at the deadline": ("p@1000000 shop_page@1120000", []),
    "shop a millisecond too late": ("p@1000000 shop_page@1120001", [1_120_000]),
    "alerted twice": ("p@1000000 p@1120001", [1_120_000, 1_240_001]),
    "shop first": ("shop_page@1000000 p@1010000", [1_130_000]),
    "tie, shop last": ("p@1000000 shop_page@1000000", []),
    "tie, shop first": ("shop_page@1000000 p@1000000", [1_120_000]),
    "case matters": ("SHOP_PAGE@1000000", [1_120_000]),
    "time zero": ("p@0 shop_page@10", []),
}


def views(spark):
    rows = [
        (user, seq, view.split("@")[0], int(view.split("@")[1]))
        for user, (history, _) in CASES.items()
        for seq, view in enumerate(history.split())
    ]
    return create_df(
        spark, rows, "user_id string, seq bigint, page string, time_ms bigint"
    )


def test_event_time_cases(spark):
    alerts_df = inactivity_alerts(views(spark)).select("user_id", "alert_ms")
    assert row_multiset(alerts_df) == row_multiset(
        (user, deadline)
        for user, (_, deadlines) in CASES.items()
        for deadline in deadlines
    )


def test_custom_goal_and_timeout(spark):
    rule = InactivityRule(goal=col("page") == "p", timeout_ms=9_999)
    alerts_df = inactivity_alerts(
        views(spark).where("user_id like '%shop first'"), rule
    )
    assert row_multiset(alerts_df.select("user_id", "alert_ms")) == row_multiset(
        [("shop first", 1_009_999)]
    )


def test_timeout_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        InactivityRule(timeout_ms=0)


def test_all_wall_clock_outcomes(spark):
    arrivals = [
        (0, "p", 0),
        (10, "p", -500_000),
        (20, "p", 20),
        (120_020, "shop_page", 0),
        (200_000, "p", 200_000),
    ]
    rows = [(seq, 1, *view) for seq, view in enumerate(arrivals)]
    events_df = create_df(
        spark,
        rows,
        "seq bigint, user_id bigint, arrival_ms bigint, page string, time_ms bigint",
    )
    assert row_multiset(
        wall_clock_outcomes(events_df, lit(319_999)).select("seq", "outcome", "due_ms")
    ) == row_multiset(
        [
            (0, "replaced", 120_000),
            (1, "fired", 10),
            (2, "cancelled", 120_020),
            (4, "pending", 320_000),
        ]
    )


def test_suppressed_alerts_do_not_extend_the_cooldown(spark):
    alerts_df = create_df(
        spark,
        [(1, alert_ms) for alert_ms in (0, 6, 9, 10, 19, 25, 50)] + [(2, 5)],
        "user_id bigint, alert_ms bigint",
    )
    assert row_multiset(with_cooldown(alerts_df, 10)) == row_multiset(
        [(1, 0, 1, 2), (1, 10, 2, 1), (1, 25, 3, 0), (1, 50, 4, 0), (2, 5, 1, 0)]
    )


def test_cooldown_handles_one_year_of_continuous_alerts(spark):
    alerts_df = spark.range(240_000).selectExpr(
        "1L AS user_id", "id * 130000 AS alert_ms"
    )
    expected = [
        (1, i * 130_000, i // 28 + 1, min(27, 239_999 - i))
        for i in range(0, 240_000, 28)
    ]
    assert row_multiset(with_cooldown(alerts_df, 3_600_000)) == row_multiset(expected)
