from __future__ import annotations

import pytest
from pyspark.sql.functions import array, lit

from clicktide.functions import epoch
from clicktide.functions.epoch import EARLIEST_MS, HOUR_MS, LATEST_MS, TumblingWindow
from tests.support import create_df

TIMES = [
    EARLIEST_MS,
    -HOUR_MS - 1,
    -HOUR_MS,
    -1,
    0,
    1,
    HOUR_MS - 1,
    HOUR_MS,
    16 * HOUR_MS,
    2**53 + 1,
    LATEST_MS,
]


def apply(spark, column, times=TIMES):
    return [
        value
        for (value,) in create_df(spark, [(time,) for time in times], "time bigint")
        .select(column)
        .collect()
    ]


@pytest.mark.parametrize(
    "window",
    [
        epoch.HOURS,
        epoch.local_day_window(8),
        epoch.local_day_window(-3.5),
        TumblingWindow(7, 100),
    ],
)
def test_window_ends(spark, window):
    size, offset = window.size_ms, window.offset_ms
    expected = [
        min(((time - offset) // size + 1) * size + offset, LATEST_MS) for time in TIMES
    ]
    assert apply(spark, window.end("time")) == expected


def test_arithmetic_is_exact_and_never_overflows(spark):
    assert apply(spark, epoch.floor_div("time", 1_000)) == [
        time // 1_000 for time in TIMES
    ]
    assert apply(spark, epoch.saturating_add("time", 5)) == [
        min(time + 5, LATEST_MS) for time in TIMES
    ]
    assert apply(spark, epoch.saturating_subtract("time", 5)) == [
        max(time - 5, EARLIEST_MS) for time in TIMES
    ]
    assert apply(spark, epoch.elapsed("time", lit(9))) == [
        min(9 - time, LATEST_MS) for time in TIMES
    ]


def test_propagates_nulls(spark):
    columns = array(
        epoch.saturating_add("time", 5),
        epoch.HOURS.end("time"),
        epoch.elapsed("time", lit(0)),
    )
    assert apply(spark, columns, [None]) == [[None, None, None]]


def test_partition_day_is_unique_per_utc_day(spark):
    days = apply(spark, epoch.partition_day("time"), [EARLIEST_MS, -1, 0, LATEST_MS])
    assert days == [EARLIEST_MS // epoch.DAY_MS, -1, 0, LATEST_MS // epoch.DAY_MS]


def test_to_epoch_ms_is_independent_of_time_zone(spark):
    timestamps_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.123999' AS skipped_hour,"
        " TIMESTAMP_NTZ '1969-12-31 23:59:59.999999' AS before_1970, TIMESTAMP '1970-01-01 00:00:01Z' AS zoned"
    )
    assert tuple(
        timestamps_df.select(
            [epoch.to_epoch_ms(timestamps_df, name) for name in timestamps_df.columns]
        ).first()
    ) == (
        1_710_037_800_123,
        -1,
        1_000,
    )
