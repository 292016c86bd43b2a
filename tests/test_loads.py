"""Tests for database and table loads. Derby runs embedded in the JVM; student records and passwords are synthetic."""

from __future__ import annotations

import json
import uuid
from dataclasses import replace
from datetime import datetime

import pytest

from clicktide import schemas
from clicktide.batch.loads import backfill_hourly_reach, daily_reach_table
from clicktide.batch.recovery import (
    open_quarantine_table,
    open_recovered_table,
    retry_quarantine,
)
from clicktide.operators.decode import CLICK_LINE, decode_clicks, select_invalid
from clicktide.sinks import AppendTable
from clicktide.sources.topics import read_lines
from tests.support import (
    FailAfterWriteSink,
    StreamHarness,
    as_messages,
    row_multiset,
    create_df,
)

NAMES = [None, "", " padded ", 'O\'Neil, "x"', "\U0001f331" * 40_000]
STUDENTS = [(i // 2, NAMES[i % 5], None if i % 3 else "pw", i) for i in range(13)]


def student_messages(students):
    return as_messages(
        [json.dumps(dict(zip(schemas.STUDENT_FIELDS, student))) for student in students]
    )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_retry_writes_repaired_lines_once_and_keeps_invalid_lines_quarantined(
    spark, tmp_path
):
    # These lines are intentionally malformed.
    lines = [" 1 , a b ,5\r\n", "2\t\t6\tx", "3\ta,7", None, "1 2,a,8", f" {2**31},a,9"]
    quarantine = open_quarantine_table(f"{tmp_path}/quarantine")
    recovered_clicks = open_recovered_table(f"{tmp_path}/clicks", CLICK_LINE)
    quarantine.write(
        select_invalid(
            decode_clicks(create_df(spark, as_messages(lines), schemas.MESSAGE))
        )
    )
    with pytest.raises(ConnectionError):
        retry_quarantine(
            spark, quarantine, FailAfterWriteSink(recovered_clicks), CLICK_LINE
        )
    for _ in range(2):
        retry_quarantine(spark, quarantine, recovered_clicks, CLICK_LINE)
    assert row_multiset(recovered_clicks.read(spark)) == row_multiset(
        [(0, 0, 0, 1, "a b", 5), (1, 0, 1, 2, "", 6)]
    )
    assert row_multiset(quarantine.read(spark).drop("error")) == row_multiset(
        as_messages(lines)[2:]
    )


def test_backfill_overwrites_only_affected_day_partitions(spark, tmp_path):
    table = daily_reach_table(str(tmp_path / "reach"))
    quarantine = AppendTable(str(tmp_path / "quarantine"))
    for name, text in (
        ("first", "1,a,0\n1,a,86399999\n1,a,86400000\n1,a,86400001\nbad\n"),
        ("second", "2,b,5\n"),
    ):
        (tmp_path / name).mkdir()
        (tmp_path / name / "clicks.log").write_text(text)
        backfill_hourly_reach(
            read_lines(spark, str(tmp_path / name)), table, quarantine=quarantine
        )
    assert row_multiset(table.read(spark)) == row_multiset(
        [(3_600_000, 2, 1, 1), (90_000_000, 1, 2, 1)]
    )
    ((file, value, error),) = quarantine.read(spark).collect()
    assert file.endswith("first/clicks.log") and (value, error) == (
        "bad",
        "too_few_fields",
    )
