from __future__ import annotations

from clicktide import schemas
from clicktide.batch.merges import AlertTable, ClickTable, ReachTable
from tests.by_hand import (
    HOUR,
    as_rows,
    generate_random_events,
    expected_event_time_alerts,
)
from tests.support import row_multiset, create_df, parquet_file_mtimes

ARCHIVE = as_rows([(0, 50, 1, "a", 5), (1, 40, 1, "a", 5), (2, 60, 2, "a", 30 * HOUR)])
NEW = as_rows(
    [(0, 10, 1, "a", 5), (1, 90, 1, "", 5), (2, 80, 1, "", 5), (3, 70, 1, "a", -1)]
)


def merge_twice(spark, tmp_path, table_cls):
    table = table_cls(str(tmp_path), create_df(spark, ARCHIVE, schemas.CLICK))
    table.build()
    table.merge(create_df(spark, NEW, schemas.CLICK))
    mtimes_before = parquet_file_mtimes(tmp_path)
    table.merge(create_df(spark, NEW, schemas.CLICK))
    assert parquet_file_mtimes(tmp_path) == mtimes_before
    return row_multiset(table.read(spark))


def test_merge_inserts_new_clicks_without_updating_existing_rows(spark, tmp_path):
    existing = [(1, "a", 5, 40, "archive"), (2, "a", 30 * HOUR, 60, "archive")]
    inserted = [(1, "", 5, 80, "topic"), (1, "a", -1, 70, "topic")]
    assert merge_twice(spark, tmp_path, ClickTable) == row_multiset(existing + inserted)


def test_merge_corrects_hourly_reach_without_double_counting_devices(spark, tmp_path):
    assert merge_twice(spark, tmp_path, ReachTable) == row_multiset(
        [(HOUR, 1, 2, 1), (31 * HOUR, 2, 1, 0), (0, 1, 1, 1)]
    )


def test_incremental_alert_merges_match_full_recompute(spark, tmp_path):
    steps = [0, 1, 119_999, 120_000, 240_000]
    views = generate_random_events(
        5, 150, [1, 2], ["home", None, "shop_page"], steps, [0, HOUR, 2 * HOUR]
    )
    table = AlertTable(
        str(tmp_path), create_df(spark, as_rows(views[:60]), schemas.VIEW)
    )
    table.build()
    for start, end in ((60, 100), (100, 150)):
        alerts_before, alerts_after = set(
            expected_event_time_alerts(views[:start])
        ), set(expected_event_time_alerts(views[:end]))
        changes = table.merge(create_df(spark, as_rows(views[start:end]), schemas.VIEW))
        withdrawn = [(*alert, "withdrawn") for alert in alerts_before - alerts_after]
        assert withdrawn
        assert row_multiset(changes) == row_multiset(
            [(*alert, "added") for alert in alerts_after - alerts_before] + withdrawn
        )
        assert row_multiset(table.read(spark)) == row_multiset(alerts_after)

    mtimes_before = parquet_file_mtimes(tmp_path)
    assert table.merge(create_df(spark, as_rows(views[60:100]), schemas.VIEW)).isEmpty()
    assert parquet_file_mtimes(tmp_path) == mtimes_before
