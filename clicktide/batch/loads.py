"""One-off batch loads from a message backlog or log files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from clicktide import schemas
from clicktide.operators.decode import (
    select_valid,
    decode_clicks,
    decode_students,
    select_invalid,
    clear_valid_payloads,
)
from clicktide.operators.distinct import WINDOW_END, with_window_end
from clicktide.session import cached
from clicktide.sinks import DailyTable, DistinctTable, Sink


def message_quarantine(path: str) -> DistinctTable:
    """Return a quarantine table that deduplicates invalid messages across reruns of a load."""
    return DistinctTable(
        path, schemas.REJECTED_MESSAGE, ["seq", "shard", "arrival_ms"], "arrival_ms"
    )


def daily_reach_table(path: str) -> DailyTable:
    """Return the hourly reach table, partitioned by UTC day. A window ending at midnight belongs to the previous day."""
    return DailyTable(
        path,
        "window_end_ms bigint, ad_id int, clicks bigint, device_count bigint",
        f"{WINDOW_END} - 1",
    )


@contextmanager
def validated(decoded: DataFrame, quarantine: Sink) -> Iterator[DataFrame]:
    """Write invalid messages to ``quarantine`` and yield the valid ones, cached so the block decodes them only once."""
    with cached(clear_valid_payloads(decoded)) as messages:
        quarantine.write(select_invalid(messages))
        yield select_valid(messages)


def insert_students(messages: DataFrame, target: Sink, *, quarantine: Sink) -> None:
    """Append one row per valid student message to ``target``, a database or a file-based table."""
    with validated(decode_students(messages), quarantine) as students:
        target.write(students.select(*schemas.STUDENT_FIELDS))


def backfill_hourly_reach(lines: DataFrame, target: Sink, *, quarantine: Sink) -> None:
    """Write click and distinct device counts per ad and hour from raw click lines, such as a day's log files."""
    with validated(decode_clicks(lines), quarantine) as clicks:
        grouped_clicks = with_window_end(clicks).groupBy(WINDOW_END, "ad_id")
        target.write(
            grouped_clicks.agg(
                count("*").alias("clicks"),
                count_distinct("dev_id").alias("device_count"),
            )
        )
