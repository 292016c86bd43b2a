"""Exact ad reach, the number of distinct devices that clicked an ad: streaming jobs, backfills, reports and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.batch.loads import message_quarantine, validated
from clicktide.batch.merges import ClickTable, ReachTable
from clicktide.functions.epoch import (
    DAY_MS,
    DAYS,
    HOURS,
    TumblingWindow,
    local_day_window,
)
from clicktide.operators import distinct
from clicktide.operators.decode import decode_clicks
from clicktide.operators.distinct import HOURLY_AD_REACH, WINDOW_END, ReachSpec
from clicktide.operators.lateness import DEFAULT_DELAY_MS
from clicktide.plans.workspace import Workspace
from clicktide.schemas import CLICK_FIELDS
from clicktide.sources.tables import (
    filter_not_null,
    read_clicks,
    read_table,
    stream_clicks,
    stream_table,
)
from clicktide.streaming import event_time
from clicktide.streaming.reach import (
    CLOSED_REACH,
    CORRECTED_REACH,
    LATE_CLICK,
    running_reach_table,
    start_reach_corrections,
    start_reach_job,
    start_running_reach_job,
)

TOPIC = "click_messages"
DAYS_AT_UTC_PLUS_8 = local_day_window(8)


def hourly_ad_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the click topic and count distinct devices per ad and closed hourly window, excluding late clicks."""
    workspace = Workspace(spark, "reach")
    output = workspace.table("reach", CLOSED_REACH)
    start_reach_job(
        stream_table(spark, data_dir, TOPIC),
        output,
        workspace.backlog_run(data_dir, TOPIC),
        quarantine=workspace.quarantine,
        late_clicks=workspace.table("late", LATE_CLICK),
    ).awaitTermination()
    return output.read(spark)


def running_ad_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the click topic and return the running reach counts, including open windows."""
    workspace = Workspace(spark, "running-reach")
    table = running_reach_table(workspace.path("reach"))
    start_running_reach_job(
        stream_table(spark, data_dir, TOPIC),
        table,
        workspace.backlog_run(data_dir, TOPIC),
        quarantine=workspace.quarantine,
        late_clicks=workspace.table("late", LATE_CLICK),
    ).awaitTermination()
    return table.read(spark)


def hourly_reach_corrections_stream(
    spark: SparkSession, data_dir: str, correction_ms: int = DAY_MS
) -> DataFrame:
    """Stream the click topic, emitting reach at window close and a correction per late device in ``correction_ms``."""
    workspace = Workspace(spark, "reach-corrections")
    output = workspace.table("reach", CORRECTED_REACH)
    start_reach_corrections(
        stream_table(spark, data_dir, TOPIC),
        output,
        workspace.backlog_run(data_dir, TOPIC),
        quarantine=workspace.quarantine,
        late_clicks=workspace.table("dropped", LATE_CLICK),
        correction_ms=correction_ms,
    ).awaitTermination()
    return output.read(spark)


def distinct_clicks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the click archive and deduplicate by ad, device and hour, without waiting for the window to close."""
    workspace = Workspace(spark, "distinct-clicks")
    devices = event_time.distinct_in_window(stream_clicks(spark, data_dir))
    return workspace.drain(
        devices, workspace.backlog_run(data_dir, "ad_clicks"), output_mode="update"
    )


def local_day_ad_reach_stream(
    spark: SparkSession,
    data_dir: str,
    window: TumblingWindow = DAYS_AT_UTC_PLUS_8,
    delay_ms: int = DEFAULT_DELAY_MS,
) -> DataFrame:
    """Stream the click archive and compute each ad's reach per closed calendar day (UTC+8 by default)."""
    workspace = Workspace(spark, "daily-reach")
    clicks = stream_clicks(spark, data_dir)
    output = workspace.table("reach", CLOSED_REACH)
    run = workspace.backlog_run(data_dir, "ad_clicks")
    event_time.start_windowed_distinct_count(
        clicks, output, run, ReachSpec(window=window), delay_ms
    ).awaitTermination()
    return output.read(spark).withColumnRenamed(WINDOW_END, "day_end_ms")


def hourly_ad_reach_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly reach per ad from the click archive, including all late clicks."""
    return distinct.windowed_distinct_count(read_clicks(spark, data_dir))


def first_clicks_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first click to arrive and the total click count for each ad, device and hour."""
    deduped = distinct.first_in_window(
        read_clicks(spark, data_dir).drop("shard").distinct()
    )
    return deduped.withColumnRenamed("occurrences", "clicks").select(
        *HOURLY_AD_REACH.member, "seq", "time_ms", "clicks"
    )


def running_ad_reach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each increment of the running reach count per ad and hour, with the device that caused it."""
    running_counts = distinct.running_distinct_count(read_clicks(spark, data_dir))
    return running_counts.select(*HOURLY_AD_REACH.member, "arrival_ms", "device_count")


def trailing_day_ad_reach(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Compute each ad's reach over a sliding window (24 hours by default) that advances hourly."""
    return distinct.sliding_distinct_count(read_clicks(spark, data_dir), hours)


def ad_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube clicks and reach by ad and day. Each level is counted separately because reach is not additive."""
    clicks = read_clicks(spark, data_dir).select("seq", *CLICK_FIELDS).distinct()
    rollup = distinct.distinct_count_rollup(clicks, ReachSpec(window=DAYS))
    return rollup.withColumnsRenamed(
        {WINDOW_END: "day_end_ms", "occurrences": "clicks"}
    )


def cumulative_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and returning device counts and cumulative reach per ad and hour."""
    return distinct.cumulative_distinct_count(
        read_clicks(spark, data_dir)
    ).withColumnsRenamed(
        {
            "new": "new_devices",
            "returning": "returning_devices",
            "to_date": "reach_to_date",
        }
    )


def top_ads_per_hour(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top ``places`` ads by reach in each hour, with their share of that hour's devices."""
    top_ads = distinct.top_keys_per_window(read_clicks(spark, data_dir), places)
    return top_ads.withColumnRenamed("share", "audience_share")


def ad_click_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's distribution of clicks per device. Redelivered clicks count once."""
    return distinct.frequency_distribution(
        read_clicks(spark, data_dir)
    ).withColumnsRenamed({"exactly": "devices", "at_least": "devices_at_least"})


def events_hourly_distinct_users(
    spark: SparkSession,
    data_dir: str,
    key: str = "event_type",
    counted: str = "user_id",
    time: str = "ts",
    window: TumblingWindow = HOURS,
) -> DataFrame:
    """Compute a windowed distinct count on a generic events table, by default users per event type and hour."""
    events = filter_not_null(read_table(spark, data_dir, "events"), key, counted, time)
    return distinct.windowed_distinct_count(
        events, ReachSpec(key, counted, time, window, "user_count")
    )


def merge_clicks_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deduplicated click archive, merge in the click topic, and return the table."""
    return _build_and_merge(spark, data_dir, ClickTable)


def reach_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's hourly reach, merge in the click topic's new and late clicks, and return the table."""
    return _build_and_merge(spark, data_dir, ReachTable)


def _build_and_merge(
    spark: SparkSession, data_dir: str, kind: type[ClickTable | ReachTable]
) -> DataFrame:
    workspace = Workspace(spark, "click-merge")
    table = kind(workspace.path("table"), read_clicks(spark, data_dir))
    table.build()
    decoded = decode_clicks(read_table(spark, data_dir, TOPIC))
    with validated(decoded, message_quarantine(workspace.path("quarantine"))) as clicks:
        table.merge(clicks)
    return table.read(spark)
