"""Alerts for users who become inactive before reaching the shop: streaming jobs, replays and merges."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from clicktide.batch.loads import message_quarantine, validated
from clicktide.batch.merges import AlertTable
from clicktide.functions.epoch import HOUR_MS, to_epoch_ms, saturating_add
from clicktide.operators import inactivity
from clicktide.operators.decode import decode_views
from clicktide.operators.inactivity import DEFAULT_TIMEOUT_MS, InactivityRule
from clicktide.plans.workspace import Workspace
from clicktide.sources.tables import (
    filter_not_null,
    read_clicks,
    read_table,
    read_views,
    stream_table,
    stream_views,
)
from clicktide.streaming import alerts
from clicktide.streaming.runner import stop_between_batches

TOPIC = "view_messages"


def event_time_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event-time alert job over the view topic, and return the alerts whose deadline has passed."""
    workspace = Workspace(spark, "event-time-alerts")
    output = workspace.table("alerts", alerts.ALERT)
    messages = stream_table(spark, data_dir, TOPIC)
    run = workspace.backlog_run(data_dir, TOPIC)
    alerts.start_event_time_alert_job(
        messages, output, run, quarantine=workspace.quarantine
    ).awaitTermination()
    return output.read(spark)


def out_of_order_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the view topic in arrival order, and return the alerts together with the log of out-of-order views."""
    workspace = Workspace(spark, "out-of-order-alerts")
    output = workspace.table("alerts", alerts.CLOCKED_ALERT)
    log = workspace.table("late", alerts.LATE_VIEW)
    messages = stream_table(spark, data_dir, TOPIC)
    run = workspace.backlog_run(data_dir, TOPIC)
    query = alerts.start_out_of_order_alert_job(
        messages, output, run, quarantine=workspace.quarantine, late_views=log
    )
    query.awaitTermination()
    combined = (
        output.read(spark)
        .select(lit("alert"), "*")
        .union(log.read(spark).select(lit("out_of_order"), "*"))
    )
    return combined.toDF("kind", "seq", "user_id", "event_ms", "clock_ms")


def wall_clock_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the wall-clock alert job over the view topic, using the recorded arrival times as the clock."""
    workspace = Workspace(spark, "arrival-clock-alerts")
    output = workspace.table("alerts", alerts.FIRED_ALERT)
    (last_seq,) = (
        read_table(spark, data_dir, TOPIC)
        .agg(F.max(struct("arrival_ms", "seq"))["seq"])
        .first()
    )
    messages = stream_table(spark, data_dir, TOPIC)
    run = workspace.backlog_run(data_dir, TOPIC)
    query = alerts.start_arrival_clock_alert_job(
        messages, output, run, quarantine=workspace.quarantine, last_seq=last_seq
    )
    query.awaitTermination()
    return output.read(spark)


def wall_clock_alert_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the long-running alert job on the system clock, stop it after the backlog, and return its alerts."""
    workspace = Workspace(spark, "live-alerts")
    output = workspace.table("alerts", alerts.VIEW_ALERT)
    messages = stream_table(spark, data_dir, TOPIC)
    run = replace(workspace.backlog_run(data_dir, TOPIC), drain=False)
    stop_between_batches(
        alerts.start_live_alert_job(
            messages, output, run, quarantine=workspace.quarantine
        )
    )
    return output.read(spark)


def wall_clock_alert_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the view archive as the backlog after an outage, firing only the overdue alerts that are still valid."""
    workspace = Workspace(spark, "alert-catch-up")
    output = workspace.table("alerts", alerts.ALERT)
    run = workspace.backlog_run(data_dir, "page_views")
    alerts.start_live_alerts(
        stream_views(spark, data_dir), output, run
    ).awaitTermination()
    return output.read(spark)


def no_shop_within_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return views with no shop visit within the timeout, even if the user keeps browsing."""
    workspace = Workspace(spark, "no-shop")
    output = workspace.table("alerts", alerts.VIEW_ALERT)
    run = workspace.backlog_run(data_dir, "page_views")
    alerts.start_goal_missed_alerts(
        stream_views(spark, data_dir), output, run
    ).awaitTermination()
    return output.read(spark)


def hourly_alerted_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the view archive into alerts, and those into the number of alerts and alerted users per closed hour."""
    workspace = Workspace(spark, "alerted-users")
    output = workspace.table("hours", alerts.ALERTS_PER_WINDOW)
    run = workspace.backlog_run(data_dir, "page_views")
    alerts.start_alerts_per_window(
        stream_views(spark, data_dir), output, run
    ).awaitTermination()
    return output.read(spark).withColumnRenamed("alerted_keys", "alerted_users")


def inactivity_alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all event-time alerts for the view archive, with the page on which the user became inactive."""
    return inactivity.inactivity_alerts(read_views(spark, data_dir)).select(
        "user_id", "alert_ms", "page"
    )


def wall_clock_alerts_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every deadline under the wall-clock rule, as of the archive's last arrival."""
    last_arrival_ms = (
        read_table(spark, data_dir, "page_views").agg(F.max("arrival_ms")).scalar()
    )
    fired_ms = when(col("outcome") == "fired", col("due_ms"))
    outcomes = inactivity.wall_clock_outcomes(
        read_views(spark, data_dir), last_arrival_ms
    )
    return outcomes.select(
        "seq", "user_id", "alert_ms", "outcome", fired_ms.alias("fired_ms")
    )


def watermark_alerts_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts of an event-time job with zero watermark delay that processes views in arrival order."""
    return inactivity.watermark_alerts(read_views(spark, data_dir))


def alert_clock_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts produced under either event time or wall-clock time, but not both."""
    return inactivity.clock_differences(read_views(spark, data_dir))


def alert_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's alerts, merge in the view topic, and return the alerts that the merge added or retracted."""
    workspace = Workspace(spark, "alert-merge")
    table = AlertTable(workspace.path("table"), read_views(spark, data_dir))
    table.build()
    decoded = decode_views(read_table(spark, data_dir, TOPIC))
    with validated(decoded, message_quarantine(workspace.path("quarantine"))) as views:
        return table.merge(views)


def silent_ad_alerts(
    spark: SparkSession, data_dir: str, timeout_ms: int = HOUR_MS
) -> DataFrame:
    """Return an alert each time an ad gets no clicks for over ``timeout_ms``, with the time that clicks resume."""
    clicks = read_clicks(spark, data_dir)
    return (
        inactivity.find_inactivity_gaps(clicks, "ad_id", "time_ms", timeout_ms)
        .select(
            "ad_id",
            saturating_add("last_ms", timeout_ms).alias("alert_ms"),
            "resumed_ms",
        )
        .where(col("alert_ms") < clicks.agg(F.max("time_ms")).scalar())
    )


def events_inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    key: str = "user_id",
    time: str = "ts",
    goal: str | Column = "event_type = 'purchase'",
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
) -> DataFrame:
    """Apply the inactivity rule to a generic table of timestamped events, with a purchase as the default goal."""
    events = filter_not_null(read_table(spark, data_dir, "events"), key, time)
    rule = InactivityRule(
        key, "time_ms", goal, timeout_ms, tie_break=("event_id", "is_goal")
    )
    events_with_time = events.withColumn("time_ms", to_epoch_ms(events, time))
    return inactivity.inactivity_alerts(events_with_time, rule).select(key, "alert_ms")
