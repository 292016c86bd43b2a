"""Browsing behavior queries: users who have not reached the shop, page drop-off, and inactivity alert follow-up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktide.functions.epoch import HOUR_MS
from clicktide.operators import visits
from clicktide.operators.inactivity import inactivity_alerts, pending
from clicktide.plans.workspace import Workspace
from clicktide.sources.tables import read_views, stream_table
from clicktide.streaming.loads import pending_view_table, start_pending_views

TIMEOUTS_MS = (30_000, 60_000, 120_000, 300_000, 600_000, 1_800_000)


def pending_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose latest view is not a shop view, with the time of that view."""
    return pending(read_views(spark, data_dir)).select(
        "user_id", col("time_ms").alias("last_view_ms")
    )


def pending_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain and return a table of users whose latest view by arrival order is not a shop view."""
    workspace = Workspace(spark, "pending-views")
    table = pending_view_table(workspace.path("pending"))
    messages = stream_table(spark, data_dir, "view_messages")
    config = workspace.backlog_run(data_dir, "view_messages")
    start_pending_views(
        messages, table, config, quarantine=workspace.quarantine
    ).awaitTermination()
    return table.read(spark)


def browsing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's views with a two-minute inactivity gap, and flag sessions that end in an alert."""
    return visits.sessions(read_views(spark, data_dir)).withColumnsRenamed(
        {"events": "views", "goals": "shop_views"}
    )


def page_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per page how often a view is followed by an inactivity alert, a shop view or another page view."""
    outcomes = visits.page_outcomes(read_views(spark, data_dir))
    outcomes = outcomes.withColumnsRenamed({"events": "views", "to_goal": "to_shop"})
    return outcomes.withColumn("alert_rate", col("alerts") / col("views"))


def alert_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with the times of the user's next view and next shop view."""
    alerts = visits.follow_up(read_views(spark, data_dir))
    return alerts.select(
        "user_id", "alert_ms", "returned_ms", col("goal_ms").alias("shop_ms")
    )


def alert_timeout_sweep(
    spark: SparkSession, data_dir: str, timeouts_ms: Sequence[int] = TIMEOUTS_MS
) -> DataFrame:
    """The alerts and alerted users under each of several timeouts, and how many alerts the shop followed anyway."""
    sweep = visits.timeout_sweep(read_views(spark, data_dir), timeouts_ms)
    return sweep.withColumnsRenamed(
        {"alerted_keys": "alerted_users", "before_goal": "before_shop"}
    )


def push_list_with_cooldown(
    spark: SparkSession, data_dir: str, cooldown_ms: int = HOUR_MS
) -> DataFrame:
    """Return the offers to push, rate-limited to one per user within any ``cooldown_ms`` interval."""
    return visits.with_cooldown(
        inactivity_alerts(read_views(spark, data_dir)), cooldown_ms
    )
