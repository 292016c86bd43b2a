"""Late data queries: arrival delays, events dropped by the watermark and the effect of the watermark delay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.epoch import elapsed
from clicktide.operators import lateness
from clicktide.operators.distinct import WINDOW_END
from clicktide.operators.sketches import estimate_quantiles
from clicktide.plans.workspace import Workspace
from clicktide.schemas import CLICK_FIELDS
from clicktide.sources.tables import read_clicks, read_views, stream_table
from clicktide.streaming.reach import LATE_CLICK, start_late_click_report

DELAYS_MS = (0, 10_000, 60_000, 300_000, 1_800_000, 7_200_000)
PERMILLES = (500, 900, 950, 990, 999)


def late_click_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived click with its hourly window, the watermark at arrival and a late flag."""
    flagged_clicks = lateness.mark_late(read_clicks(spark, data_dir))
    return flagged_clicks.select(
        "seq", *CLICK_FIELDS, WINDOW_END, "watermark_ms", "late"
    )


def late_click_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the click topic and report the clicks that the reach job drops because their window has closed."""
    workspace = Workspace(spark, "late-clicks")
    report = workspace.table("late", LATE_CLICK)
    messages = stream_table(spark, data_dir, "click_messages")
    run = workspace.backlog_run(data_dir, "click_messages")
    start_late_click_report(
        messages, report, run, quarantine=workspace.quarantine
    ).awaitTermination()
    return report.read(spark)


def late_clicks_by_slowest_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks that are still late when using the minimum watermark across shards."""
    late_clicks = lateness.late_by_slowest_shard(
        read_clicks(spark, data_dir).drop("dev_id")
    )
    return late_clicks.select("seq", "shard", "ad_id", WINDOW_END, "watermark_ms")


def out_of_order_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order page views with their lag behind the maximum event time seen so far."""
    return lateness.out_of_order(read_views(spark, data_dir)).select(
        "seq", "user_id", "time_ms", "behind_ms"
    )


def window_close_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which click closed each hourly window and when. A negative wait indicates a fast device clock."""
    closings = lateness.window_closings(read_clicks(spark, data_dir))
    return closings.withColumnsRenamed(
        {"on_time": "on_time_clicks", "late": "late_clicks"}
    )


def reach_lost_to_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices that the streaming job includes and misses for each ad and hour with late clicks."""
    return lateness.losses_to_lateness(read_clicks(spark, data_dir)).withColumnsRenamed(
        {
            "late_rows": "late_clicks",
            "counted": "on_time_devices",
            "lost": "lost_devices",
        }
    )


def watermark_delay_sweep(
    spark: SparkSession, data_dir: str, delays_ms: Sequence[int] = DELAYS_MS
) -> DataFrame:
    """Count the clicks and devices that the reach job would drop for each watermark delay."""
    sweep = lateness.delay_sweep(read_clicks(spark, data_dir), delays_ms)
    return sweep.withColumnsRenamed(
        {"late_rows": "late_clicks", "lost": "lost_devices"}
    )


def click_delay_quantiles(
    spark: SparkSession, data_dir: str, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate quantiles of click arrival delay per shard."""
    quantiles = estimate_quantiles(
        read_clicks(spark, data_dir),
        "shard",
        elapsed("time_ms", "arrival_ms"),
        permilles,
    )
    return quantiles.select("shard", "permille", "rows", "quantile").toDF(
        "shard", "permille", "clicks", "delay_ms"
    )
