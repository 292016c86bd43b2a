"""Ad audience queries: overlap, sketch-based reach estimates and detection of suspicious devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_sketch_estimate

from clicktide.functions.epoch import DAYS
from clicktide.operators import sketches
from clicktide.operators.audience import audience_overlap, greedy_coverage
from clicktide.operators.distinct import WINDOW_END, ReachSpec
from clicktide.operators.lockstep import count_distinct_actors, lockstep_groups
from clicktide.plans.workspace import Workspace
from clicktide.sources.tables import read_clicks, stream_clicks
from clicktide.streaming.event_time import start_windowed_aggregate


def ad_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure audience overlap using the exact number of devices shared by each pair of ads."""
    return audience_overlap(read_clicks(spark, data_dir)).toDF(
        "ad_a", "ad_b", "shared_devices", "overlap"
    )


def max_reach_ad_selection(
    spark: SparkSession, data_dir: str, picks: int = 10
) -> DataFrame:
    """Greedily select up to ``picks`` ads, taking the one with the highest incremental reach at each step."""
    selection = greedy_coverage(read_clicks(spark, data_dir), picks)
    return selection.withColumnsRenamed(
        {"added": "added_devices", "total": "total_devices"}
    )


def co_click_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of devices that inflate distinct counts by clicking the same ads in the same seconds."""
    return lockstep_groups(read_clicks(spark, data_dir))


def ad_reach_without_lockstep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's total reach and an adjusted reach that counts each lockstep group as one device."""
    clicks = read_clicks(spark, data_dir)
    counts = count_distinct_actors(clicks, lockstep_groups(clicks))
    return counts.toDF("ad_id", "device_count", "lockstep_devices", "adjusted_count")


def heavy_click_devices(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter devices with at least ``share`` of all clicks, such as bots and placeholder ids."""
    return sketches.heavy_hitters(read_clicks(spark, data_dir), "dev_id", share).toDF(
        "dev_id", "click_estimate"
    )


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, top: int = 50
) -> DataFrame:
    """Estimate shared and combined reach for each pair of the ``top`` most clicked ads."""
    estimates = sketches.estimate_overlap(read_clicks(spark, data_dir), top)
    return estimates.toDF("ad_a", "ad_b", "shared_estimate", "combined_estimate")


def approx_reach_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a small audience sketch per ad and hour, and estimate daily and total reach from the sketches alone."""
    summaries = sketches.audience_summaries(read_clicks(spark, data_dir))
    estimates = sketches.estimate_rollup(
        Workspace(spark, "reach-summaries").store(summaries, "summaries"), DAYS
    )
    return estimates.withColumnsRenamed(
        {WINDOW_END: "day_end_ms", "estimate": "device_estimate"}
    )


def approx_hourly_ad_reach_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the click archive to estimate hourly reach, using at most 8 KB of state per ad and open window."""
    workspace = Workspace(spark, "approximate-reach")
    output = workspace.table(
        "estimates", "window_end_ms bigint, ad_id int, device_estimate bigint"
    )
    clicks = stream_clicks(spark, data_dir)
    run = workspace.backlog_run(data_dir, "ad_clicks")
    estimate = hll_sketch_estimate(sketches.audience_sketch("dev_id"))
    start_windowed_aggregate(
        clicks, estimate, output, run, ReachSpec(count="device_estimate")
    ).awaitTermination()
    return output.read(spark)
