"""Queries that decode raw topics, monitor their health, and land their messages for later backfills."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clicktide.batch.recovery import (
    open_quarantine_table,
    open_recovered_table,
    retry_quarantine,
)
from clicktide.functions.epoch import MINUTE_MS, saturating_add
from clicktide.operators.decode import (
    CLICK_LINE,
    VIEW_LINE,
    decode_clicks,
    decode_students,
    decode_views,
    select_invalid,
)
from clicktide.operators.inactivity import find_inactivity_gaps
from clicktide.operators.quality import (
    first_failures,
    hourly_health,
    rejection_reasons,
    duplicate_delivery_stats,
)
from clicktide.plans.workspace import Workspace
from clicktide.schemas import CLICK_FIELDS, VIEW_FIELDS
from clicktide.sinks.tables import read_folders
from clicktide.sources.tables import read_table, stream_table
from clicktide.sources.topics import union_topics
from clicktide.streaming.loads import LANDED_MESSAGE, start_landing
from clicktide.streaming.runner import RunConfig

DECODERS = {
    "click_messages": decode_clicks,
    "view_messages": decode_views,
    "student_messages": decode_students,
}
LINE_TOPICS = ("click_messages", "view_messages")


def decode_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each click message into typed columns, with an error reason if it is invalid."""
    return decode_clicks(read_table(spark, data_dir, "click_messages")).select(
        "seq", *CLICK_FIELDS, "error"
    )


def decode_view_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each page view message into typed columns, with an error reason if it is invalid."""
    return decode_views(read_table(spark, data_dir, "view_messages")).select(
        "seq", *VIEW_FIELDS, "error"
    )


def strict_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each shard's first invalid line and count the valid lines it would block in a fail-fast job."""
    messages = union_topics(
        {topic: read_table(spark, data_dir, topic) for topic in LINE_TOPICS}
    )
    return first_failures(
        messages, _read_decoded_topics(spark, data_dir, LINE_TOPICS), ["topic", "shard"]
    )


def topic_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines, late events and future-dated events per topic, shard and arrival hour."""
    return hourly_health(
        _read_decoded_topics(spark, data_dir, LINE_TOPICS), ["topic", "shard"]
    )


def rejected_message_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages per topic and error reason, and identify the first occurrence of each."""
    return rejection_reasons(_read_decoded_topics(spark, data_dir, DECODERS), ["topic"])


def resent_message_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often valid messages are resent and over what time span, to help size a deduplication window."""
    valid_messages = _read_decoded_topics(spark, data_dir, DECODERS).where(
        col("error").isNull()
    )
    return duplicate_delivery_stats(valid_messages, ["topic"]).withColumnRenamed(
        "values", "distinct_values"
    )


def shard_stalls(
    spark: SparkSession, data_dir: str, longer_than_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Find arrival gaps exceeding ``longer_than_ms`` in each click archive shard, with the resume time, if any."""
    clicks = read_table(spark, data_dir, "ad_clicks")
    stalls = find_inactivity_gaps(
        clicks, "shard", "arrival_ms", longer_than_ms
    ).withColumnRenamed("last_ms", "stalled_ms")
    return stalls.where(
        saturating_add("stalled_ms", longer_than_ms)
        < clicks.agg(F.max("arrival_ms")).scalar()
    )


def land_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages from all three topics into one landing directory, partitioned by topic and arrival date."""
    workspace = Workspace(spark, "landing")
    streams = {topic: stream_table(spark, data_dir, topic) for topic in DECODERS}
    start_landing(
        streams,
        workspace.path("landed"),
        RunConfig(workspace.path("checkpoint"), drain=True),
    ).awaitTermination()
    return read_folders(spark, [workspace.path("landed")], LANDED_MESSAGE)


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid click and view lines, retry them with whitespace trimmed, and report which were recovered."""
    workspace = Workspace(spark, "quarantine-replay")
    outcomes = {}
    for topic, fields in zip(LINE_TOPICS, (CLICK_LINE, VIEW_LINE)):
        quarantine = open_quarantine_table(workspace.path(f"quarantine/{topic}"))
        recovered_table = open_recovered_table(
            workspace.path(f"recovered/{topic}"), fields
        )
        quarantine.write(
            select_invalid(DECODERS[topic](read_table(spark, data_dir, topic)))
        )
        retry_quarantine(spark, quarantine, recovered_table, fields)
        recovered = recovered_table.read(spark).select(
            "seq", lit(True), *(field.name for field in fields)
        )
        rejected = quarantine.read(spark).select("seq", lit(False).alias("recovered"))
        outcomes[topic] = recovered.toDF(
            "seq", "recovered", "key_id", "item", "time_ms"
        ).unionByName(rejected, True)
    return union_topics(outcomes).select(
        "topic", "seq", "recovered", "key_id", "item", "time_ms"
    )


def _read_decoded_topics(
    spark: SparkSession, data_dir: str, topics: Iterable[str]
) -> DataFrame:
    return union_topics(
        {topic: DECODERS[topic](read_table(spark, data_dir, topic)) for topic in topics}
    )
