"""Data quality checks on topic messages: invalid records, delays, and schema drift in JSON fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    struct,
    when,
)

from clicktide.functions import json_objects
from clicktide.functions.columns import evaluate_once
from clicktide.functions.epoch import HOURS, elapsed
from clicktide.operators.lateness import DEFAULT_DELAY_MS
from clicktide.schemas import ARRIVAL_ORDER
from clicktide.session import broadcast_if_small, materialize


def hourly_health(
    decoded: DataFrame, group_cols: Sequence[str], delay_ms: int = DEFAULT_DELAY_MS
) -> DataFrame:
    """Count ``messages`` per arrival hour, and how many are ``rejected``, ``delayed`` or future-dated (``ahead``)."""
    delay = elapsed("time_ms", "arrival_ms")
    return decoded.groupBy(
        *group_cols, HOURS.end("arrival_ms").alias("hour_end_ms")
    ).agg(
        count("*").alias("messages"),
        count("error").alias("rejected"),
        count_if(delay > delay_ms).alias("delayed"),
        count_if(delay < 0).alias("ahead"),
    )


def first_failures(
    messages: DataFrame, decoded: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Find the first invalid message in each group, where a fail-fast consumer would stop.

    ``stop_seq`` and ``stop_value`` identify that message, ``passed`` counts the messages before it, and ``blocked``
    the valid ones after it. One scan of ``decoded`` finds the failures, and one scan of the same ``messages`` without
    their payloads counts the rows before them. Neither sorts or shuffles the messages.
    """
    group_cols = list(group_cols)
    position = struct(*ARRIVAL_ORDER)
    failure = when(
        col("error").isNotNull(), struct(position.alias("position"), "value")
    )
    failures = materialize(
        decoded.withColumn("failure", failure)
        .groupBy(*group_cols)
        .agg(
            F.min("failure").alias("stop"),
            count_if(col("failure").isNull()).alias("valid"),
        )
    )
    counts = (
        messages.join(
            broadcast_if_small(failures.select(*group_cols, "stop.position")),
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(
            count_if(col("position").isNull() | (position < col("position"))).alias(
                "passed"
            )
        )
    )
    return counts.join(failures, group_cols).select(
        *group_cols,
        col("stop.position.seq").alias("stop_seq"),
        col("stop.value").alias("stop_value"),
        "passed",
        (col("valid") - col("passed")).alias("blocked"),
    )


def rejection_reasons(decoded: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rejected ``messages`` per ``error``, with the first occurrence and the last arrival time."""
    first_message = F.min(struct(*ARRIVAL_ORDER))
    return (
        decoded.where(col("error").isNotNull())
        .groupBy(*group_cols, "error")
        .agg(
            count("*").alias("messages"),
            first_message["seq"].alias("first_seq"),
            first_message["arrival_ms"].alias("first_arrival_ms"),
            F.max("arrival_ms").alias("last_arrival_ms"),
        )
    )


def duplicate_delivery_stats(
    messages: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count distinct ``values`` per number of ``deliveries``, with the longest span from first to last delivery."""
    return (
        messages.where(col("value").isNotNull())
        .groupBy(*group_cols, "value")
        .agg(
            count("*").alias("deliveries"),
            elapsed(F.min("arrival_ms"), F.max("arrival_ms")).alias("span_ms"),
        )
        .groupBy(*group_cols, "deliveries")
        .agg(count("*").alias("values"), F.max("span_ms").alias("longest_span_ms"))
    )


def field_profile(messages: DataFrame, known_fields: Sequence[str]) -> DataFrame:
    """Count messages per top-level JSON ``field`` and value type (``kind``), with the first arrival time."""
    members = col("members")
    return (
        evaluate_once(
            messages,
            members=json_objects.parse_members(json_objects.tag_strings(col("value"))),
        )
        .select(
            "arrival_ms",
            members,
            explode(array_distinct(members["names"])).alias("field"),
        )
        .groupBy(
            "field",
            json_objects.json_type_of(json_objects.member(members, col("field"))).alias(
                "kind"
            ),
        )
        .agg(
            count("*").alias("messages"), F.min("arrival_ms").alias("first_arrival_ms")
        )
        .withColumn("known", col("field").isin(list(known_fields)))
    )
