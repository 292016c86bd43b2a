"""Helpers for starting streaming queries: checkpoints, triggers, and micro-batch handling."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicktide.folders import Folder
from clicktide.functions.epoch import SECOND_MS
from clicktide.operators.decode import select_invalid, clear_valid_payloads
from clicktide.session import cached, settings
from clicktide.sinks import Sink, StopOnInvalid

DEFAULT_INTERVAL_MS = 10 * SECOND_MS

# Applied only to keys that are not already set on the session.
_DEFAULT_SETTINGS = {
    # Keep state on executor disks instead of the heap, and checkpoint only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunConfig:
    """Run configuration for a streaming query.

    The query triggers a micro-batch and checkpoints every ``interval_ms``. Restarting with the same ``checkpoint``
    resumes from it. With ``drain``, the query stops after processing the data available at startup. The number of
    ``state_partitions`` defaults to the session's shuffle partitions and is fixed by the checkpoint's first run.
    The ``acknowledge`` callback (e.g. a topic's) receives each batch's messages once all their results are written.
    """

    checkpoint: str
    drain: bool = False
    interval_ms: int = DEFAULT_INTERVAL_MS
    state_partitions: int | None = None
    acknowledge: Callable[[DataFrame], None] = lambda messages: None


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``label`` is stable across replays and differs between checkpoints."""

    rows: DataFrame
    number: int
    label: str
    totals: Row | None = None

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession


def start_writer(
    spark: SparkSession, writer: DataStreamWriter, run: RunConfig
) -> StreamingQuery:
    """Start a stream writer with the checkpoint, trigger and state partitions configured in ``run``."""
    trigger = (
        {"availableNow": True}
        if run.drain
        else {"processingTime": f"{run.interval_ms} milliseconds"}
    )
    overrides = {
        key: value
        for key, value in _DEFAULT_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    if run.state_partitions is not None:
        overrides["spark.sql.shuffle.partitions"] = str(run.state_partitions)
    # A query copies the session config at startup, so the caller's settings can be restored immediately.
    with settings(spark, overrides):
        return (
            writer.option("checkpointLocation", run.checkpoint)
            .trigger(**trigger)
            .start()
        )


def start_batches(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    run: RunConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` for each micro-batch. The batch is committed only after it returns; an error fails the query."""
    spark = stream.sparkSession
    aqe_conf = {
        "spark.sql.adaptive.enabled": spark.conf.get("spark.sql.adaptive.enabled")
    }

    @cache
    def get_query_id() -> str:
        return json.loads(Folder(spark, run.checkpoint).read_text("metadata"))["id"]

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but the handler's own queries can use it.
        with settings(batch_df.sparkSession, aqe_conf):
            handler(Batch(batch_df, batch_id, f"{get_query_id()}-{batch_id:09d}"))

    return start_writer(
        spark, stream.writeStream.outputMode(output_mode).foreachBatch(on_batch), run
    )


def start_stream(
    stream: DataFrame, sink: Sink, run: RunConfig, output_mode: str = "append"
) -> StreamingQuery:
    """Write a stream to a sink."""

    def write_batch(batch: Batch) -> None:
        if sink.holds(batch.spark, batch.label):
            # The batch is already written, but it must still be executed to commit its state.
            batch.rows.write.format("noop").mode("append").save()
        else:
            sink.write(batch.rows, batch.label)
        run.acknowledge(batch.rows)

    return start_batches(stream, write_batch, run, output_mode)


def start_validated(
    decoded: DataFrame,
    handler: Callable[[Batch], None],
    run: RunConfig,
    quarantine: Sink,
    output_mode: str = "append",
    **totals: Column,
) -> StreamingQuery:
    """Like ``start_batches``, but first write rows with an ``error`` to ``quarantine``, and skip empty batches.

    ``handler`` receives the full batch, cached so it can be read repeatedly. The aggregates in ``totals``
    are computed in the same pass that populates the cache.
    """
    agg_exprs = [count("*").alias("rows"), count("error").alias("invalid")]
    agg_exprs += [column.alias(name) for name, column in totals.items()]

    def validate_and_handle(batch: Batch) -> None:
        with cached(batch.rows):
            stats = batch.rows.agg(*agg_exprs).first()
            if stats.invalid:
                quarantine.write(select_invalid(batch.rows), batch.label)
            if stats.rows:
                handler(replace(batch, totals=stats))
                run.acknowledge(batch.rows)

    return start_batches(
        clear_valid_payloads(decoded), validate_and_handle, run, output_mode
    )


def start_typed(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    run: RunConfig,
    output_mode: str = "append",
    **totals: Column,
) -> StreamingQuery:
    """Like ``start_validated``, but for typed rows that need no decoding."""
    return start_validated(
        mark_all_valid(stream), handler, run, StopOnInvalid(), output_mode, **totals
    )


def mark_all_valid(df: DataFrame) -> DataFrame:
    """Add null ``value`` and ``error`` columns so typed rows match the decoded message schema."""
    return df.withColumns(dict.fromkeys(["value", "error"], lit(None).cast("string")))


def with_ticks(stream: DataFrame) -> DataFrame:
    """Add a heartbeat row (``is_tick``) to every batch so Spark triggers batches even when the topic is idle."""
    ticks = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return stream.unionByName(
        ticks.select(lit(True).alias("is_tick")), allowMissingColumns=True
    )


def stop_between_batches(query: StreamingQuery, poll_seconds: float = 0.02) -> None:
    """Stop a long-running query after at least one completed batch, while no trigger is active if possible.

    If batches run back to back, stop the query right after the next one completes.
    """
    seen_batch_ids = set()
    while not query.awaitTermination(poll_seconds):
        progress = query.lastProgress
        if progress is not None:
            seen_batch_ids.add(progress.batchId)
            if len(seen_batch_ids) > 1 or not query.status["isTriggerActive"]:
                query.stop()
