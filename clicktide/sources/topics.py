"""Topic sources that stream messages with the columns ``seq``, ``shard``, ``arrival_ms`` and ``value``."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Literal
from urllib.parse import quote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, from_json, lit, unix_millis

from clicktide import schemas
from clicktide.folders import StagingFolder, Folder

Start = Literal["earliest", "latest"]
Positions = dict[int, list[int]]

# seq = offset * _MAX_KAFKA_PARTITIONS + partition, which is unique and increases within a partition.
_MAX_KAFKA_PARTITIONS = 2**16

# Sentinel values that Spark's Kafka source uses for a partition's earliest and latest offsets.
_KAFKA_OFFSET_SENTINELS = {"earliest": -2, "latest": -1}

_MESSAGES_PER_CORE = 100_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    A job without a checkpoint starts from the committed offsets of consumer group ``group``, so it can take over from
    another consumer. Partitions with no committed offset fall back to ``start``. After that, offsets are tracked in
    the checkpoint, and ``acknowledge`` also commits them for the group.
    ``options`` are passed to Spark's Kafka source, e.g. ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    servers: str
    name: str
    group: str | None = None
    start: Start = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        has_checkpoint = (Folder(spark, checkpoint) / "offsets").exists()
        committed = (
            self.saved_positions(spark) if self.group and not has_checkpoint else {}
        )
        return kafka_messages(
            spark.readStream.format("kafka")
            .options(**self.source_options(committed))
            .load()
        )

    def source_options(self, committed: Mapping[int, int | None]) -> dict[str, str]:
        """Build the Kafka source options from each partition's committed offset (None if it has none)."""
        offsets = {
            str(shard): (
                _KAFKA_OFFSET_SENTINELS[self.start] if offset is None else offset
            )
            for shard, offset in committed.items()
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                json.dumps({self.name: offsets}) if offsets else self.start
            ),
            **self.options,
        }

    def saved_positions(self, spark: SparkSession) -> dict[int, int | None]:
        """Fetch the group's committed offset for each partition, since Spark's Kafka source never reads them."""
        with closing(self._admin(spark)) as admin:
            partitions = (
                admin.describeTopics([self.name])
                .allTopicNames()
                .get()[self.name]
                .partitions()
            )
            offsets = (
                admin.listConsumerGroupOffsets(self.group)
                .partitionsToOffsetAndMetadata()
                .get()
            )
            committed = {
                topic_partition.partition(): offset_metadata.offset()
                for topic_partition, offset_metadata in offsets.items()
                if topic_partition.topic() == self.name and offset_metadata is not None
            }
            return {
                partition.partition(): committed.get(partition.partition())
                for partition in partitions
            }

    def acknowledge(self, messages: DataFrame) -> None:
        """Commit offsets to the broker so that the consumer group resumes after ``messages``."""
        if self.group is None or not (
            end_positions := _shard_end_positions(messages, "seq")
        ):
            return
        kafka = messages.sparkSession._jvm.org.apache.kafka
        partition_cls = kafka.common.TopicPartition
        offset_cls = kafka.clients.consumer.OffsetAndMetadata
        offsets = {
            partition_cls(self.name, shard): offset_cls(
                seq // _MAX_KAFKA_PARTITIONS + 1
            )
            for shard, (seq,) in end_positions.items()
        }
        with closing(self._admin(messages.sparkSession)) as admin:
            admin.alterConsumerGroupOffsets(self.group, offsets).all().get()

    def bounded(self, spark: SparkSession, limit: int | None = None) -> KafkaTopic:
        """Return a copy capped at ``limit`` messages per batch (default 100,000 per core), unless already capped."""
        limit = limit or _MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        return replace(
            self, options={"maxOffsetsPerTrigger": str(limit), **self.options}
        )

    def _admin(self, spark: SparkSession):
        properties = spark._jvm.java.util.Properties()
        for key, value in self.source_options({}).items():
            if key.startswith("kafka."):
                properties.put(key.removeprefix("kafka."), value)
        return spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(properties)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder that receives Parquet files of messages in arrival order.

    A job without a checkpoint resumes each shard after the position committed by ``group``, falling back to ``start``.
    Positions are stored in the topic's hidden ``_groups`` folder and committed by ``acknowledge``.
    ``options`` are passed to Spark's file source, e.g. ``maxFilesPerTrigger``.
    """

    path: str
    start: Start = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)
    group: str | None = None
    _saved: deque[StagingFolder] = field(
        default_factory=deque, init=False, repr=False, compare=False
    )

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        reader = spark.readStream.schema(schemas.MESSAGE).option(
            "recursiveFileLookup", "true"
        )
        messages = reader.options(**self.options).parquet(self.path)
        if self.start == "earliest" and self.group is None:
            return messages
        subscription_folder = Folder(spark, checkpoint) / "subscription"
        if not subscription_folder.is_published():
            _write_positions(subscription_folder, self._starting_positions(spark))
        start_by_shard = from_json(
            lit(json.dumps(_read_positions(subscription_folder))),
            "map<string, array<bigint>>",
        )
        is_after_start = (
            array(*schemas.ARRIVAL_ORDER) > start_by_shard[col("shard").cast("string")]
        )
        return messages.where(coalesce(is_after_start, lit(True)))

    def saved_positions(self, spark: SparkSession) -> Positions:
        """Return the ``arrival_ms`` and ``seq`` of the group's last committed message in each shard."""
        versions = self._group_folder(spark).published("version=") if self.group else []
        return (
            _read_positions(self._group_folder(spark) / versions[-1])
            if versions
            else {}
        )

    def acknowledge(self, messages: DataFrame) -> None:
        """Commit positions so that the group resumes after ``messages``. Positions never move backwards."""
        if self.group is not None:
            self._advance(
                messages.sparkSession,
                _shard_end_positions(messages, *schemas.ARRIVAL_ORDER),
            )

    def bounded(self, spark: SparkSession, limit: int | None = None) -> FolderTopic:
        """Return the topic capped at ``limit`` files per batch (default one per core), unless already capped."""
        if "maxBytesPerTrigger" in self.options:
            return self
        limit = limit or spark.sparkContext.defaultParallelism
        return replace(self, options={"maxFilesPerTrigger": str(limit), **self.options})

    def _starting_positions(self, spark: SparkSession) -> Positions:
        positions = self.saved_positions(spark)
        if self.start == "latest":
            existing_messages = spark.read.schema(schemas.MESSAGE).parquet(
                self.path, recursiveFileLookup=True
            )
            positions = (
                _shard_end_positions(existing_messages, *schemas.ARRIVAL_ORDER)
                | positions
            )
        if self.group is not None:
            self._advance(spark, positions)
        return positions

    def _advance(self, spark: SparkSession, new_positions: Positions) -> None:
        folder = self._group_folder(spark)
        committed = self.saved_positions(spark)
        positions = committed | {
            shard: max(position, committed.get(shard, position))
            for shard, position in new_positions.items()
        }
        if positions != committed:
            latest_version = max(
                (
                    int(name.removeprefix("version="))
                    for name in folder.published("version=")
                ),
                default=0,
            )
            self._saved.append(
                _write_positions(
                    folder / f"version={latest_version + 1:012d}", positions
                )
            )
            if len(self._saved) > 2:
                self._saved.popleft().discard()

    def _group_folder(self, spark: SparkSession) -> Folder:
        return Folder(spark, self.path) / f"_groups/group={quote(self.group, safe='')}"


def _shard_end_positions(messages: DataFrame, *order_cols: str) -> Positions:
    end_positions = (
        messages.where(col("shard").isNotNull())
        .groupBy("shard")
        .agg(F.max(array(*order_cols)))
    )
    return dict(end_positions.collect())


def _write_positions(target: Folder, positions: Positions) -> StagingFolder:
    staging = StagingFolder(target.parent)
    staging.write_text("positions.json", json.dumps(positions))
    staging.publish_as(target)
    return staging


def _read_positions(folder: Folder) -> Positions:
    return {
        int(shard): position
        for shard, position in json.loads(folder.read_text("positions.json")).items()
    }


def open_topic(
    address: str,
    *,
    group: str | None = None,
    start: Start | None = None,
    options: Mapping[str, str] | None = None,
) -> KafkaTopic | FolderTopic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` for any other address.

    ``start`` applies where no position is committed. It defaults to "latest" for Kafka or when ``group`` is set.
    """
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return FolderTopic(
            address, start or ("latest" if group else "earliest"), options or {}, group
        )
    name = parts.path.strip("/")
    if not parts.netloc or not name:
        raise ValueError(f"Expected kafka://host:port/topic, not {address}")
    return KafkaTopic(parts.netloc, name, group, start or "latest", options or {})


def kafka_messages(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema.

    The record timestamp is used as the arrival time, which is exact for topics configured with ``LogAppendTime``.
    """
    return records.select(
        (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias("seq"),
        col("partition").alias("shard"),
        unix_millis("timestamp").alias("arrival_ms"),
        col("value").cast("string").alias("value"),
    )


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union several topics, adding a ``topic`` column with each row's source topic name."""
    tagged_dfs = (df.withColumn("topic", lit(name)) for name, df in topics.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def read_lines(
    spark: SparkSession, folder: str, *, streaming: bool = False
) -> DataFrame:
    """Read a folder of text files, with each line in ``value`` and its source path in ``file``."""
    lines = (spark.readStream if streaming else spark.read).text(folder)
    return lines.select(col("_metadata.file_path").alias("file"), "value")
