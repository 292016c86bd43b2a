"""Test topic sources. No broker is running, so the Kafka tests cover the connector's options and output rows."""

from __future__ import annotations

import json
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from clicktide import schemas
from clicktide.operators.decode import decode_clicks
from clicktide.sources.topics import (
    FolderTopic,
    KafkaTopic,
    kafka_messages,
    open_topic,
    read_lines,
)
from clicktide.streaming.runner import RunConfig, start_stream
from tests.support import (
    FailAfterWriteSink,
    StreamHarness,
    as_messages,
    row_multiset,
    await_query,
)


def test_open_topic_parses_uris():
    assert open_topic("kafka://a:1,b:2/clicks", group="reach") == KafkaTopic(
        "a:1,b:2", "clicks", "reach", "latest"
    )
    assert open_topic("hdfs://name/clicks") == FolderTopic(
        "hdfs://name/clicks", "earliest"
    )
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic("kafka://a:1")


def test_kafka_starts_from_committed_offsets_or_falls_back_to_latest():
    topic = KafkaTopic(
        "a:1", "clicks", "reach", options={"maxOffsetsPerTrigger": "5000"}
    )
    assert topic.source_options({}) == {
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5000",
    }
    starting_offsets = topic.source_options({0: 0, 1: None, 2: 17})["startingOffsets"]
    assert json.loads(starting_offsets) == {"clicks": {"0": 0, "1": -1, "2": 17}}


def test_committed_offset_lookup_covers_every_topic_partition():
    def make_stub(**return_values):
        return Mock(
            **{f"{name}.return_value": value for name, value in return_values.items()}
        )

    session = Mock()
    admin = session._jvm.org.apache.kafka.clients.admin.AdminClient.create()
    admin.describeTopics().allTopicNames().get.return_value = {
        "clicks": make_stub(
            partitions=[make_stub(partition=partition_id) for partition_id in range(3)]
        )
    }
    admin.listConsumerGroupOffsets().partitionsToOffsetAndMetadata().get.return_value = {
        make_stub(topic="clicks", partition=0): make_stub(offset=17),
        make_stub(topic="clicks", partition=1): None,
        make_stub(topic="views", partition=2): make_stub(offset=5),
    }
    assert KafkaTopic("a:1", "clicks", "reach").saved_positions(session) == {
        0: 17,
        1: None,
        2: None,
    }
    admin.close.assert_called_once()


def test_kafka_records_are_converted_to_messages(spark):
    records_df = spark.sql(
        "SELECT partition, offset, timestamp_millis(7) AS timestamp, CAST(text AS BINARY) AS value"
        " FROM VALUES (1, 5L, 'é'), (0, 5L, NULL), (0, 6L, '') AS records(partition, offset, text)"
    )
    messages = sorted(kafka_messages(records_df).collect())
    assert len({message.seq for message in messages}) == 3
    assert [message[1:] for message in messages] == [
        (0, 7, None),
        (1, 7, "é"),
        (0, 7, ""),
    ]


@pytest.mark.parametrize(("start", "first_read"), [("earliest", 0), ("latest", 1)])
def test_folder_subscription_resumes_from_checkpoint(
    spark, tmp_path, start, first_read
):
    inbox = StreamHarness(spark, tmp_path)
    messages = as_messages(["before", "after", "after the restart"])
    output = inbox.table("output", schemas.MESSAGE)
    topic = FolderTopic(str(inbox.folder), start)
    for message in messages:
        inbox.deliver([message])
        await_query(
            start_stream(
                topic.subscribe(spark, inbox.run.checkpoint), output, inbox.run
            )
        )
    assert row_multiset(output.read(spark)) == row_multiset(messages[first_read:])


def test_consumer_group_resumes_each_shard_without_checkpoint_and_new_group_starts_at_latest(
    spark, tmp_path
):
    inbox = StreamHarness(spark, tmp_path)

    def consume(group, run_name, wrap_sink=lambda output: output):
        topic = open_topic(str(inbox.folder), group=group)
        output = inbox.table(run_name, schemas.MESSAGE)
        run_config = RunConfig(
            str(tmp_path / f"checkpoint-{run_name}"),
            drain=True,
            acknowledge=topic.acknowledge,
        )
        await_query(
            start_stream(
                topic.subscribe(spark, run_config.checkpoint),
                wrap_sink(output),
                run_config,
            )
        )
        return sorted(row.value for row in output.read(spark).collect())

    inbox.deliver([(0, 0, 100, "fast"), (1, 1, 5, "slow")])
    assert consume("known", "joins") == []
    inbox.deliver([(2, 0, 101, "fast again"), (3, 1, 6, "slow again")])
    assert consume("new/one", "joins later") == []
    with pytest.raises(StreamingQueryException):
        consume("known", "fails", FailAfterWriteSink)
    assert consume("known", "resumes") == ["fast again", "slow again"]
    assert consume("known", "is done") == []


def test_kafka_acknowledge_commits_next_offset(spark):
    messages = Mock()
    messages.where().groupBy().agg().collect.return_value = [(3, [17 * 2**16 + 3])]
    kafka = messages.sparkSession._jvm.org.apache.kafka
    kafka.common.TopicPartition, kafka.clients.consumer.OffsetAndMetadata = (
        lambda *args: args,
        int,
    )
    KafkaTopic("a:1", "clicks", "reach").acknowledge(messages)
    admin = kafka.clients.admin.AdminClient.create()
    admin.alterConsumerGroupOffsets.assert_called_once_with(
        "reach", {("clicks", 3): 18}
    )


def test_read_lines_streams_text_files(spark, tmp_path):
    inbox = StreamHarness(spark, tmp_path)
    (inbox.folder / "clicks.log").write_text("1,a,5\n2,,6\n")
    output = inbox.table("clicks", "ad_id int, dev_id string, time_ms bigint")
    await_query(
        start_stream(
            decode_clicks(read_lines(spark, str(inbox.folder), streaming=True)),
            output,
            inbox.run,
        )
    )
    assert row_multiset(output.read(spark)) == row_multiset([(1, "a", 5), (2, "", 6)])
