"""Tests for KafkaLog's Spark connector options and row mapping. No broker is required."""

from __future__ import annotations

from unittest.mock import MagicMock

from changefeed.model import LOG_SCHEMA
from changefeed.sources.message_log import KafkaLog
from tests.building import at, make_df
from tests.comparing import collect_sorted_rows

TOPIC_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
KAFKA_LOG = KafkaLog(
    "broker.example:9092", "edits", max_batch_records=1000, min_read_tasks=64
)


def test_stream_maps_topic_rows_to_log_records(spark):
    mock_spark = MagicMock()
    reader = mock_spark.readStream.format.return_value
    topic_rows = [
        (b"a.example", b"{}", "edits", 0, 2**33, at("10:00")),
        (None, None, "edits", 1, 2**33, at("10:01")),
    ]
    reader.options.return_value.load.return_value = make_df(
        spark, TOPIC_SCHEMA, topic_rows
    )

    records = KAFKA_LOG.stream(mock_spark, "latest", "unused")

    assert records.dtypes == make_df(spark, LOG_SCHEMA, []).dtypes
    assert collect_sorted_rows(records) == [
        (2**33, 0, 2**33, at("10:00"), "a.example", b"{}"),
        (2**48 + 2**33, 1, 2**33, at("10:01"), None, None),
    ]
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "edits",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "1000",
    }


def test_stream_writer_requires_acks_from_all_replicas():
    messages = MagicMock()
    KAFKA_LOG.stream_writer(messages)
    messages.select.assert_called_once_with("key", "value")
    options = (
        messages.select.return_value.writeStream.format.return_value.options.call_args.kwargs
    )
    assert (options["topic"], options["kafka.acks"], options["kafka.retries"]) == (
        "edits",
        "all",
        "10",
    )
