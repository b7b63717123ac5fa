"""The keyed message log between ingestion and aggregation, backed by a Kafka topic or a Parquet directory.

Both backends return records in ``LOG_SCHEMA``, so every job runs on either.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, regexp_replace, shiftleft
from pyspark.sql.streaming import DataStreamWriter

from changefeed.model import LOG_SCHEMA
from changefeed.sources import storage
from changefeed.sources.file_streams import read_file_stream

START_POSITIONS = ("latest", "earliest")

# Matches the URI scheme prefix, which Spark formats with one slash in some places and three in others.
_URI_SCHEME_PATTERN = "^[^:/]+:/+"


class MessageLog(Protocol):
    """A log that accepts messages with ``line_id``, ``received_at`` and binary ``key`` and ``value`` columns."""

    @property
    def limits_batches(self) -> bool:
        """Whether streaming reads are rate limited, splitting a backlog across micro-batches."""

    def read(self, spark: SparkSession, checkpoint_dir: str | None = None) -> DataFrame:
        """Read all records so far. Given a stream's ``checkpoint_dir``, a file-based log omits the files it skips."""

    def stream(
        self, spark: SparkSession, start_position: str, checkpoint_dir: str
    ) -> DataFrame:
        """Stream records from one of ``START_POSITIONS``, or resume from the checkpoint if there is one."""

    def append(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build a writer that publishes a stream of messages."""

    def holds_batches(self, spark: SparkSession) -> bool:
        """Whether the log has recorded batch IDs from a streaming writer, and would skip batches that reuse them."""


@dataclass(frozen=True)
class FolderLog:
    """A message log backed by Parquet files, with exactly-once streaming writes."""

    path: str
    partitions: int = 4
    max_batch_bytes: int | None = None

    @property
    def limits_batches(self) -> bool:
        return bool(self.max_batch_bytes)

    def read(self, spark: SparkSession, checkpoint_dir: str | None = None) -> DataFrame:
        records = (
            spark.read.schema(LOG_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )
        return (
            _exclude_skipped_files(records, checkpoint_dir)
            if checkpoint_dir and storage.exists(spark, f"{checkpoint_dir}/start")
            else records
        )

    def stream(
        self, spark: SparkSession, start_position: str, checkpoint_dir: str
    ) -> DataFrame:
        # The log grows by whole files, so its position is the set of existing files. No record column can serve as an
        # offset: connections overlap, and a new file may contain earlier timestamps and lower IDs.
        if not storage.exists(spark, f"{checkpoint_dir}/start"):
            skipped_files = (
                self.read(spark).inputFiles() if start_position == "latest" else []
            )
            with storage.staged(spark, checkpoint_dir, "start") as staging_dir:
                storage.write_json_file(
                    spark, f"{staging_dir.path}/skipped.json", skipped_files
                )
        return _exclude_skipped_files(
            read_file_stream(
                spark, self.path, "parquet", LOG_SCHEMA, self.max_batch_bytes
            ),
            checkpoint_dir,
        )

    def append(self, messages: DataFrame) -> None:
        if self.holds_batches(messages.sparkSession):
            raise ValueError(
                f"a stream publishes to {self.path}, so its readers would overlook files added otherwise"
            )
        self._records(messages).write.mode("append").parquet(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self._records(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def holds_batches(self, spark: SparkSession) -> bool:
        return bool(storage.list_names(spark, f"{self.path}/_spark_metadata"))

    def _records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to log records. Offsets come from ``line_id``, so task retries are deterministic."""
        return messages.select(
            col("line_id").alias("message_id"),
            pmod(F.hash("key"), lit(self.partitions)).alias("log_partition"),
            col("line_id").alias("log_offset"),
            col("received_at").alias("logged_at"),
            col("key").cast("string").alias("message_key"),
            col("value").alias("payload"),
        )


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by a Kafka topic, with at-least-once writes. Requires Spark's Kafka connector."""

    brokers: str
    topic: str
    max_batch_records: int | None = None
    min_read_tasks: int | None = None

    @property
    def limits_batches(self) -> bool:
        return bool(self.max_batch_records)

    def read(self, spark: SparkSession, checkpoint_dir: str | None = None) -> DataFrame:
        return self._records(
            spark.read.format("kafka")
            .options(**self._reader_options("earliest"))
            .load()
        )

    def stream(
        self, spark: SparkSession, start_position: str, checkpoint_dir: str
    ) -> DataFrame:
        options = self._reader_options(start_position)
        if self.max_batch_records:
            options["maxOffsetsPerTrigger"] = str(self.max_batch_records)
        return self._records(spark.readStream.format("kafka").options(**options).load())

    def append(self, messages: DataFrame) -> None:
        messages.select("key", "value").write.format("kafka").options(
            **self._writer_options()
        ).mode("append").save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select("key", "value")
            .writeStream.format("kafka")
            .options(**self._writer_options())
        )

    def holds_batches(self, spark: SparkSession) -> bool:
        return False

    def _reader_options(self, start_position: str) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": start_position,
            "failOnDataLoss": "false",
        }
        if self.min_read_tasks:
            # Keying by wiki skews the topic, so split the busiest wiki's partition across several tasks.
            options["minPartitions"] = str(self.min_read_tasks)
        return options

    def _writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.retries": "10",
        }

    @staticmethod
    def _records(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            (shiftleft(col("partition").cast("bigint"), 48) + col("offset")).alias(
                "message_id"
            ),
            col("partition").alias("log_partition"),
            col("offset").alias("log_offset"),
            col("timestamp").alias("logged_at"),
            col("key").cast("string").alias("message_key"),
            col("value").alias("payload"),
        )


def _exclude_skipped_files(records: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Exclude files skipped when the stream first started. Spark prunes the file listing, so they are never read."""
    skipped_files = storage.read_json_file(
        records.sparkSession, f"{checkpoint_dir}/start/skipped.json"
    )
    if not skipped_files:
        return records
    file_path = regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "")
    return records.filter(
        ~file_path.isin(
            [re.sub(_URI_SCHEME_PATTERN, "", path) for path in skipped_files]
        )
    )
