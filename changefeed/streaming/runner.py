"""Shared settings and base classes for streaming jobs, including query lifecycle management."""

from __future__ import annotations

import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from threading import Event
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from changefeed.functions.times import (
    DAY,
    LATENESS,
    WINDOW,
    format_interval,
    shift_time,
    utc_now,
)
from changefeed.plans.messages.validation import valid_events
from changefeed.session import session_settings, get_default_partition_count
from changefeed.sources import storage
from changefeed.sources.message_log import START_POSITIONS, MessageLog

Clock = Callable[[], datetime]
Reporter = Callable[[str], None]

# Spark initializes watermarks to 1970, which would make all earlier events late. This shifts even year 1 past that.
_MIN_TIME_SHIFT = 2000 * 365 * DAY

_SQL_SETTINGS = {
    # Run a no-data micro-batch after each batch that advances the watermark, to close expired windows.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Unlike Spark's default, this type has Parquet statistics, so downstream timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Merge sessions within each partition first, so a hot key reaches the state store as only a few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Keep large state on executor disks instead of the heap, and checkpoint only each batch's changes.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local or mounted disk, Spark's default checkpoint file manager spawns several processes per file.
_PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    Attributes:
        window: the duration of the aggregation windows.
        lateness: the watermark delay, i.e. how far behind the latest event time a window stays open.
        trigger: the interval between micro-batches; None to process all available data and then stop.
        start: the starting position in the log, ``latest`` or ``earliest``. An existing checkpoint overrides it.
        state_partitions: the number of state partitions, fixed on the first run; defaults to the session's number of
            shuffle partitions.
        clock: returns the write time for a batch.
        report: the logging callback; receives the job's settings at startup and what each batch wrote or dropped.
    """

    window: timedelta = WINDOW
    lateness: timedelta = LATENESS
    trigger: timedelta | None = timedelta(seconds=30)
    start: str = "latest"
    state_partitions: int | None = None
    clock: Clock = field(default=utc_now, repr=False)
    report: Reporter = field(default=print, repr=False)

    def __post_init__(self) -> None:
        if self.start not in START_POSITIONS:
            raise ValueError(
                f"start must be one of {', '.join(START_POSITIONS)}, not {self.start!r}"
            )


LIVE = StreamSettings()
BACKFILL = StreamSettings(trigger=None, start="earliest")


@dataclass
class StreamJob(ABC):
    """One or more streaming queries that start and stop together."""

    spark: SparkSession = field(repr=False)
    log: MessageLog
    settings: StreamSettings = field(default=LIVE, kw_only=True)
    _last_reported: dict[str, tuple[int, bool]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    # Whether the job's state grows with event volume rather than just with the number of wikis.
    has_large_state: ClassVar[bool] = False

    @property
    @abstractmethod
    def progress(self) -> str:
        """The root checkpoint directory, under which each query stores its offsets and state."""

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name and ready to start."""

    def has_output(self) -> bool:
        """Return whether the job's output contains numbered batches from a previous run."""
        return False

    @contextmanager
    def running(self) -> Iterator[list[StreamingQuery]]:
        """Start the queries, and stop all of them when the context exits, even on error."""
        checkpoint_dir = self.progress
        writers = self.writers()
        # Without its checkpoint, a query's batch IDs restart at 0 and new batches would be skipped as already written.
        if (
            not all(
                storage.exists(self.spark, f"{checkpoint_dir}/{name}")
                for name in writers
            )
            and self.has_output()
        ):
            raise FileNotFoundError(
                f"the job has written output, but its progress is missing from {checkpoint_dir}"
            )
        self.settings.report(f"Starting {self!r} with its progress in {checkpoint_dir}")
        with ExitStack() as stack:
            queries = []
            with session_settings(self.spark, self._sql_settings()):
                for name, writer in writers.items():
                    queries.append(self._start(writer, name, checkpoint_dir))
                    stack.callback(self._report_new_batches, queries[-1])
                    stack.callback(queries[-1].stop)
            yield queries

    def run(self, stop_event: Event | None = None) -> None:
        """Run until all queries terminate or ``stop_event`` is set. If one fails, stop the rest and raise its error."""
        with self.running() as queries:
            while queries and not (stop_event and stop_event.is_set()):
                queries = [
                    query for query in queries if not query.awaitTermination(timeout=1)
                ]
                for query in queries:
                    self._report_new_batches(query)

    def report_batch(self, batch_progress: StreamingQueryProgress) -> None:
        """Log a non-empty batch. Late rows are dropped after partial aggregation, so each may cover several events."""
        late_rows = sum(
            operator.numRowsDroppedByWatermark
            for operator in batch_progress.stateOperators
        )
        input_summary = f"read {batch_progress.numInputRows} records"
        self.settings.report(
            f"Batch {batch_progress.batchId} of {batch_progress.name} {input_summary} and dropped {late_rows} rows as late"
        )

    def records(self) -> DataFrame:
        """Stream the log's records from the job's starting position."""
        return self.log.stream(self.spark, self.settings.start, self.progress)

    @property
    def window_step(self) -> timedelta:
        """The interval between the starts of consecutive windows."""
        return self.settings.window

    @property
    def lift(self) -> timedelta:
        """The offset added to event times in the job's state. A multiple of the window step keeps windows aligned."""
        return (_MIN_TIME_SHIFT // self.window_step + 1) * self.window_step

    def timely_events(self, *fields: str) -> DataFrame:
        """Return the watermarked stream of valid events, with ``event_ts`` shifted forward by :attr:`lift`.

        Validation runs first, so rejected records cannot advance the watermark. Pass results through :meth:`lowered`
        to restore the original timestamps.
        """
        # Even a live stream that starts from the latest offset can have a backlog after a restart or a traffic spike.
        if self.log.limits_batches:
            raise ValueError(
                "a limit on the batch size would cut a backlog into pieces that make each other's events late; "
                "run this job without the limit"
            )
        events = valid_events(self.records(), *fields).withColumn(
            "event_ts", shift_time("event_ts", self.lift)
        )
        return events.withWatermark("event_ts", format_interval(self.settings.lateness))

    def lowered(self, df: DataFrame) -> DataFrame:
        """Subtract :attr:`lift` from every timestamp column of a DataFrame derived from :meth:`timely_events`."""
        timestamp_columns = [
            name for name, data_type in df.dtypes if data_type == "timestamp"
        ]
        return df.withColumns(
            {name: shift_time(name, -self.lift) for name in timestamp_columns}
        )

    def _report_new_batches(self, query: StreamingQuery) -> None:
        def sort_key(batch_progress: StreamingQueryProgress) -> tuple[int, bool]:
            """Return the batch ID and whether it ran, since idle queries also report progress under the next ID."""
            return batch_progress.batchId, "addBatch" in batch_progress.durationMs

        last_progress = query.lastProgress
        reported_key = self._last_reported.get(query.runId, (-1, True))
        if last_progress is not None and sort_key(last_progress) > reported_key:
            self._last_reported[query.runId] = sort_key(last_progress)
            for batch_progress in query.recentProgress:
                if (
                    reported_key < sort_key(batch_progress) <= sort_key(last_progress)
                    and batch_progress.numInputRows
                ):
                    self.report_batch(batch_progress)

    def _sql_settings(self) -> dict[str, str]:
        settings = _SQL_SETTINGS | (
            _LARGE_STATE_SETTINGS if self.has_large_state else {}
        )
        settings["spark.sql.shuffle.partitions"] = str(
            self.settings.state_partitions or get_default_partition_count(self.spark)
        )
        if storage.qualify_path(self.spark, self.progress).startswith("file:"):
            settings["spark.sql.streaming.checkpointFileManagerClass"] = (
                _PLAIN_FILE_MANAGER
            )
        return settings

    def _start(
        self, writer: DataStreamWriter, name: str, checkpoint_dir: str
    ) -> StreamingQuery:
        if self.settings.trigger is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=format_interval(self.settings.trigger)
            )
        # Query names must be unique within a session, and should be stable across restarts for monitoring.
        unique_name = f"{name}_{zlib.crc32(checkpoint_dir.encode()):08x}"
        return (
            writer.queryName(unique_name)
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .start()
        )


@dataclass
class FolderJob(StreamJob):
    """A streaming job that stores its checkpoints and output under one directory."""

    folder: str

    @property
    def progress(self) -> str:
        return f"{self.folder}/progress"

    @property
    def output(self) -> str:
        """The job's output directory."""
        return f"{self.folder}/output"

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's results so far."""

    def has_output(self) -> bool:
        return any(
            not name.startswith("_")
            for name in storage.list_names(self.spark, self.output)
        )

    def append_to_output(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends finalized rows to the output as Parquet, with exactly-once semantics."""
        return (
            df.writeStream.outputMode("append")
            .format("parquet")
            .option("path", self.output)
        )
