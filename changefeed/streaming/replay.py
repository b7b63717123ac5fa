"""Replay a stored log to a streaming job in batches to simulate incremental arrival."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from changefeed.functions.times import EPOCH, HOUR, period_index
from changefeed.model import Series
from changefeed.sources import storage
from changefeed.sources.message_log import FolderLog
from changefeed.sources.scratch import scratch_path
from changefeed.streaming.counting import SeriesCounts
from changefeed.streaming.runner import StreamJob, StreamSettings

# Each delivery is only a fraction of the log. Small row groups let all tasks read it in parallel.
_ROW_GROUP_BYTES = 4 * 2**20


class Replay:
    """A log that starts empty and receives stored records, unchanged, in numbered batches (deliveries).

    Records are staged in one pass, partitioned by delivery. Each partition is then moved into the log with a rename,
    so it becomes visible to a stream atomically.
    """

    def __init__(self, records: DataFrame, delivery_col: Column) -> None:
        self._spark = records.sparkSession
        scratch_dir = scratch_path(self._spark, "replay")
        self._waiting = f"{scratch_dir}/waiting"
        self.log = FolderLog(f"{scratch_dir}/log")
        writer = records.withColumn("delivery", delivery_col).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.partitionBy("delivery").parquet(self._waiting)
        storage.make_folder(self._spark, self.log.path)

    @classmethod
    def split_at(cls, records: DataFrame, cutoff: datetime) -> Replay:
        """Create a replay with the records logged before ``cutoff`` in delivery 0 and the rest in delivery 1."""
        return cls(records, (col("logged_at") >= lit(cutoff)).cast("int"))

    def waiting(self) -> list[int]:
        """Return the sorted IDs of the pending, non-empty deliveries."""
        names = storage.list_names(self._spark, self._waiting)
        return sorted(
            int(name.removeprefix("delivery="))
            for name in names
            if name.startswith("delivery=")
        )

    def deliver(self, delivery_id: int) -> None:
        """Add a delivery's records, if it has any, to the log."""
        partition_dir = f"{self._waiting}/delivery={delivery_id}"
        if storage.exists(self._spark, partition_dir):
            storage.move(self._spark, partition_dir, f"{self.log.path}/{delivery_id}")

    def play_with_restarts(self, job: StreamJob) -> None:
        """Run ``job`` to completion after each delivery. It must be set up to process this log's backlog and stop."""
        for delivery_id in self.waiting():
            self.deliver(delivery_id)
            job.run()


def replay_counts(
    records: DataFrame,
    series: Series,
    lookup: DataFrame | None = None,
    period: timedelta = 12 * HOUR,
) -> SeriesCounts:
    """Compute a series' counts by replaying one micro-batch per ``period`` of arrival time. Return the finished job.

    Each batch closes its expired windows before the next one begins. Its write time is the end of its period.
    """
    spark = records.sparkSession
    replay = Replay(records, period_index("logged_at", period))
    period_end = EPOCH
    settings = StreamSettings(
        trigger=timedelta(0), start="earliest", clock=lambda: period_end
    )
    job = SeriesCounts(
        spark,
        replay.log,
        scratch_path(spark, series.name),
        series,
        lookup,
        settings=settings,
    )
    with job.running() as (query,):
        for delivery_id in replay.waiting():
            period_end = EPOCH + (delivery_id + 1) * period
            replay.deliver(delivery_id)
            query.processAllAvailable()
    return job
