"""Stateless streaming jobs. They use no watermark, so late records are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from changefeed.functions.aggregates import sum_columns
from changefeed.functions.times import utc_day
from changefeed.plans.messages import routing
from changefeed.plans.messages.validation import is_bot, valid_events
from changefeed.sources.keyed_table import KeyedTable
from changefeed.streaming.runner import FolderJob


class EventArchive(FolderJob):
    """Writes each record exactly once: valid events to an archive partitioned by event day, others as dead letters."""

    def writers(self) -> dict[str, DataStreamWriter]:
        routed = routing.route(self.records())
        return {
            "archive": self.append_to_output(routed).partitionBy(
                *routing.PARTITION_COLUMNS
            )
        }

    def read(self) -> DataFrame:
        """Read both archived events and dead letters, distinguished by the ``route`` column."""
        return routing.read_routed(self.spark, self.output)

    def dead_letters(self) -> DataFrame:
        """Read the rejected records. Partition pruning skips all archive files."""
        return self.read().filter(col("route") == routing.DEAD_LETTERS)


class DailyTotals(FolderJob):
    """Incrementally maintains one row per day and wiki by adding each micro-batch's counts to the stored totals."""

    _SCHEMA = "event_day date, wiki string, edit_count bigint, bot_edit_count bigint, last_event_ts timestamp"

    @property
    def table(self) -> KeyedTable:
        """The totals table. It tracks the last merged batch ID, so replayed batches aren't double-counted."""
        return KeyedTable(
            self.spark, self.output, self._SCHEMA, col("event_day"), self._added_up
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        increments = valid_events(self.records(), "bot").select(
            utc_day("event_ts").alias("event_day"),
            "wiki",
            lit(1).cast("bigint").alias("edit_count"),
            is_bot().cast("bigint").alias("bot_edit_count"),
            col("event_ts").alias("last_event_ts"),
        )
        return {"daily_totals": increments.writeStream.foreachBatch(self.table.merge)}

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self.table.read()

    @staticmethod
    def _added_up(totals: DataFrame) -> DataFrame:
        last_event_ts = F.max("last_event_ts").alias("last_event_ts")
        return totals.groupBy("event_day", "wiki").agg(
            *sum_columns("edit_count", "bot_edit_count"), last_event_ts
        )
