"""Streaming jobs that count events per window.

A window closes once the watermark (the maximum event time minus the allowed lateness) reaches its end. Its state is
then evicted, and late events for it are dropped. Counts are partially aggregated before the shuffle, so a hot wiki
sends only one row per task and window to its state partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from changefeed.functions.aggregates import edit_count, sum_columns
from changefeed.functions.times import format_interval
from changefeed.model import ALL_SERIES, BY_WIKI, THROUGHPUT, Series
from changefeed.plans.activity.counts import series_counts, window_bounds, window_counts
from changefeed.plans.history.current import current_rows
from changefeed.plans.messages.enrichment import enrich
from changefeed.plans.series import union_series
from changefeed.sources.batch_table import BatchTable
from changefeed.sources.warehouse import Warehouse
from changefeed.streaming.runner import FolderJob, StreamJob
from changefeed.streaming.sinks import (
    STREAM_BATCH_PREFIX,
    HistorySink,
    Preview,
    PreviewSink,
)

WIKIS_WITH_BOTS = Series("wikis_with_bots", "wiki", counts_bots=True)
FAMILIES_WITH_BOTS = Series("families_with_bots", "project_family", counts_bots=True)
PREVIEWED_SERIES = (THROUGHPUT, BY_WIKI)

# Together with the event time, these fields form the deduplication key.
_DEDUP_FIELDS = ("wiki", "title", "user", "event_type")


@dataclass
class WarehouseCounts(StreamJob):
    """The main job: appends the updated counts of all three series to their warehouse tables.

    One query reads and parses the log for all series, so they drop the same late events and are consistent in every
    window. Each table tracks its own committed batches. With ``separate_queries``, each series also has its own
    offsets and state, so that a slow table doesn't block the others, at the cost of reading the log three times.
    """

    warehouse: Warehouse
    lookup: DataFrame = field(repr=False)
    separate_queries: bool = False

    @property
    def progress(self) -> str:
        return self.warehouse.progress_folder()

    def has_output(self) -> bool:
        return any(
            self.warehouse.table(series).holds(STREAM_BATCH_PREFIX)
            for series in ALL_SERIES
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        events = enrich(self.timely_events("bot"), self.lookup)

        def build_writer(series_group: Sequence[Series]) -> DataStreamWriter:
            sink = HistorySink(
                {series: self.warehouse.table(series) for series in series_group},
                self.settings,
            )
            return _build_update_writer(
                self.lowered(series_counts(events, series_group, self.settings.window)),
                sink,
            )

        if self.separate_queries:
            return {series.name: build_writer([series]) for series in ALL_SERIES}
        return {"all_series": build_writer(ALL_SERIES)}


@dataclass
class SeriesCounts(FolderJob):
    """Writes the count history of a single series to a directory. Set ``slide`` to use sliding windows.

    ``lookup`` is only required when the series is grouped by a lookup attribute.
    """

    series: Series
    lookup: DataFrame | None = field(default=None, repr=False)
    slide: timedelta | None = None

    @property
    def window_step(self) -> timedelta:
        return self.slide or self.settings.window

    @property
    def table(self) -> BatchTable:
        """The history table."""
        return BatchTable(self.spark, self.output, self.series.schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        events = self.timely_events("bot")
        if self.lookup is not None:
            events = enrich(events, self.lookup)
        counts = self.lowered(
            series_counts(events, [self.series], self.settings.window, self.slide)
        )
        return {
            self.series.name: _build_update_writer(
                counts, HistorySink({self.series: self.table}, self.settings)
            )
        }

    def read(self) -> DataFrame:
        """Return the latest count for each key, including open windows."""
        return current_rows(self.table.read(), self.series).drop("batch_written_at")


@dataclass
class ConsolePreview(StreamJob):
    """Shows the overall and per-wiki counts updated by each micro-batch. It needs no lookup and writes no table."""

    progress_folder: str
    show: Callable[[Preview], None] = field(default=print, repr=False)

    @property
    def progress(self) -> str:
        return self.progress_folder

    def writers(self) -> dict[str, DataStreamWriter]:
        counts = self.lowered(
            series_counts(
                self.timely_events("bot"), PREVIEWED_SERIES, self.settings.window
            )
        )
        return {
            "preview": _build_update_writer(
                counts, PreviewSink(PREVIEWED_SERIES, self.settings.clock, self.show)
            )
        }


class ClosedWindows(FolderJob):
    """Appends each window's final per-wiki counts once, when it closes, so that the table is safe to sum."""

    def writers(self) -> dict[str, DataStreamWriter]:
        counts = window_counts(
            self.timely_events("bot"), WIKIS_WITH_BOTS, self.settings.window
        )
        return {"closed_windows": self.append_to_output(self.lowered(counts))}

    def read(self) -> DataFrame:
        """Read the counts of the closed windows."""
        return (
            self.spark.read.schema(WIKIS_WITH_BOTS.schema)
            .parquet(self.output)
            .drop("batch_written_at")
        )


class DistinctChanges(FolderJob):
    """Counts changes per window and wiki, deduplicating redelivered changes.

    Each change stays in state until its window closes. Deduplication uses an aggregation, which, unlike
    ``dropDuplicates``, merges duplicates before the shuffle, so a heavily duplicated message can't overload one task.
    """

    has_large_state = True

    @property
    def table(self) -> BatchTable:
        """The table of first-seen change counts per batch, window and wiki."""
        return BatchTable(self.spark, self.output, BY_WIKI.schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        window = F.window("event_ts", format_interval(self.settings.window))
        changes = (
            self.timely_events(*_DEDUP_FIELDS)
            # In a streaming query this is the micro-batch timestamp. It is checkpointed, so replays get the same value.
            .withColumn("batch_time", current_timestamp())
            .groupBy(window, unix_millis("event_ts").alias("instant"), *_DEDUP_FIELDS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )
        return {"distinct_changes": _build_update_writer(changes, self._store_new)}

    def read(self) -> DataFrame:
        """Return the number of distinct changes per window and wiki, including open windows."""
        return (
            self.table.read()
            .groupBy("window_start", "window_end", "wiki")
            .agg(*sum_columns("edit_count"))
        )

    def _store_new(self, changes: DataFrame, batch_id: int) -> None:
        counts = self.lowered(
            changes.filter("is_new").groupBy(*window_bounds(), "wiki").agg(edit_count())
        )
        HistorySink({BY_WIKI: self.table}, self.settings)(
            union_series({BY_WIKI: counts}), batch_id
        )


def _build_update_writer(
    counts: DataFrame, sink: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    return counts.writeStream.outputMode("update").foreachBatch(sink)
