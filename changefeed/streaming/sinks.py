"""What happens to each batch of changed counts: it is appended to tables, or shown.

A batch holds the counts of several series, told apart by ``series`` and ``name``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length

from changefeed.model import THROUGHPUT, Series
from changefeed.operators.ranking import descending, first_rows
from changefeed.plans.series import select_series
from changefeed.session import run_concurrently
from changefeed.sources.batch_table import BatchTable
from changefeed.streaming.runner import Clock, StreamSettings

# A stream's batches are stored under this prefix and their number.
STREAM_BATCH_PREFIX = "stream-"

# How many rows of a batch are shown in the log of a counting job, and in a preview.
LOGGED_ROWS = 10
PREVIEW_ROWS = 20

# The size of a row's times and counts, and how much uncompressed data one task writes.
_FIXED_ROW_BYTES = 40
_BYTES_PER_TASK = 32 * 2**20


@dataclass(frozen=True)
class Preview:
    """The first rows that a batch changed in one series: newest window first, then highest count, then name."""

    series: Series
    batch_id: int
    rows: pyarrow.Table

    @classmethod
    def of(
        cls, counts: DataFrame, series: Series, batch_id: int, limit: int
    ) -> Preview:
        """Fetch at most ``limit`` rows of a series' counts."""
        order = [*descending("window_start", "edit_count"), *series.name_columns]
        return cls(series, batch_id, first_rows(counts, order, limit).toArrow())

    def __str__(self) -> str:
        return f"{self.series.name}, batch {self.batch_id}:\n{self.rows.to_pandas().to_string(index=False)}"


@dataclass(frozen=True)
class HistorySink:
    """Appends each series' changed counts to its table, under one write time, and reports their first rows.

    No empty batch is written. Progress is kept per series: every table knows which batches it holds. When a batch is
    delivered again after a crash, it goes only to the tables that hadn't got it yet.
    """

    tables: Mapping[Series, BatchTable]
    settings: StreamSettings

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with _materialize_batch(batch) as (rows, sizes):
            now = self.settings.clock()
            stamped = batch.withColumn("batch_written_at", lit(now))

            def append(series: Series) -> str:
                table = self.tables[series]
                counts = select_series(stamped, series)
                size = rows[series.name]
                files = counts.coalesce(math.ceil(sizes[series.name] / _BYTES_PER_TASK))
                if not table.append(
                    files, f"{STREAM_BATCH_PREFIX}{batch_id}", stamp=(now, size)
                ):
                    return f"Batch {batch_id} is in {table} already"
                preview = Preview.of(counts, series, batch_id, LOGGED_ROWS)
                return f"Appended {size} rows to {table}. First rows of {preview}"

            for outcome in run_concurrently(
                batch.sparkSession,
                append,
                [one for one in self.tables if rows[one.name]],
            ):
                self.settings.report(outcome)


@dataclass(frozen=True)
class PreviewSink:
    """Hands ``show`` a preview of every series that a batch changed. Only throughput shows a write time."""

    series: Sequence[Series]
    clock: Clock
    show: Callable[[Preview], None]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with _materialize_batch(batch) as (rows, _):
            stamped = batch.withColumn("batch_written_at", lit(self.clock()))
            for series in self.series:
                if rows[series.name]:
                    counts = select_series(
                        stamped if series == THROUGHPUT else batch, series
                    )
                    self.show(Preview.of(counts, series, batch_id, PREVIEW_ROWS))


@contextmanager
def _materialize_batch(batch: DataFrame) -> Iterator[tuple[Counter[str], Counter[str]]]:
    """Compute a batch once and in full, and yield its numbers of rows and of bytes by series.

    A query's state is only saved for partitions that are read to the end, even if their rows then aren't stored.
    """
    batch.persist()
    try:
        found = (
            batch.groupBy("series")
            .agg(count("*"), F.sum(octet_length("name") + _FIXED_ROW_BYTES))
            .collect()
        )
        yield Counter({name: rows for name, rows, _ in found}), Counter(
            {name: size for name, _, size in found}
        )
    finally:
        batch.unpersist()
