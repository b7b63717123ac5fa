"""History table maintenance: loading, profiling, compaction and backfills. Stored history rows are never modified."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from changefeed.functions.aggregates import sum_columns
from changefeed.functions.times import (
    DAY,
    MICROSECOND,
    WINDOW,
    shift_time,
    utc_day,
    utc_now,
)
from changefeed.model import ALL_SERIES, Histories, Series
from changefeed.plans.activity.counts import count_by_window
from changefeed.plans.history import totals
from changefeed.plans.history.audits import profile_columns
from changefeed.plans.history.current import current_rows
from changefeed.session import run_concurrently
from changefeed.sources.batch_table import COMPACTED_FILE_BYTES, BatchTable
from changefeed.sources.keyed_table import KeyedTable
from changefeed.sources.scratch import materialize
from changefeed.sources.tables import HISTORY_TABLES
from changefeed.sources.versions import publish_tables
from changefeed.sources.warehouse import Warehouse


def load_histories(
    warehouse: Warehouse,
    histories: Histories,
    batch_id: str = "import",
    period: timedelta = DAY,
) -> None:
    """Load existing histories into the warehouse unchanged, with separate files for each ``period`` of write time.

    A ``batch_id`` that has already been loaded is skipped.
    """

    def load_series(series: Series) -> None:
        warehouse.table(series).append(
            histories[series].select(*series.columns), batch_id, period=period
        )

    run_concurrently(warehouse.spark, load_series, histories)


def merge_files(
    warehouse: Warehouse, file_bytes: int = COMPACTED_FILE_BYTES
) -> dict[Series, list[date]]:
    """Compact the small files of each table's completed days, preserving all rows, and return the compacted days."""
    days = run_concurrently(
        warehouse.spark,
        lambda series: warehouse.table(series).merge_finished_days(file_bytes),
        ALL_SERIES,
    )
    return dict(zip(ALL_SERIES, days))


def next_write_time(history: DataFrame, now: datetime | None = None) -> Column:
    """Return the current time or one microsecond after the history's latest write, whichever is later."""
    after_last_write = history.select(
        shift_time(F.max("batch_written_at"), MICROSECOND)
    ).scalar()
    return greatest(lit(now or utc_now()), after_last_write)


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return each column's type, row count and null count for the summary tables registered in the catalog."""
    table_names = warehouse.table_names()
    return profile_columns(
        {
            series: warehouse.table(series).read()
            for series in ALL_SERIES
            if series.name in table_names
        }
    )


def compact(spark: SparkSession, histories: Histories, folder: str) -> Histories:
    """Publish each history's current rows as a table with the same schema, and return the published tables."""
    tables = {
        HISTORY_TABLES[series]: current_rows(history, series)
        for series, history in histories.items()
    }
    published = publish_tables(spark, folder, tables)
    return {series: published[HISTORY_TABLES[series]] for series in histories}


def restate(
    wiki_history: DataFrame, family_history: DataFrame, lookup: DataFrame, folder: str
) -> DataFrame:
    """Recompute family counts with ``lookup``, publish them alongside the stored counts, and return the result."""
    restated = totals.recompute_family_counts(wiki_history, family_history, lookup)
    return publish_tables(lookup.sparkSession, folder, {"restated_families": restated})[
        "restated_families"
    ]


def backfill(
    tables: Mapping[Series, BatchTable],
    events: DataFrame,
    window: timedelta = WINDOW,
    now: datetime | None = None,
) -> Histories:
    """Recount ``events`` and append the full count for every key whose stored count is different or missing.

    This recovers late events dropped by a stream. The events are read once for all tables. Corrections get a write
    time later than all stored rows, regardless of the clock, and are returned with the ``stored_count`` they
    supersede. A stream that is still running will in turn supersede corrections to its open windows.
    """
    name_columns = [name for series in tables for name in series.name_columns]
    granular_counts = materialize(count_by_window(events, name_columns, window))

    def append_corrections(series: Series, table: BatchTable) -> DataFrame:
        history = table.read()
        recomputed_counts = granular_counts.groupBy(*series.key, "window_end").agg(
            *sum_columns(*series.count_columns)
        )
        changed_counts = totals.corrections(history, recomputed_counts, series)
        corrections = materialize(
            changed_counts.withColumn("batch_written_at", next_write_time(history, now))
        )
        if not corrections.isEmpty():
            table.append(
                corrections.select(*series.columns), f"backfill-{uuid.uuid4().hex}"
            )
        return corrections

    return {
        series: append_corrections(series, table) for series, table in tables.items()
    }


class CurrentCounts:
    """A table with the latest row per key of a series, updated incrementally from new history rows.

    A stored row is replaced only by a newer one, so merges are idempotent and order-independent. Each key also
    tracks ``first_written_at``, the write time of its earliest version.
    """

    def __init__(self, spark: SparkSession, series: Series, folder: str) -> None:
        self._series = series
        schema = f"{series.schema}, first_written_at timestamp"
        self._table = KeyedTable(
            spark, folder, schema, utc_day("window_start"), self._newest
        )

    def merge(self, history: DataFrame) -> None:
        """Upsert history rows, rewriting only the daily partitions that contain their windows."""
        self._table.merge(
            history.select(
                *self._series.columns, col("batch_written_at").alias("first_written_at")
            )
        )

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._table.read()

    def _newest(self, df: DataFrame) -> DataFrame:
        return current_rows(
            df, self._series, F.min("first_written_at").alias("first_written_at")
        )
