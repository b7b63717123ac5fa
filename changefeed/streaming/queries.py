"""Named queries that run a streaming job over the tables in a data directory and return its output.

Each query uses a fresh scratch directory. Unless stated otherwise, it processes its input table as a single backlog,
so no event can advance the watermark and cause another to be dropped as late.
"""

from __future__ import annotations

import dataclasses
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from changefeed.functions.aggregates import sum_columns
from changefeed.functions.times import DAY, HOUR, WINDOW, period_start, utc_day
from changefeed.model import BY_FAMILY, BY_WIKI, MESSAGE_FIELDS, THROUGHPUT, Series
from changefeed.operators.ranking import first_rows
from changefeed.plans.history.current import all_current_rows
from changefeed.plans.messages.codec import decode
from changefeed.plans.messages.stored import get_log_time_range
from changefeed.plans.series import union_series
from changefeed.sources.feed import FeedCapture
from changefeed.sources.lookup import publish_lookup
from changefeed.sources.message_log import FolderLog
from changefeed.sources.scratch import scratch_path
from changefeed.sources.tables import no_rows, read_table, table_path
from changefeed.sources.warehouse import Warehouse, create_scratch_warehouse
from changefeed.streaming.archiving import DailyTotals, EventArchive
from changefeed.streaming.counting import (
    FAMILIES_WITH_BOTS,
    PREVIEWED_SERIES,
    ClosedWindows,
    ConsolePreview,
    DistinctChanges,
    SeriesCounts,
    WarehouseCounts,
)
from changefeed.streaming.ingest import FeedIngest
from changefeed.streaming.patterns import NewPageFollowups, PageBursts, WikiSilences
from changefeed.streaming.replay import Replay, replay_counts
from changefeed.streaming.runner import BACKFILL, FolderJob
from changefeed.streaming.sinks import Preview

BOUNDED_INGEST_EVENTS = 5

_SERIES_COUNT_COLUMNS = (
    "window_start",
    "window_end",
    "name",
    "edit_count",
    "bot_edit_count",
)


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured feed into a message log, and read the published messages back."""
    job = _build_ingest_job(spark, data_dir)
    job.run()
    return decode(job.log.read(spark)).select("message_key", *MESSAGE_FIELDS)


def bounded_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the first five feed events, as a smoke test of the ingest path, and read them back."""
    job = _build_ingest_job(spark, data_dir)
    job.publish_first(BOUNDED_INGEST_EVENTS)
    published = first_rows(
        job.log.read(spark), ["logged_at", "message_id"], BOUNDED_INGEST_EVENTS
    )
    return decode(published).select("position", "message_key", *MESSAGE_FIELDS)


def warehouse_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the three summary tables, and return the current count for each key."""
    warehouse = create_scratch_warehouse(spark)
    lookup = _publish_scratch_lookup(spark, data_dir)
    WarehouseCounts(
        spark, _open_message_log(data_dir), warehouse, lookup, settings=BACKFILL
    ).run()
    return _read_current_counts(warehouse)


def warehouse_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's first day, stop, and resume from the checkpoint. Windows closed by the first run stay closed."""
    warehouse = create_scratch_warehouse(spark)
    replay = _split_after_first_day(spark, data_dir)
    job = WarehouseCounts(
        spark,
        replay.log,
        warehouse,
        _publish_scratch_lookup(spark, data_dir),
        settings=BACKFILL,
    )
    replay.play_with_restarts(job)
    return _read_current_counts(warehouse)


def warehouse_reset_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count only the log's last day, reset the warehouse and replay the whole log. Return daily totals per series."""
    warehouse = create_scratch_warehouse(spark)
    lookup = _publish_scratch_lookup(spark, data_dir)
    last_day = _start_of_day(get_log_time_range(spark, data_dir)[1])
    replay = Replay(
        read_table(spark, data_dir, "message_log").filter(
            col("logged_at") >= lit(last_day)
        ),
        lit(0),
    )
    replay.deliver(0)
    WarehouseCounts(spark, replay.log, warehouse, lookup, settings=BACKFILL).run()
    warehouse.reset()
    WarehouseCounts(
        spark, _open_message_log(data_dir), warehouse, lookup, settings=BACKFILL
    ).run()
    return (
        _read_current_counts(warehouse)
        .groupBy("series", utc_day("window_start").alias("window_day"))
        .agg(
            count_distinct("window_start").alias("window_count"),
            count("*").alias("key_count"),
            *sum_columns("edit_count"),
        )
    )


def console_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the log's first overall and per-wiki counts for manual inspection, and return the printed rows."""
    first_previews: dict[Series, Preview] = {}

    def show_preview(preview: Preview) -> None:
        print(preview)
        first_previews.setdefault(preview.series, preview)

    ConsolePreview(
        spark,
        _open_message_log(data_dir),
        scratch_path(spark, "preview"),
        show_preview,
        settings=BACKFILL,
    ).run()

    def build_preview_df(series: Series) -> DataFrame:
        if series in first_previews:
            return spark.createDataFrame(first_previews[series].rows)
        return no_rows(spark, f"position int, {series.schema}")

    previews = union_series(
        {series: build_preview_df(series) for series in PREVIEWED_SERIES}
    )
    return previews.select("series", "position", *_SERIES_COUNT_COLUMNS)


def stream_start_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the latest offset of a log that already contains its first day, and count only later arrivals."""
    replay = _split_after_first_day(spark, data_dir)
    settings = dataclasses.replace(BACKFILL, start="latest")
    job = SeriesCounts(
        spark,
        replay.log,
        scratch_path(spark, "from-latest"),
        THROUGHPUT,
        settings=settings,
    )
    replay.play_with_restarts(job)
    return job.read()


def stream_late_event_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in 12-hour batches and return per-wiki counts. Late events for closed windows are dropped."""
    return replay_counts(read_table(spark, data_dir, "message_log"), BY_WIKI).read()


def stream_update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in 12-hour batches and return the full update history of the per-family counts."""
    records = read_table(spark, data_dir, "message_log")
    lookup = read_table(spark, data_dir, "wiki_lookup")
    return replay_counts(records, BY_FAMILY, lookup).table.read()


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per project family in 15-minute windows that slide every 5 minutes."""
    job = SeriesCounts(
        spark,
        _open_message_log(data_dir),
        scratch_path(spark, "sliding"),
        settings=dataclasses.replace(BACKFILL, window=3 * WINDOW),
        series=FAMILIES_WITH_BOTS,
        lookup=read_table(spark, data_dir, "wiki_lookup"),
        slide=WINDOW,
    )
    job.run()
    return job.read()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-wiki counts for closed windows, each written once."""
    return _run_job_and_read(ClosedWindows, spark, data_dir)


def stream_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per window and wiki, deduplicating redelivered changes."""
    return _run_job_and_read(DistinctChanges, spark, data_dir)


def stream_current_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily per-wiki totals, upserted in two batches split at the midpoint of the log's time range."""
    start, end = get_log_time_range(spark, data_dir)
    replay = Replay.split_at(
        read_table(spark, data_dir, "message_log"), end - (end - start) / 2
    )
    job = DailyTotals(
        spark, replay.log, scratch_path(spark, "daily-totals"), settings=BACKFILL
    )
    replay.play_with_restarts(job)
    return job.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into archive and dead-letter outputs, and count their records by arrival hour and ``verdict``."""
    return (
        _run_job_and_read(EventArchive, spark, data_dir)
        .groupBy(period_start("logged_at", HOUR).alias("hour_start"), "verdict")
        .agg(
            count("*").alias("record_count"),
            F.min("message_id").alias("first_message_id"),
        )
    )


def stream_page_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of five or more changes to one page, including ongoing bursts."""
    return _run_job_and_read(PageBursts, spark, data_dir)


def stream_new_page_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page creation to every edit another user makes to that page within one hour."""
    return _run_job_and_read(NewPageFollowups, spark, data_dir)


def stream_wiki_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wiki's inactivity gaps longer than 30 minutes, and when activity resumed."""
    return _run_job_and_read(WikiSilences, spark, data_dir)


def _run_job_and_read(
    job_type: type[FolderJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_type(
        spark,
        _open_message_log(data_dir),
        scratch_path(spark, job_type.__name__),
        settings=BACKFILL,
    )
    job.run()
    return job.read()


def _build_ingest_job(spark: SparkSession, data_dir: str) -> FeedIngest:
    feed = FeedCapture(table_path(data_dir, "feed_lines"))
    scratch_dir = scratch_path(spark, "ingest")
    return FeedIngest(
        spark,
        FolderLog(f"{scratch_dir}/log"),
        feed,
        f"{scratch_dir}/progress",
        settings=BACKFILL,
    )


def _open_message_log(data_dir: str) -> FolderLog:
    return FolderLog(table_path(data_dir, "message_log"))


def _publish_scratch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_lookup(
        read_table(spark, data_dir, "wiki_lookup"), scratch_path(spark, "lookup")
    )


def _split_after_first_day(spark: SparkSession, data_dir: str) -> Replay:
    second_day = _start_of_day(get_log_time_range(spark, data_dir)[0]) + DAY
    return Replay.split_at(read_table(spark, data_dir, "message_log"), second_day)


def _start_of_day(timestamp: datetime) -> datetime:
    return timestamp.replace(hour=0, minute=0, second=0, microsecond=0)


def _read_current_counts(warehouse: Warehouse) -> DataFrame:
    return union_series(all_current_rows(warehouse.histories())).select(
        "series", *_SERIES_COUNT_COLUMNS
    )
