"""Named queries that run a batch job on the tables in a data directory and return its published output.

Each query uses a fresh location in the run's scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    posexplode,
    replace,
    size,
    when,
)

from changefeed.functions.times import HOUR, utc_day
from changefeed.jobs import export, maintenance
from changefeed.jobs.end_to_end import run_feed_to_dashboard
from changefeed.jobs.ledger import ProgressLedger
from changefeed.jobs.recovery import DeadLetterReplay
from changefeed.jobs.report import publish_reports
from changefeed.model import ALL_SERIES, BY_WIKI, SCHEMA_VERSION, THROUGHPUT
from changefeed.operators.spans import get_time_range
from changefeed.operators.stacking import union_by_name
from changefeed.plans.dashboard.document import explode_list_entries, summarize_lists
from changefeed.plans.dashboard.snapshots import (
    split_csv_records,
    get_export_times,
    get_latest_export_files,
)
from changefeed.plans.history.audits import summarize_write_days
from changefeed.plans.messages.stored import read_valid_events
from changefeed.plans.series import union_series
from changefeed.session import run_concurrently
from changefeed.sources.feed import FeedCapture
from changefeed.sources.lookup import publish_lookup
from changefeed.sources.message_log import FolderLog
from changefeed.sources.scratch import materialize, scratch_path
from changefeed.sources.snapshots import SNAPSHOT_SUFFIX, read_export_files
from changefeed.sources.tables import read_histories, read_table, table_path
from changefeed.sources.warehouse import create_scratch_warehouse
from changefeed.streaming.archiving import EventArchive
from changefeed.streaming.counting import WarehouseCounts
from changefeed.streaming.replay import replay_counts
from changefeed.streaming.runner import BACKFILL, StreamJob

# Message schema versions whose fields have the same semantics as SCHEMA_VERSION.
ACCEPTED_VERSIONS = (SCHEMA_VERSION, "1.1", "2.0")


def warehouse_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the summary database, load the histories, rerun the creation step, and profile the tables' columns."""
    warehouse = create_scratch_warehouse(spark)
    maintenance.load_histories(warehouse, read_histories(spark, data_dir))
    warehouse.create()
    return maintenance.describe_warehouse(warehouse)


def snapshot_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest history rows as CSV snapshots and return the files' lines. The header is line 0."""
    folder = scratch_path(spark, "exports")
    files = read_export_files(
        spark,
        folder,
        export.export_snapshots(spark, read_histories(spark, data_dir), folder),
    )
    return files.select(
        replace("file_name", lit(SNAPSHOT_SUFFIX)).alias("series"),
        posexplode(split_csv_records(col("file_text"))).alias("line_no", "line"),
    )


def dashboard_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a dashboard document for every past export, and return each one's list sizes and summary metrics."""
    files = read_table(spark, data_dir, "snapshot_files"), read_table(
        spark, data_dir, "fallback_files"
    )
    reports = publish_reports(*files, scratch_path(spark, "report"), quoted=False)
    list_sizes = [
        size(series.name).cast("bigint").alias(f"{series.name}_rows")
        for series in ALL_SERIES
    ]
    return reports.select("export_id", *list_sizes, "summary.*")


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the live report from the first day's latest export, then from the latest overall, and summarize both."""
    files = read_table(spark, data_dir, "snapshot_files")
    fallback_files = read_table(spark, data_dir, "fallback_files")
    export_days = get_export_times(files).withColumn("day", utc_day("exported_at"))
    first_day_exports = materialize(
        export_days.filter(col("day") == export_days.select(F.min("day")).scalar())
    )
    folder = scratch_path(spark, "live-report")

    def refresh(refresh_no: int, available_files: DataFrame) -> DataFrame:
        report = publish_reports(
            get_latest_export_files(available_files),
            fallback_files,
            folder,
            quoted=False,
        )
        return summarize_lists(report).select(lit(refresh_no).alias("refresh_no"), "*")

    return union_by_name(
        [
            refresh(1, files.join(first_day_exports, "export_id", "left_semi")),
            refresh(2, files),
        ]
    )


def feed_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from captured feed to report, and return the entries of the report's three lists."""
    feed = FeedCapture(table_path(data_dir, "feed_lines"))
    lookup = read_table(spark, data_dir, "wiki_lookup")
    report = run_feed_to_dashboard(
        feed, lookup, create_scratch_warehouse(spark), scratch_path(spark, "end-to-end")
    )
    window_start = (
        concat("window_start", lit("Z")).cast("timestamp").alias("window_start")
    )
    return explode_list_entries(report).select(
        "series",
        "position",
        window_start,
        "name",
        "edit_count",
        "bot_edit_count",
        "human_edit_count",
    )


def progress_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and count the feed in three-hour deliveries; return the published, dropped and stored counts of each."""
    ledger = ProgressLedger(
        create_scratch_warehouse(spark, separate_locations=True),
        scratch_path(spark, "ledger"),
    )
    ledger.catch_up(
        read_table(spark, data_dir, "feed_lines"),
        read_table(spark, data_dir, "wiki_lookup"),
    )
    return ledger.read()


def history_file_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the histories as hourly files, compact the files of completed days, and return a summary per day."""
    warehouse = create_scratch_warehouse(spark, separate_locations=True)
    maintenance.load_histories(warehouse, read_histories(spark, data_dir), period=HOUR)
    maintenance.merge_files(warehouse)
    return summarize_write_days(warehouse.histories())


def history_csv_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the full per-wiki history as CSV and read it back to show that the round trip is lossless."""
    folder = scratch_path(spark, "dump")
    export.dump_history(read_table(spark, data_dir, "wiki_history"), BY_WIKI, folder)
    return export.read_dump(spark, BY_WIKI, folder)


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the three histories to the latest row per key, and report how many stored rows each row replaces."""
    histories = read_histories(spark, data_dir)
    compacted = maintenance.compact(spark, histories, scratch_path(spark, "compact"))
    join_keys = ["series", "window_start", "name"]
    row_counts = (
        union_series(histories).groupBy(*join_keys).agg(count("*").alias("stored_rows"))
    )
    joined = union_series(compacted).join(row_counts, join_keys)
    return joined.select(
        *join_keys,
        "window_end",
        *THROUGHPUT.count_columns,
        "batch_written_at",
        "stored_rows",
    )


def family_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute historical family counts with the current lookup, and report the change in each count."""
    histories = read_table(spark, data_dir, "wiki_history"), read_table(
        spark, data_dir, "family_history"
    )
    return maintenance.restate(
        *histories,
        read_table(spark, data_dir, "wiki_lookup"),
        scratch_path(spark, "restated"),
    )


def current_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build current per-wiki counts from the history's older half, upsert the newer half, then replay the older.

    ``outcome`` indicates whether upserting the newer half kept, inserted or updated each key.
    """
    history = read_table(spark, data_dir, "wiki_history")
    first_write, last_write = get_time_range(history, "batch_written_at")
    midpoint = lit(first_write + (last_write - first_write) // 2)
    is_old = col("batch_written_at") <= midpoint
    counts = maintenance.CurrentCounts(
        spark, BY_WIKI, scratch_path(spark, "current-counts")
    )
    for predicate in (is_old, ~is_old, is_old):
        counts.merge(history.filter(predicate))
    outcome = (
        when(is_old, "kept")
        .when(col("first_written_at") > midpoint, "inserted")
        .otherwise("updated")
    )
    return counts.read().select(
        "window_start",
        "wiki",
        "edit_count",
        "batch_written_at",
        outcome.alias("outcome"),
    )


def late_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-wiki counts in half-day batches, backfill them from the full log, and return the corrections."""
    on_time = replay_counts(read_table(spark, data_dir, "message_log"), BY_WIKI)
    corrections = maintenance.backfill(
        {BY_WIKI: on_time.table}, read_valid_events(spark, data_dir, "bot")
    )[BY_WIKI]
    recovered = col("edit_count") - col("stored_count")
    return corrections.select(
        "window_start",
        "wiki",
        "stored_count",
        "edit_count",
        recovered.alias("recovered_events"),
    )


def dead_letter_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log, archive its dead letters, replay them accepting newer versions, and return the updated counts."""
    log = FolderLog(table_path(data_dir, "message_log"))
    warehouse = create_scratch_warehouse(spark)
    lookup = publish_lookup(
        read_table(spark, data_dir, "wiki_lookup"), scratch_path(spark, "lookup")
    )
    archive = EventArchive(
        spark, log, scratch_path(spark, "archive"), settings=BACKFILL
    )
    run_concurrently(
        spark,
        StreamJob.run,
        [WarehouseCounts(spark, log, warehouse, lookup, settings=BACKFILL), archive],
    )
    replay = DeadLetterReplay(spark, warehouse.tables(), scratch_path(spark, "replays"))
    updated_counts = replay.run(archive.dead_letters(), lookup, ACCEPTED_VERSIONS)
    return union_series(updated_counts).select(
        "series", "window_start", "name", *THROUGHPUT.count_columns, "recovered_events"
    )
