"""End-to-end pipeline: feed, message log, summary tables, snapshots and report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changefeed.jobs.export import export_snapshots
from changefeed.jobs.report import publish_reports
from changefeed.plans.dashboard.lists import RECENT_ROWS
from changefeed.sources.feed import FeedCapture
from changefeed.sources.lookup import publish_lookup
from changefeed.sources.message_log import FolderLog
from changefeed.sources.snapshots import read_export_files, read_fallback_files
from changefeed.sources.warehouse import Warehouse
from changefeed.streaming.counting import WarehouseCounts
from changefeed.streaming.ingest import FeedIngest
from changefeed.streaming.runner import BACKFILL, StreamSettings


def run_feed_to_dashboard(
    feed: FeedCapture,
    lookup_df: DataFrame,
    warehouse: Warehouse,
    base_dir: str,
    settings: StreamSettings = BACKFILL,
) -> DataFrame:
    """Refresh the report from the captured feed and return a DataFrame that reads the published document.

    Each stage reads the previous stage's output under ``base_dir``, and any failure aborts the run. Both streams are
    checkpointed, so the next run processes only newly captured lines.
    """
    spark = warehouse.spark
    log = FolderLog(f"{base_dir}/log")
    exports_dir = f"{base_dir}/exports"

    warehouse.create()
    published_lookup_df = publish_lookup(lookup_df, f"{base_dir}/lookup")
    FeedIngest(spark, log, feed, f"{base_dir}/progress", settings=settings).run()
    WarehouseCounts(spark, log, warehouse, published_lookup_df, settings=settings).run()
    export_id = export_snapshots(
        spark, warehouse.newest_parts(RECENT_ROWS), exports_dir
    )
    files_df = read_export_files(spark, exports_dir, export_id)
    return publish_reports(
        files_df,
        read_fallback_files(spark, None),
        f"{base_dir}/report",
        exports_folder=exports_dir,
    )
