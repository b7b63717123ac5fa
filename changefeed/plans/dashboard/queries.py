"""Named dashboard queries over the history tables and snapshot files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.model import BY_FAMILY, BY_WIKI, THROUGHPUT
from changefeed.plans.dashboard import document, headlines, lists, snapshots
from changefeed.plans.series import union_series
from changefeed.sources.tables import read_histories, read_table


def recent_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently written throughput rows, newest first."""
    return lists.recent_rows(
        read_table(spark, data_dir, "throughput_history"), THROUGHPUT
    )


def recent_wiki_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most recently written per-wiki rows, highest edit count first within a batch."""
    return lists.recent_rows(read_table(spark, data_dir, "wiki_history"), BY_WIKI)


def recent_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most recently written per-family rows, highest edit count first within a batch."""
    return lists.recent_rows(read_table(spark, data_dir, "family_history"), BY_FAMILY)


def latest_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch from each of the three summary tables."""
    batches = {
        series: lists.get_latest_batch(history)
        for series, history in read_histories(spark, data_dir).items()
    }
    return union_series(batches)


def latest_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 48 stored throughput rows with the newest windows."""
    return lists.newest_window_rows(read_table(spark, data_dir, "throughput_history"))


def top_wikis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 wikis by edit count in the latest batch."""
    return lists.rank_latest_batch(
        read_table(spark, data_dir, "wiki_history"), BY_WIKI, 15
    )


def top_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 project families by edit count in the latest batch."""
    return lists.rank_latest_batch(
        read_table(spark, data_dir, "family_history"), BY_FAMILY, 12
    )


def throughput_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's time series of total, bot and human edit counts."""
    return lists.throughput_chart(read_table(spark, data_dir, "throughput_history"))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven headline metrics directly from the history tables, bypassing snapshots."""
    return headlines.summary(read_histories(spark, data_dir))


def activity_summary_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline metrics as of each throughput write."""
    return headlines.summary_at_each_write(read_histories(spark, data_dir))


def snapshot_source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file path, modification time and fallback flag for each export and series."""
    return snapshots.resolve_sources(*_read_file_tables(spark, data_dir))


def snapshot_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every export's snapshots, mapping fields by header and casting counts to integers."""
    files = _read_file_tables(spark, data_dir)
    return snapshots.snapshot_rows(snapshots.resolve_sources(*files), *files)


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each snapshot row for display: clock times, counts with thousands separators and bot percentage."""
    return snapshots.with_display_labels(snapshot_csv_scan(spark, data_dir)).select(
        "export_id",
        "series",
        "row_no",
        "window_label",
        "written_label",
        "count_label",
        "percent_label",
    )


def report_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of the three lists in each export's dashboard document, in display order."""
    return document.explode_list_entries(
        document.documents(*_read_file_tables(spark, data_dir))
    )


def _read_file_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "snapshot_files"), read_table(
        spark, data_dir, "fallback_files"
    )
