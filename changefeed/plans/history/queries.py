"""Named queries over the count history tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.plans.history import audits, totals
from changefeed.sources.tables import read_histories, read_table


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary table's row, key and batch counts and latest write time, to verify it is receiving data."""
    return audits.compute_table_stats(read_histories(spark, data_dir))


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each window's wiki and family counts sum to its overall count."""
    return audits.reconcile_counts(read_histories(spark, data_dir))


def history_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose versions indicate duplicate writes, replayed batches or state loss."""
    return audits.find_version_anomalies(read_histories(spark, data_dir))


def writer_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two minutes between writes to a summary table."""
    return audits.find_write_stalls(read_histories(spark, data_dir))


def window_settling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and for how long each wiki's counts are updated after their window ends."""
    return audits.compute_settling_times(read_table(spark, data_dir, "wiki_history"))


def top_wikis_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 wikis per window by current edit count, regardless of which batch wrote it."""
    return totals.get_top_wikis_per_window(read_table(spark, data_dir, "wiki_history"))


def wiki_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly and daily totals per wiki, counting each window once."""
    return totals.compute_period_totals(read_table(spark, data_dir, "wiki_history"))
