"""Named approximate queries over the message log in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.plans.estimates import sketches
from changefeed.plans.messages.stored import read_valid_events
from changefeed.sources.scratch import scratch_path
from changefeed.sources.tables import read_table
from changefeed.sources.versions import publish_tables


def approx_active_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct human editors per hour and project family."""
    events = read_valid_events(spark, data_dir, "user", "bot")
    return sketches.estimate_active_editors(
        events, read_table(spark, data_dir, "wiki_lookup")
    )


def approx_page_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly page sketches, and estimate each wiki's distinct pages per day and overall from that table alone."""
    hourly_sketches = sketches.build_hourly_page_sketches(
        read_valid_events(spark, data_dir, "title")
    )
    published = publish_tables(
        spark, scratch_path(spark, "page-sketches"), {"hourly_pages": hourly_sketches}
    )
    return sketches.estimate_distinct_pages(published["hourly_pages"])


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each wiki's p50, p95 and p99 ingestion lag from event time to log time."""
    return sketches.estimate_lag_quantiles(read_valid_events(spark, data_dir))


def approx_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pages with at least 0.1% of all traffic, without keeping a count for every page."""
    return sketches.find_frequent_pages(read_valid_events(spark, data_dir, "title"))
