"""Named queries that aggregate the full message log in a data directory, with no cutoff for late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changefeed.functions.numbers import human_count
from changefeed.model import BY_FAMILY, BY_WIKI, THROUGHPUT
from changefeed.plans.activity import counts, trends
from changefeed.plans.messages.enrichment import enrich
from changefeed.plans.messages.stored import get_log_time_range, read_valid_events
from changefeed.sources.tables import read_table


def window_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, bot and human events per 5-minute window."""
    totals = counts.window_counts(read_valid_events(spark, data_dir, "bot"), THROUGHPUT)
    return totals.withColumn(
        "human_edit_count", human_count(col("edit_count"), col("bot_edit_count"))
    )


def window_count_by_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 5-minute window and wiki."""
    return counts.window_counts(read_valid_events(spark, data_dir, "bot"), BY_WIKI)


def window_count_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 5-minute window and project family."""
    events = enrich(
        read_valid_events(spark, data_dir, "bot"),
        read_table(spark, data_dir, "wiki_lookup"),
    )
    return counts.window_counts(events, BY_FAMILY)


def activity_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly events by project family, language and region."""
    return counts.hourly_breakdown(
        read_valid_events(spark, data_dir, "bot"),
        read_table(spark, data_dir, "wiki_lookup"),
    )


def bot_share_by_event_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts and bot share by wiki, event type and namespace."""
    return counts.kind_breakdown(
        read_valid_events(spark, data_dir, "event_type", "namespace_id", "bot", "minor")
    )


def throughput_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall activity and bot share, smoothed over the trailing hour."""
    return trends.moving_average(read_valid_events(spark, data_dir, "bot"))


def wiki_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows in which a wiki's event count exceeds three times its average over the preceding hour."""
    return trends.detect_spikes(read_valid_events(spark, data_dir, "bot"))


def wiki_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend of each wiki's hourly activity over the log's time range."""
    return trends.hourly_trend(
        read_valid_events(spark, data_dir), *get_log_time_range(spark, data_dir)
    )


def wiki_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wiki's daily count and rank, compared with the previous day."""
    return trends.daily_rank_changes(read_valid_events(spark, data_dir))
