"""Named queries over the feed capture in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changefeed.plans.feed import audits, normalize
from changefeed.plans.feed.lines import extract_feed_events
from changefeed.plans.messages import codec
from changefeed.sources.tables import read_table


def feed_event_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per JSON event in the captured feed."""
    return _read_feed_events(spark, data_dir).select(
        "line_id", "connection_id", "received_at", "event_json"
    )


def resolve_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time string that ingestion assigns to each raw event, along with its source."""
    return normalize.with_event_time(_read_feed_events(spark, data_dir)).select(
        "line_id", "event_time", "time_source"
    )


def normalize_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event's fields, coerced to the message schema."""
    return normalize.with_event_fields(_read_feed_events(spark, data_dir)).select(
        "line_id", *normalize.EVENT_FIELDS
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and JSON value that ingestion would publish for each raw event, as strings."""
    encoded = codec.encode(normalize.to_messages(_read_feed_events(spark, data_dir)))
    return encoded.select(
        "line_id",
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("message_json"),
    )


def feed_connection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event, empty, malformed and protocol lines per connection."""
    return audits.count_lines_by_connection(read_table(spark, data_dir, "feed_lines"))


def feed_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with no active feed connection, during which events were lost."""
    return audits.find_outage_gaps(read_table(spark, data_dir, "feed_lines"))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of raw events to detect schema drift."""
    return audits.profile_fields(_read_feed_events(spark, data_dir))


def _read_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_feed_events(read_table(spark, data_dir, "feed_lines"))
