"""Readers for a data directory's message log, the input to most named queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changefeed.operators.spans import get_time_range
from changefeed.plans.messages.validation import valid_events
from changefeed.sources.tables import read_table


def read_valid_events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read valid events from the log, with ``event_ts``, ``wiki`` and the requested fields."""
    return valid_events(read_table(spark, data_dir, "message_log"), *fields)


def get_log_time_range(spark: SparkSession, data_dir: str) -> tuple[datetime, datetime]:
    """Return the earliest and latest ingestion timestamps in the log."""
    return get_time_range(read_table(spark, data_dir, "message_log"), "logged_at")
