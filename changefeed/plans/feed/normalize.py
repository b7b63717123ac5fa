"""Normalize loosely typed feed events into messages. Missing or invalid values get defaults; no event is rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    replace,
    substring_index,
    when,
)

from changefeed.functions.json_numbers import get_json_text
from changefeed.functions.text import is_non_empty, truncate, strip
from changefeed.functions.times import from_epoch_seconds, iso_millis_text
from changefeed.functions.variants import JsonValue
from changefeed.model import MESSAGE_FIELDS, SCHEMA_VERSION

# The source identifier for this feed's messages, the maximum comment length, and the default value for a missing
# wiki or event type.
SOURCE_TAG = "example.changefeed"
COMMENT_LIMIT = 2048
UNKNOWN = "unknown"

# Message fields extracted from the raw event, excluding the event time.
EVENT_FIELDS = (
    "wiki",
    "title",
    "namespace_id",
    "event_type",
    "user",
    "bot",
    "minor",
    "comment",
    "meta_uri",
)


def to_messages(
    events: DataFrame, source: str = SOURCE_TAG, comment_limit: int = COMMENT_LIMIT
) -> DataFrame:
    """Convert each feed event to a message, keeping ``line_id`` and ``received_at`` as the leading columns.

    ``received_at`` is used as the processing time, so replaying the capture produces identical messages.
    """
    metadata_columns = {
        "ingest_time": iso_millis_text("received_at"),
        "source": lit(source),
        "schema_version": lit(SCHEMA_VERSION),
    }
    normalized = with_event_fields(with_event_time(events), comment_limit)
    return normalized.withColumns(metadata_columns).select(
        "line_id", "received_at", *MESSAGE_FIELDS
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` as a string, and its ``time_source``: ``dt``, ``epoch`` or ``clock``.

    ``meta.dt`` takes precedence: if it is non-empty, the epoch (``timestamp``) is ignored. The final fallback is
    ``received_at``. An epoch outside the years 1 to 9999, such as one in milliseconds, yields null.
    """
    event = JsonValue(col("event"))
    normalized_dt = col("marked")
    uses_epoch = ~is_non_empty("stated") & _is_epoch(event["timestamp"])
    time_source = (
        when(normalized_dt.isNotNull(), "dt")
        .when(uses_epoch, "epoch")
        .otherwise("clock")
    )
    epoch_ts = from_epoch_seconds(event["timestamp"].cast("decimal(30, 15)"))
    return (
        events.withColumn("stated", strip(event["meta"]["dt"].string()))
        .withColumn("marked", _with_utc_suffix(col("stated")))
        .withColumn("time_source", time_source)
        .withColumn(
            "computed",
            when(col("time_source") == "epoch", epoch_ts).otherwise(col("received_at")),
        )
        .select(
            *events.columns,
            coalesce(normalized_dt, iso_millis_text("computed")).alias("event_time"),
            "time_source",
        )
    )


def with_event_fields(
    events: DataFrame, comment_limit: int = COMMENT_LIMIT
) -> DataFrame:
    """Add the ``EVENT_FIELDS`` columns, coerced to their types in the message schema."""
    event = JsonValue(col("event"))
    user = event["user"]
    comment = event["comment"]
    uri = event["meta"]["uri"]
    return events.withColumns(
        {
            "wiki": coalesce(
                nullif(event["meta"]["domain"].string(), lit("")), lit(UNKNOWN)
            ),
            "title": coalesce(event["title"].string(), lit("")),
            "namespace_id": coalesce(event["namespace"].to_int(), lit(0)),
            "event_type": coalesce(event["type"].string(), lit(UNKNOWN)),
            "user": coalesce(user.string(), _to_compact_json(user)),
            "bot": coalesce(event["bot"].truth(), lit(False)),
            "minor": coalesce(event["minor"].truth(), lit(False)),
            "comment": coalesce(
                truncate(comment.string(), comment_limit), _to_compact_json(comment)
            ),
            "meta_uri": coalesce(uri.string(), _to_compact_json(uri)),
        }
    )


def _with_utc_suffix(raw_timestamp: Column) -> Column:
    """Ensure a Z suffix without validating the timestamp, dropping any ``+`` offset. Null if it has no time part."""
    iso_text = replace(raw_timestamp, lit(" "), lit("T"))
    with_suffix = concat(substring_index(iso_text, "+", 1), lit("Z"))
    return when(iso_text.endswith("Z"), iso_text).when(
        iso_text.rlike("[+T]"), with_suffix
    )


def _is_epoch(value: JsonValue) -> Column:
    """Check whether the value is a string of digits, a number or a boolean."""
    return coalesce(
        value.string().rlike(r"\A[0-9]+\z"), value.cast("double").isNotNull()
    )


def _to_compact_json(value: JsonValue) -> Column:
    """Extract a value as compact JSON from the raw text, since variants lose key order and number formatting."""
    return get_json_text(col("event_json"), value.path)
