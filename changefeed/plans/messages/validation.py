"""Validate log records before aggregation. Supports batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from changefeed.functions.evaluation import once
from changefeed.functions.text import is_non_empty
from changefeed.functions.times import parse_event_time
from changefeed.functions.variants import parse_object
from changefeed.model import SCHEMA_VERSION
from changefeed.plans.messages.codec import decode

VALID = "valid"

_VALIDATED_FIELDS = ("schema_version", "event_time", "wiki")


def valid_events(records_df: DataFrame, *fields: str) -> DataFrame:
    """Filter to records with a supported schema version, a well-formed event time and a wiki. Does not deduplicate.

    Adds ``event_ts``, ``wiki`` and the requested message fields; other fields are not decoded.
    """
    is_valid = (
        _has_supported_version([SCHEMA_VERSION])
        & col("event_ts").isNotNull()
        & is_non_empty("wiki")
    )
    return _decode_with_event_ts(records_df, fields).filter(is_valid)


def with_verdict(
    records_df: DataFrame, *fields: str, versions: Collection[str] = (SCHEMA_VERSION,)
) -> DataFrame:
    """Validate as in :func:`valid_events`, but keep every record and add a ``verdict`` column.

    The verdict is the first of ``malformed``, ``bad_version``, ``bad_time`` and ``no_wiki`` that applies, otherwise
    ``valid``. The schema version must exactly match one of ``versions``.
    """
    # A payload with a decoded version must be a JSON object, so only the few without one need to be parsed again.
    is_malformed = (
        col("schema_version").isNull()
        & parse_object(col("payload").cast("string")).isNull()
    )
    verdict = (
        when(is_malformed, "malformed")
        .when(~_has_supported_version(versions), "bad_version")
        .when(col("event_ts").isNull(), "bad_time")
        .when(~is_non_empty("wiki"), "no_wiki")
        .otherwise(VALID)
    )
    return _decode_with_event_ts(records_df, fields).withColumn("verdict", verdict)


def is_bot() -> Column:
    """Return whether an event's bot flag is true. A missing or wrongly typed flag is treated as false."""
    return col("bot").eqNullSafe(True)


def is_human_editor() -> Column:
    """Return whether an event has a non-empty user and is not flagged as bot activity."""
    return is_non_empty("user") & ~is_bot()


def _has_supported_version(versions: Collection[str]) -> Column:
    return col("schema_version").isin(list(versions)).eqNullSafe(True)


def _decode_with_event_ts(records_df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    messages_df = decode(records_df, dict.fromkeys((*_VALIDATED_FIELDS, *fields)))
    return messages_df.withColumn("event_ts", once(parse_event_time(col("event_time"))))
