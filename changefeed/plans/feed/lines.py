"""Extract JSON events from server-sent event (SSE) lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substr, when

from changefeed.functions.evaluation import once
from changefeed.functions.text import strip, strip_left, decode_utf8
from changefeed.functions.variants import parse_object

# Prefix of an SSE data line.
DATA_PREFIX = "data:"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``event_json`` (a data line's trimmed payload) and ``event`` (the parsed payload, if it is a JSON object).

    Each line is parsed independently; multi-line payloads are not reassembled.
    """
    text = col("line_text")
    payload = when(
        text.startswith(DATA_PREFIX), strip(substr(text, lit(len(DATA_PREFIX) + 1)))
    )
    return (
        lines.withColumn("line_text", strip_left(decode_utf8(col("raw_line"))))
        .select(*lines.columns, payload.alias("event_json"))
        .withColumn("event", once(parse_object(col("event_json"))))
    )


def extract_feed_events(lines: DataFrame) -> DataFrame:
    """Return the lines containing an event, with the columns from :func:`parse_lines`. Supports batch and streaming."""
    contains_data_prefix = col("raw_line").cast("string").contains(DATA_PREFIX)
    return parse_lines(lines.filter(contains_data_prefix)).filter(
        col("event").isNotNull()
    )
