"""Feed capture audits: skipped lines, connection outages and event field profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, from_json, lit, stack

from changefeed.functions.times import millis_between
from changefeed.functions.variants import JsonValue, json_type
from changefeed.operators.sequences import with_running_aggregates
from changefeed.plans.feed.lines import parse_lines

# Keep-alive and end-of-stream payloads, which contain no data.
_EMPTY_PAYLOADS = ("", "[DONE]")

_STRING_MAP_TYPE = "map<string, string>"


def count_lines_by_connection(lines: DataFrame) -> DataFrame:
    """Count each connection's lines by category. Every line belongs to exactly one category."""
    payload = col("event_json")
    return (
        parse_lines(lines)
        .groupBy("connection_id")
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            count("event").alias("event_lines"),
            count_if(payload.isin(*_EMPTY_PAYLOADS)).alias("empty_data_lines"),
            count_if(~payload.isin(*_EMPTY_PAYLOADS) & col("event").isNull()).alias(
                "bad_data_lines"
            ),
            count_if(payload.isNull()).alias("other_lines"),
        )
    )


def find_outage_gaps(lines: DataFrame) -> DataFrame:
    """Find intervals with no active connection. A connection is active from its first line to its last."""
    connection_intervals = (
        lines.groupBy("connection_id")
        .agg(
            F.min("received_at").alias("opened_at"),
            F.max("received_at").alias("closed_at"),
        )
        .groupBy("opened_at")
        .agg(F.max("closed_at").alias("closed_at"))
    )
    return (
        with_running_aggregates(
            connection_intervals, [], ["opened_at"], F.max, "closed_at"
        )
        .filter(col("closed_at_before") < col("opened_at"))
        .select(
            col("closed_at_before").alias("gap_start"),
            col("opened_at").alias("gap_end"),
        )
        .withColumn("gap_ms", millis_between("gap_start", "gap_end"))
    )


def profile_fields(events: DataFrame) -> DataFrame:
    """Count events by field and JSON type, covering top-level fields and those nested under ``meta``."""
    event = JsonValue(col("event"))
    raw_values = col("texts")
    event_columns = [lit("event"), event.strings(), raw_values]
    meta_columns = [
        lit("meta"),
        event["meta"].strings(),
        from_json(raw_values["meta"], _STRING_MAP_TYPE),
    ]
    field_type = json_type(col("string").isNotNull(), raw_values[col("field")])
    return (
        events.withColumn("texts", from_json("event_json", _STRING_MAP_TYPE))
        .select(
            "received_at",
            stack(lit(2), *event_columns, *meta_columns).alias(
                "scope", "strings", "texts"
            ),
        )
        .select("*", explode("strings").alias("field", "string"))
        .groupBy("scope", "field", field_type.alias("json_type"))
        .agg(
            count("*").alias("event_count"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )
