"""Message log audits: schema conformance, duplicate payloads and partition load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get_json_object,
    length,
    lit,
    map_contains_key,
    map_from_arrays,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    when,
)

from changefeed.functions.evaluation import once
from changefeed.functions.numbers import floor_div
from changefeed.functions.variants import JsonValue, parse_object
from changefeed.model import MESSAGE_FIELDS
from changefeed.plans.messages.validation import VALID, with_verdict

_FIELD_STATES = ("missing", "null", "wrong_type", "ok")

# Offsets are packed into the upper 63 bits of a bitmap word. The lowest bit repeats the previous word's last offset.
_OFFSETS_PER_WORD = 63


def audit_field_conformance(records: DataFrame) -> DataFrame:
    """Count missing, null, wrongly typed and valid values per schema version and field."""
    payload_text = col("payload").cast("string")
    message = JsonValue(col("message"))
    version_string = message["schema_version"].string()
    version = coalesce(
        version_string,
        from_json(payload_text, "schema_version string")["schema_version"],
        lit(""),
    )

    # Nearly all messages have the same combination of field states, so pre-aggregate before exploding by field.
    pattern_counts = (
        records.select("payload", once(parse_object(payload_text)).alias("message"))
        .filter(col("message").isNotNull())
        .withColumn("strings", message.strings())
        .groupBy(
            version.alias("version"),
            *(_classify_field(message, field).alias(field) for field in MESSAGE_FIELDS),
        )
        .agg(count("*").alias("messages"))
    )
    states = map_from_arrays(lit(list(MESSAGE_FIELDS)), array(*MESSAGE_FIELDS))
    state_counts = [
        F.sum(when(col("state") == state, col("messages")).otherwise(0)).alias(
            f"{state}_count"
        )
        for state in _FIELD_STATES
    ]
    return (
        pattern_counts.select(
            col("version").alias("schema_version"),
            explode(states).alias("field", "state"),
            "messages",
        )
        .groupBy("schema_version", "field")
        .agg(*state_counts)
    )


def find_duplicate_payloads(records: DataFrame) -> DataFrame:
    """Return one row per duplicated payload, with the resulting event overcount.

    Payloads are compared by SHA-256 digest, so only 32 bytes per record are shuffled instead of the full payload.
    """
    return (
        with_verdict(records.filter(length("payload") > 0))
        .groupBy(unhex(sha2("payload", 256)).alias("digest"))
        .agg(
            F.min(struct("logged_at", "message_id")).alias("first"),
            count("*").alias("copies"),
            F.max("logged_at").alias("last_logged_at"),
            bool_or(col("verdict") == VALID).alias("is_counted"),
        )
        .filter(col("copies") > 1)
        .select(
            col("first.message_id").alias("first_message_id"),
            "copies",
            col("first.logged_at").alias("first_logged_at"),
            "last_logged_at",
            when(col("is_counted"), col("copies") - 1).otherwise(0).alias("overcount"),
        )
    )


def audit_partitions(records: DataFrame) -> DataFrame:
    """Report the load, missing offsets and most frequent key for each log partition."""
    partition_load = _compute_partition_load(records)
    offset_coverage = _compute_offset_coverage(records)
    return partition_load.join(offset_coverage, "log_partition").select(
        "log_partition",
        "record_count",
        "payload_bytes",
        "first_offset",
        "last_offset",
        (col("last_offset") - col("first_offset") - col("offsets") + 1).alias(
            "missing_offsets"
        ),
        (col("runs") - 1).alias("gap_count"),
        col("top.message_key").alias("top_key"),
        coalesce("top.record_count", lit(0)).alias("top_key_count"),
    )


def _classify_field(message: JsonValue, field: str) -> Column:
    expected_type = MESSAGE_FIELDS[field]
    strings = col("strings")
    return (
        when(
            (
                strings[field].isNotNull()
                if expected_type == "string"
                else message[field].is_exactly(expected_type)
            ),
            "ok",
        )
        .when(~map_contains_key(strings, field), "missing")
        .when(
            get_json_object(
                col("payload").cast("string"), message[field].path
            ).isNull(),
            "null",
        )
        .otherwise("wrong_type")
    )


def _compute_partition_load(records: DataFrame) -> DataFrame:
    frequency_sort_key = struct(-col("record_count"), "message_key", "record_count")
    return (
        records.groupBy("log_partition", "message_key")
        .agg(
            count("*").alias("record_count"),
            F.sum(coalesce(length("payload"), lit(0))).alias("bytes"),
        )
        .groupBy("log_partition")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("bytes").alias("payload_bytes"),
            F.min(when(col("message_key").isNotNull(), frequency_sort_key)).alias(
                "top"
            ),
        )
    )


def _compute_offset_coverage(records: DataFrame) -> DataFrame:
    """Count each partition's distinct ``offsets`` and contiguous ``runs``, using a bitmap to avoid a sort."""
    offset, bits = col("log_offset"), col("bits")
    word_indices = sequence(
        floor_div(offset, _OFFSETS_PER_WORD), floor_div(offset + 1, _OFFSETS_PER_WORD)
    )
    bit_position = (offset + 1 - col("word") * _OFFSETS_PER_WORD).cast("int")
    offset_bits = shiftrightunsigned(bits, 1)
    run_starts = offset_bits.bitwiseAND(bitwise_not(bits))
    return (
        records.select("log_partition", offset, explode(word_indices).alias("word"))
        .groupBy("log_partition", "word")
        .agg(
            bit_or(
                call_function("shiftleft", lit(1).cast("bigint"), bit_position)
            ).alias("bits"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
        )
        .groupBy("log_partition")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum(bit_count(offset_bits)).alias("offsets"),
            F.sum(bit_count(run_starts)).alias("runs"),
        )
    )
