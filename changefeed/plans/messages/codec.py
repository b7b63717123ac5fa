"""Encode and decode the message wire format: one compact UTF-8 JSON object, keyed by wiki."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    nullif,
    struct,
    to_json,
    transform,
    when,
)

from changefeed.functions.json_numbers import restore_number_literal
from changefeed.functions.variants import parse_object
from changefeed.model import MESSAGE_FIELDS, build_schema_ddl

# Column in which the JSON parser stores the raw payload on any parse error.
_CORRUPT_RECORD_COLUMN = "_faulty_text"


def encode(messages: DataFrame) -> DataFrame:
    """Replace the message fields with binary ``key`` and ``value`` columns. Null fields are included in the JSON."""
    key = nullif(col("wiki"), lit(""))
    value = to_json(struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"})
    return messages.withColumns(
        {"key": key.cast("binary"), "value": value.cast("binary")}
    ).drop(*MESSAGE_FIELDS)


def decode(records: DataFrame, fields: Iterable[str] = MESSAGE_FIELDS) -> DataFrame:
    """Parse each record's ``payload`` once and add the requested fields as columns.

    A non-string value in a string field yields its JSON text, preserving number formatting. Any other type mismatch
    yields null for that field only. If the payload is not a JSON object, all fields are null.
    """
    fields, text = list(fields), col("payload").cast("string")
    schema = (
        f"{build_schema_ddl(MESSAGE_FIELDS, fields)}, {_CORRUPT_RECORD_COLUMN} string"
    )

    def restore_literals(message: Column) -> Column:
        restored = {
            name: restore_number_literal(message[name], text, name)
            for name in fields
            if MESSAGE_FIELDS[name] == "string"
        }
        return struct(
            *(restored.get(name, message[name]).alias(name) for name in fields)
        )

    parsed = array(
        from_json(text, schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN})
    )
    # Use a generator to stop the optimizer from duplicating the parse expression in downstream filters.
    return records.select(
        "*",
        inline(
            transform(
                parsed, lambda msg: when(_is_well_formed(msg), restore_literals(msg))
            )
        ),
    )


def payload_may_contain(word: str) -> Column:
    """Check whether a raw payload may contain a word of ASCII letters, without parsing it.

    When added as a filter on events, this predicate is pushed down so that most records skip parsing. It has no false
    negatives, even if letters are written as ``\\u`` escapes.
    """
    escape_prefixes = sorted({f"\\u{ord(letter) >> 4:03x}" for letter in word})
    return reduce(
        operator.or_,
        (
            col("payload").cast("string").contains(term)
            for term in (word, *escape_prefixes)
        ),
    )


def _is_well_formed(message: Column) -> Column:
    """Strictly re-parse the few payloads flagged as corrupt, since the permissive parser tolerates syntax errors."""
    corrupt_record = message[_CORRUPT_RECORD_COLUMN]
    return corrupt_record.isNull() | parse_object(corrupt_record).isNotNull()
