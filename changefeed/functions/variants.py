"""Accessors for loosely typed JSON, stored as variants to preserve each field's JSON type.

These helpers inspect a field at most one level deep. Copying, serializing or inferring the schema of a nested variant
can fail on pathological input such as very deep nesting, and one such poison record would block a stream permanently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    lit,
    ltrim,
    map_keys,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from changefeed.functions.text import parse_integer, strip


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a variant. Return null for malformed JSON and non-object values."""
    return when(ltrim(text, lit(" \t\r\n")).startswith("{"), try_parse_json(text))


@dataclass(frozen=True)
class JsonValue:
    """The value at a JSON ``path`` in a parsed ``document``. Missing values evaluate to null."""

    document: Column
    path: str = "$"

    def __getitem__(self, field: str) -> JsonValue:
        return JsonValue(self.document, f"{self.path}.{field}")

    def cast(self, data_type: str) -> Column:
        """Cast the value using Spark's rules, returning null on failure. For strings, use :meth:`string`."""
        return try_variant_get(self.document, self.path, data_type)

    def string(self) -> Column:
        """Return the value if it is a JSON string, otherwise null, since only strings can be cast to binary."""
        return self.cast("binary").cast("string")

    def strings(self) -> Column:
        """Return an object as a map of field names to bytes, with null for non-string values."""
        return self.cast("map<string, binary>")

    def truth(self) -> Column:
        """Return truthiness: false for false, zero or empty values; null for null; else true, even for ``"false"``."""
        size = coalesce(
            array_size(self.cast("array<boolean>")),
            array_size(map_keys(self.strings())),
        )
        return coalesce(self.string() != "", self.cast("boolean"), size > 0)

    def is_exactly(self, data_type: str) -> Column:
        """Check whether the value has the given type, ``boolean`` or ``int``, without coercion."""
        is_exact = (
            schema_of_variant(self.cast("variant"))
            == {"boolean": "BOOLEAN", "int": "BIGINT"}[data_type]
        )
        return when(self.cast(data_type).isNotNull(), is_exact).otherwise(False)

    def to_int(self) -> Column:
        """Coerce a number (truncated toward zero), boolean (1 or 0) or digit string to int; null on 32-bit overflow."""
        return when(self.string().isNull(), self.cast("int")).otherwise(
            parse_integer(strip(self.string()), "int")
        )


def json_type(is_string: Column, text: Column) -> Column:
    """Return a value's JSON type name, inferring it from the JSON text unless ``is_string`` is true."""
    return (
        when(is_string, "string")
        .when(text.isNull(), "null")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .otherwise("number")
    )
