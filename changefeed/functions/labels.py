"""Display formatting for timestamps, counts and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    format_number,
    lit,
    substring,
    when,
)

MISSING_TIME_LABEL = "n/a"

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?Z?\z"
)


def clock_label(time_text: Column, *, seconds: bool = False) -> Column:
    """Format a UTC timestamp string as ``HH:mm`` or ``HH:mm:ss``. Invalid non-empty strings pass through unchanged."""
    is_valid = (
        time_text.rlike(_TIMESTAMP_PATTERN)
        & substring(time_text, 1, 10).try_cast("date").isNotNull()
    )
    return (
        when(time_text.isNull() | (time_text == ""), MISSING_TIME_LABEL)
        .when(is_valid, substring(time_text, 12, 8 if seconds else 5))
        .otherwise(time_text)
    )


def count_label(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``1,204,031``."""
    return format_number(count, 0)


def percent_label(percentage: Column) -> Column:
    """Format a percentage to one decimal place, e.g. ``7.0%``."""
    return concat(call_function("format_number", percentage, lit("0.0")), lit("%"))
