"""Column expressions shared by several operators. They use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    get,
    lit,
    make_valid_utf8,
    split,
    when,
)

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), WHITE_SPACE), "")


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def sanitize_text(name: str = "text") -> Column:
    """Make a text column safe for Python workers: convert nulls to empty strings and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(name, lit(""))).alias(name)


def count_at_most(bounds: Sequence, value: Column) -> Column:
    """Count the ascending ``bounds`` that are at most ``value`` using binary search. A null value yields 0."""
    if not bounds:
        return lit(0)
    bounds_array = lit(list(bounds))
    steps = lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return when(get(bounds_array, acc + step - 1) <= value, acc + step).otherwise(
            acc
        )

    return aggregate(steps, lit(0), advance)
