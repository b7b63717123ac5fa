"""String helpers shared by ingestion and reporting."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    substring,
    translate,
    trim,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_left(text: Column) -> Column:
    """Trim leading Unicode whitespace."""
    return ltrim(text, lit(WHITE_SPACE))


def is_non_empty(col_name: str) -> Column:
    """Check that a column is neither null nor empty. Whitespace-only strings count as non-empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def truncate(text: Column, limit: int) -> Column:
    """Truncate a string to ``limit`` code points, appending an ellipsis if it was longer."""
    return when(
        length(text) > limit, concat(substring(text, 1, limit), lit("…"))
    ).otherwise(text)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces. Return null if invalid or out of range."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast(data_type))


def normalize_domain(domain: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, fixing two common errors in manually maintained domain lists."""
    return translate(trim(domain), string.ascii_uppercase, string.ascii_lowercase)
