"""Preserve JSON number literals when extracting them as strings.

Spark's JSON parsers convert numbers with a fraction or exponent to doubles, so ``1.00`` becomes ``1.0`` and ``1e400``
becomes infinity. To avoid this, they are wrapped in sentinel-delimited strings before parsing and unwrapped afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    get_json_object,
    lit,
    regexp_replace,
    replace,
    substring,
    when,
)

# The sentinels are Unicode noncharacters, which are reserved for internal use.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"

# JSON grammar patterns for a string and for a non-integer number at the end of a value.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_FRACTIONAL = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"


def get_json_text(document: Column, path: str) -> Column:
    """Extract ``path`` like ``get_json_object``, but preserve number literals as written in ``document``."""
    prefix_pattern = rf'\G((?:{_STRING}|-?\d++(?![.eE])|[^"\d-]++)*+)'
    wrapped = regexp_replace(
        document, f"{prefix_pattern}({_FRACTIONAL})", f'$1"{_OPEN}$2{_CLOSE}"'
    )
    value = get_json_object(wrapped, path)
    return btrim(
        replace(replace(value, lit(f'"{_OPEN}')), lit(f'{_CLOSE}"')),
        lit(_OPEN + _CLOSE),
    )


def restore_number_literal(parsed: Column, document: Column, field: str) -> Column:
    """Restore the original number literals in a parsed ``field``. Cheap checks skip reparsing for nearly all rows."""
    starts_like_json = lit('-0123456789[{"').contains(substring(parsed, 1, 1))
    ends_like_json = lit('0123456789]}"').contains(substring(parsed, -1, 1))
    needs_reparse = (
        starts_like_json & ends_like_json & _has_unquoted_value(document, field)
    )
    return when(needs_reparse, get_json_text(document, f"$.{field}")).otherwise(parsed)


def _has_unquoted_value(document: Column, field: str) -> Column:
    """Check for an unquoted ``field`` value. The slower escaped-key match runs only on documents with escapes."""
    escaped_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in field)
    literal_match, escaped_match = (
        document.rlike(rf'"{key}"\s*+:\s*+[^"]') for key in (field, escaped_pattern)
    )
    return literal_match | (document.contains(r"\u00") & escaped_match)
