"""UTC time bucketing and ISO 8601 timestamp parsing and formatting.

All calculations use epoch microseconds, so results don't depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from changefeed.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Aggregation window duration and watermark delay.
WINDOW = 5 * MINUTE
LATENESS = 10 * MINUTE

_EVENT_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,3})?Z\z"

# Epoch seconds at the start of year 1 and year 10000.
_FIRST_EPOCH_SECOND = -62_135_596_800
_END_EPOCH_SECOND = 253_402_300_800


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's window, watermark and trigger options."""
    return f"{duration // MICROSECOND} microseconds"


def period_index(time: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing ``time``."""
    return floor_div(unix_micros(time), duration // MICROSECOND)


def period_start_from_index(index: Column, duration: timedelta) -> Column:
    """Return the start of a period, given its :func:`period_index`."""
    return timestamp_micros(index.cast("bigint") * (duration // MICROSECOND))


def period_start(time: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned period containing ``time``."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(duration // MICROSECOND)))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return pmod(period_index(time, HOUR), lit(24)).cast("int")


def shift_time(time: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``time``."""
    return timestamp_micros(unix_micros(time) + duration // MICROSECOND)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)


def parse_event_time(text: Column) -> Column:
    """Parse a UTC timestamp like ``2025-01-02T03:04:05Z`` with up to three fractional digits; null if invalid."""
    return when(text.rlike(_EVENT_TIME), text.try_cast("timestamp"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert decimal epoch seconds to a timestamp floored to milliseconds; null outside the years 1 to 9999."""
    in_range = (seconds >= _FIRST_EPOCH_SECOND) & (seconds < _END_EPOCH_SECOND)
    return when(in_range, timestamp_millis(floor(seconds * 1000).cast("bigint")))


def iso_text(time: Column | str) -> Column:
    """Format a timestamp like ``2025-01-02T03:04:05.6``: UTC, with no zone suffix or trailing fractional zeros."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(time), epoch)
    return replace(utc_ntz.cast("string"), lit(" "), lit("T"))


def iso_millis_text(time: Column | str) -> Column:
    """Format a timestamp like ``2025-01-02T03:04:05.600Z``: UTC, truncated to milliseconds."""
    # Adding one microsecond after truncation forces all six fractional digits to be printed.
    full_precision = iso_text(shift_time(period_start(time, MILLISECOND), MICROSECOND))
    return concat(substring(full_precision, 1, 23), lit("Z"))
