"""The time range covered by a table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from changefeed.functions.times import EPOCH, MICROSECOND


def get_time_range(df: DataFrame, column: str) -> tuple[datetime, datetime]:
    """Return a column's min and max timestamps in UTC, or the epoch for an empty table. Only that column is read."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(column)), unix_micros(F.max(column))
    ).first()
    return (
        EPOCH + (min_micros or 0) * MICROSECOND,
        EPOCH + (max_micros or 0) * MICROSECOND,
    )
