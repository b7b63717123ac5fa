"""Activity trends over time.

Events are always pre-aggregated per period. Downstream comparisons use one row per period and wiki, so their input size
depends on the time range rather than on a wiki's event volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, unix_date, when

from changefeed.functions.aggregates import bot_edit_count, edit_count
from changefeed.functions.times import (
    EPOCH,
    HOUR,
    WINDOW,
    period_start_from_index,
    period_index,
    utc_day,
)
from changefeed.operators.ranking import with_count_rank

WINDOWS_PER_HOUR = HOUR // WINDOW


def moving_average(events: DataFrame, num_windows: int = WINDOWS_PER_HOUR) -> DataFrame:
    """Compute the trailing moving average of the total event count, treating empty windows as zero.

    Each window's count is exploded to every window whose average includes it, which also fills in empty windows.
    """
    current_count = when(col("age") == 0, col("edit_count")).otherwise(0)
    return (
        _count_by_window_index(events)
        .withColumn("age", explode(sequence(lit(0), lit(num_windows - 1))))
        .groupBy(
            period_start_from_index(col("window_number") + col("age"), WINDOW).alias(
                "window_start"
            )
        )
        .agg(
            F.sum(current_count).alias("edit_count"),
            (F.sum("edit_count") / num_windows).alias("moving_average"),
            (F.sum("bot_edit_count") / F.sum("edit_count")).alias("moving_bot_share"),
        )
    )


def detect_spikes(
    events: DataFrame,
    min_events: int = 10,
    factor: int = 3,
    num_windows: int = WINDOWS_PER_HOUR,
) -> DataFrame:
    """Find windows where a wiki has at least ``min_events`` and over ``factor`` times its mean in preceding windows."""
    lookback = (
        Window.partitionBy("wiki")
        .orderBy("window_number")
        .rangeBetween(-num_windows, -1)
    )
    count = col("edit_count")
    return (
        _count_by_window_index(events, "wiki")
        .withColumn("prior_count", coalesce(F.sum(count).over(lookback), lit(0)))
        .filter(
            (count >= min_events) & (count * num_windows > col("prior_count") * factor)
        )
        .withColumn(
            "window_start", period_start_from_index(col("window_number"), WINDOW)
        )
        .select("window_start", "wiki", "edit_count", "bot_edit_count", "prior_count")
    )


def hourly_trend(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Fit a least-squares line to each wiki's hourly counts from ``start`` through ``end``, with empty hours as zero.

    Over n evenly spaced hours the slope is 6 * moment / (n^3 - n), where the moment sums twice each event's offset
    from the midpoint. The moment is an integer, so the direction is exact, and empty hours need no rows.
    """
    hour, moment = col("hour"), col("moment")
    first_hour = (start - EPOCH) // HOUR
    last_hour = (end - EPOCH) // HOUR
    num_hours = float(last_hour - first_hour + 1)
    return (
        events.withColumn("hour", period_index("event_ts", HOUR))
        .filter(hour.between(first_hour, last_hour))
        .withColumn("moment", 2 * hour - first_hour - last_hour)
        .groupBy("wiki")
        .agg(edit_count(), F.sum(moment).alias("moment"))
        .select(
            "wiki",
            "edit_count",
            when(moment != 0, moment / (num_hours**3 - num_hours) * 6)
            .otherwise(0.0)
            .alias("slope"),
            when(moment > 0, "rising")
            .when(moment < 0, "falling")
            .otherwise("flat")
            .alias("direction"),
        )
    )


def daily_rank_changes(events: DataFrame) -> DataFrame:
    """Compare each wiki's daily count and rank with those of the previous calendar day."""
    daily_counts = events.groupBy(utc_day("event_ts").alias("event_day"), "wiki").agg(
        edit_count()
    )
    previous_day = (
        Window.partitionBy("wiki").orderBy(unix_date("event_day")).rangeBetween(-1, -1)
    )
    return (
        with_count_rank(daily_counts, ["event_day"], "edit_count", "day_rank")
        .select(
            "event_day",
            "wiki",
            "edit_count",
            "day_rank",
            coalesce(F.max("edit_count").over(previous_day), lit(0)).alias(
                "previous_count"
            ),
            F.max("day_rank").over(previous_day).alias("previous_rank"),
        )
        .withColumn("rank_gain", col("previous_rank") - col("day_rank"))
    )


def _count_by_window_index(events: DataFrame, *keys: str) -> DataFrame:
    window_number = period_index("event_ts", WINDOW).alias("window_number")
    return events.groupBy(window_number, *keys).agg(edit_count(), bot_edit_count())
