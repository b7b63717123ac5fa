"""Measure ingestion lag and the late events that a streaming watermark would drop."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from changefeed.functions.times import (
    HOUR,
    LATENESS,
    MILLISECOND,
    MINUTE,
    WINDOW,
    millis_between,
    period_index,
    period_start,
    shift_time,
)
from changefeed.operators.quantiles import compute_distribution, percentile
from changefeed.operators.sequences import with_running_aggregates
from changefeed.sources.scratch import materialize

LAG_PERCENTILES = (50, 95, 99)


def lag_ms() -> Column:
    """Return the milliseconds from event time to arrival in the log; negative for future-dated events."""
    return millis_between("event_ts", "logged_at")


def compute_hourly_lag(events: DataFrame) -> DataFrame:
    """Compute exact lag percentiles per arrival hour.

    ``future_events`` counts events that are future-dated by more than the allowed lateness. Each one advances the
    watermark past windows that are still receiving data.
    """
    lags = events.select(
        period_start("logged_at", HOUR).alias("hour_start"), lag_ms().alias("lag")
    )
    is_future = col("lag") < -(LATENESS // MILLISECOND)
    return (
        compute_distribution(lags, ["hour_start"], "lag")
        .groupBy("hour_start")
        .agg(
            F.sum("copies").alias("event_count"),
            F.min("lag").alias("min_lag_ms"),
            *(
                percentile("lag", percent).alias(f"p{percent}_lag_ms")
                for percent in LAG_PERCENTILES
            ),
            F.max("lag").alias("max_lag_ms"),
            F.sum(when(is_future, col("copies")).otherwise(0)).alias("future_events"),
        )
    )


def count_drops_by_watermark_delay(
    events: DataFrame,
    delay_minutes: Sequence[int] = (0, 1, 5, 10, 30, 60),
    trigger_interval: timedelta = MINUTE / 2,
) -> DataFrame:
    """Count the events that each watermark delay would drop, given one micro-batch per ``trigger_interval``.

    An event is dropped if its window ends at or before the watermark (max event time of prior batches minus the delay).
    """
    batch_window_counts = materialize(
        events.groupBy(
            period_index("logged_at", trigger_interval).alias("slot"),
            period_start("event_ts", WINDOW).alias("window_start"),
        ).agg(count("*").alias("events"), F.max("event_ts").alias("newest"))
    )
    batches = batch_window_counts.groupBy("slot").agg(F.max("newest").alias("newest"))
    prior_max_times = with_running_aggregates(
        batches, [], ["slot"], F.max, "newest"
    ).select("slot", "newest_before")

    def count_late_events(delay: int) -> Column:
        is_late = shift_time("window_start", WINDOW + delay * MINUTE) <= col(
            "newest_before"
        )
        return F.sum(when(is_late, col("events"))).alias(f"late_{delay}")

    def summarize_drops(delay: int) -> Column:
        late_count = coalesce(F.sum(f"late_{delay}"), lit(0))
        return struct(
            lit(delay).alias("limit_minutes"),
            late_count.alias("late_events"),
            count(f"late_{delay}").alias("affected_windows"),
            coalesce(late_count / F.sum("events"), lit(0.0)).alias("late_share"),
        )

    window_counts = (
        batch_window_counts.join(prior_max_times, "slot")
        .groupBy("window_start")
        .agg(F.sum("events").alias("events"), *map(count_late_events, delay_minutes))
    )
    return window_counts.agg(
        array(*map(summarize_drops, delay_minutes)).alias("losses")
    ).select(inline("losses"))
