"""Detect anomalies by scoring each wiki's time windows against its baseline.

A baseline consists of the wiki's event rate by hour of day, bot share and event type distribution. A window is compared
with each using deviance: twice the log-likelihood ratio of the observed values to the baseline. Edits are bursty, so
deviances are normalized by the wiki's mean deviance. A score near 1 is typical for that wiki.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from changefeed.functions.aggregates import bot_edit_count, edit_count, sum_columns
from changefeed.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    WINDOW,
    hour_of_day,
    period_start_from_index,
    period_start,
)
from changefeed.operators.stacking import union_by_name

_EVENT_TYPES = ("edit", "new", "log", "categorize")
_TYPE_COUNTS = tuple(f"type_{name}" for name in (*_EVENT_TYPES, "other"))
_AUTHOR_COUNTS = ("bot_edit_count", "human_edit_count")
_BREAKDOWN_COLUMNS = (*_AUTHOR_COUNTS, *_TYPE_COUNTS)

# Smoothing pseudo-counts, in events and windows. They shrink a small wiki's shares toward the global shares, and each
# hourly rate toward the wiki's mean rate.
_PRIOR_EVENTS = 20
_PRIOR_WINDOWS = 12

_WINDOWS_PER_HOUR = HOUR // WINDOW
_WINDOWS_PER_DAY = DAY // WINDOW


def compute_window_breakdown(events_df: DataFrame) -> DataFrame:
    """Count events per wiki and window: in total, by author type (bot or human) and by event type."""
    event_type = when(
        col("event_type").isin(*_EVENT_TYPES), col("event_type")
    ).otherwise("other")
    type_counts = [
        count_if(concat(lit("type_"), event_type) == name).alias(name)
        for name in _TYPE_COUNTS
    ]
    return (
        events_df.groupBy(
            "wiki", period_start("event_ts", WINDOW).alias("window_start")
        )
        .agg(edit_count(), bot_edit_count(), *type_counts)
        .withColumn("human_edit_count", col("edit_count") - col("bot_edit_count"))
    )


def fit_baselines(windows_df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Fit one baseline per wiki from :func:`compute_window_breakdown` output for a log spanning ``start`` to ``end``.

    ``rates`` holds the expected events per window for each hour of day, smoothed with the two adjacent hours.
    ``shares`` holds the expected share of bots, humans and each event type.
    """
    exposure = _count_windows_by_hour(start, end)
    total = col("edit_count")
    hour = hour_of_day("window_start")
    counts_by_hour = map_from_entries(collect_list(struct("hour", total)))
    global_shares = windows_df.agg(
        struct(
            *((F.sum(name) / F.sum(total)).alias(name) for name in _BREAKDOWN_COLUMNS)
        )
    ).scalar()

    def smoothed_rate(target_hour: Column) -> Column:
        smoothing_hours = [pmod(target_hour + offset, lit(24)) for offset in (-1, 0, 1)]
        event_count = sum(coalesce(col("by_hour")[h], lit(0)) for h in smoothing_hours)
        window_count = sum(col("exposure")[h] for h in smoothing_hours)
        return (event_count + total * (_PRIOR_WINDOWS / sum(exposure))) / (
            window_count + _PRIOR_WINDOWS
        )

    def smoothed_share(name: str) -> Column:
        return (
            (col(name) + col("overall")[name] * _PRIOR_EVENTS) / (total + _PRIOR_EVENTS)
        ).alias(name)

    return (
        windows_df.groupBy("wiki", hour.alias("hour"))
        .agg(*sum_columns("edit_count", *_BREAKDOWN_COLUMNS))
        .groupBy("wiki")
        .agg(
            *sum_columns("edit_count", *_BREAKDOWN_COLUMNS),
            counts_by_hour.alias("by_hour"),
        )
        .withColumns({"overall": global_shares, "exposure": lit(exposure)})
        .select(
            "wiki",
            transform(sequence(lit(0), lit(23)), smoothed_rate).alias("rates"),
            struct(*map(smoothed_share, _BREAKDOWN_COLUMNS)).alias("shares"),
        )
    )


def score(
    windows_df: DataFrame, baselines_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Score all non-empty windows, plus empty windows from ``start`` to ``end`` with at least one expected event."""
    observed = col("edit_count")
    expected = col("expected_count")
    deviances = {
        "volume_score": 2 * (_log_ratio(observed, expected) - observed + expected),
        "bot_share_score": _share_deviance(_AUTHOR_COUNTS),
        "event_mix_score": _share_deviance(_TYPE_COUNTS),
    }
    scores = {
        name: F.abs(name)
        / greatest(avg(name).over(Window.partitionBy("wiki")), lit(1.0))
        for name in deviances
    }
    empty_windows_df = _expected_windows(baselines_df, start, end).join(
        windows_df, ["wiki", "window_start"], "left_anti"
    )
    return (
        union_by_name([windows_df, empty_windows_df])
        .fillna(0)
        .join(baselines_df, "wiki")
        .withColumn("expected_count", _expected_count())
        .withColumns(deviances)
        .withColumns(scores)
        .select(
            "window_start",
            "wiki",
            "edit_count",
            "expected_count",
            try_divide("bot_edit_count", observed).alias("bot_share"),
            col("shares.bot_edit_count").alias("expected_bot_share"),
            *scores,
            greatest(*scores).alias("anomaly_score"),
        )
    )


def _window_indices(start: datetime, end: datetime) -> range:
    return range((start - EPOCH) // WINDOW, (end - EPOCH) // WINDOW + 1)


def _count_windows_by_hour(start: datetime, end: datetime) -> list[int]:
    """Count the windows in the time range by hour of day."""
    indices = _window_indices(start, end)
    full_days, remainder = divmod(len(indices), _WINDOWS_PER_DAY)
    remainder_hours = [index // _WINDOWS_PER_HOUR % 24 for index in indices[:remainder]]
    return [
        full_days * _WINDOWS_PER_HOUR + remainder_hours.count(hour)
        for hour in range(24)
    ]


def _expected_windows(
    baselines_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Generate each wiki's windows with at least one expected event. The event count roughly bounds the output size."""
    indices = _window_indices(start, end)
    day_starts = sequence(lit(indices[0]), lit(indices[-1]), lit(_WINDOWS_PER_DAY))
    indices_in_day = sequence(
        "day_start", least(col("day_start") + _WINDOWS_PER_DAY - 1, lit(indices[-1]))
    )
    return (
        baselines_df.filter(array_max("rates") >= 1)
        .withColumn("day_start", explode(day_starts))
        .withColumn("number", explode(indices_in_day))
        .withColumn("window_start", period_start_from_index(col("number"), WINDOW))
        .filter(_expected_count() >= 1)
        .select("wiki", "window_start")
    )


def _expected_count() -> Column:
    return col("rates")[hour_of_day("window_start")]


def _share_deviance(count_columns: Sequence[str]) -> Column:
    return 2 * sum(
        _log_ratio(col(name), col("edit_count") * col("shares")[name])
        for name in count_columns
    )


def _log_ratio(observed: Column, expected: Column) -> Column:
    """Compute ``observed * ln(observed / expected)``, clamping ``expected`` so unseen categories get a finite value."""
    return when(
        observed > 0, observed * log(observed / greatest(expected, lit(1e-9)))
    ).otherwise(0.0)
