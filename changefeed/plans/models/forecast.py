"""Forecast each wiki's hourly activity from its level and daily seasonality.

The model is ``sqrt(count) = level + a * cos(hour) + b * sin(hour)``, fitted per wiki by weighted least squares. The
square root transform limits the influence of a single bot run, so the forecast is a typical count rather than a mean.
All wikis are observed over the same hours, so they share one 3 x 3 normal matrix and each needs only three sums.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count_if,
    greatest,
    inline,
    lit,
    sin,
    sqrt,
    struct,
    when,
)

from changefeed.functions.aggregates import edit_count
from changefeed.functions.times import EPOCH, HOUR, period_index

_RADIANS_PER_HOUR = 2 * math.pi / 24

# Observation weights decay with a one-week half-life. After a year they are negligible at double precision.
_HALF_LIFE_HOURS = 7 * 24
_WEIGHTED_HOURS = 53 * _HALF_LIFE_HOURS

# Ridge penalty that shrinks the seasonal coefficients toward zero. It matters with less than a day of history.
_SEASONALITY_PENALTY = 1.0


@dataclass(frozen=True)
class ForecastErrors:
    """Absolute errors of the forecast and the trailing 24-hour mean baseline, summed over wikis and hours."""

    forecast: float
    baseline: float


def hourly_counts(events_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Count events per wiki and ``hour`` offset from ``cutoff``. ``known_count`` counts those logged before it."""
    hour = period_index("event_ts", HOUR) - (cutoff - EPOCH) // HOUR
    known_count = count_if(col("logged_at") < lit(cutoff))
    return events_df.groupBy("wiki", hour.alias("hour")).agg(
        edit_count(), known_count.alias("known_count")
    )


def forecast(
    counts_df: DataFrame,
    history_start: datetime,
    cutoff: datetime,
    horizon_hours: int = 12,
) -> DataFrame:
    """Forecast ``horizon_hours`` hours from ``cutoff`` for each wiki seen before it, using only ``known_count``."""
    observed_hours = max(math.ceil((cutoff - history_start) / HOUR), 1)
    hour = col("hour")
    weighted_response = when(
        hour.between(-observed_hours, -1),
        sqrt("known_count") * 2 ** (hour / _HALF_LIFE_HOURS),
    )
    terms = [lit(1.0), cos(hour * _RADIANS_PER_HOUR), sin(hour * _RADIANS_PER_HOUR)]
    weighted_sums = array(
        *(coalesce(F.sum(weighted_response * term), lit(0.0)) for term in terms)
    )

    def predict_hour(hours_ahead: int, weights: np.ndarray) -> Column:
        sqrt_forecast = sum(
            col("sums")[index] * float(weight) for index, weight in enumerate(weights)
        )
        return struct(
            lit(hours_ahead).alias("hour"),
            lit(cutoff + hours_ahead * HOUR).alias("hour_start"),
            (greatest(sqrt_forecast, lit(0.0)) ** 2).alias("forecast_count"),
        )

    predictions = [
        predict_hour(*entry)
        for entry in enumerate(_prediction_weights(observed_hours, horizon_hours))
    ]
    sums_df = (
        counts_df.filter(col("known_count") > 0)
        .groupBy("wiki")
        .agg(weighted_sums.alias("sums"))
    )
    return sums_df.select("wiki", inline(array(*predictions)))


def evaluate_forecast(forecast_df: DataFrame, counts_df: DataFrame) -> ForecastErrors:
    """Evaluate :func:`forecast` output and a trailing 24-hour mean baseline against the actual counts."""
    last_day_df = counts_df.filter(col("hour").between(-24, -1))
    baselines_df = last_day_df.groupBy("wiki").agg(
        (F.sum("known_count") / 24).alias("baseline_count")
    )
    errors_df = (
        forecast_df.join(counts_df, ["wiki", "hour"], "left")
        .join(baselines_df, "wiki", "left")
        .fillna(0)
        .agg(
            *(
                F.sum(F.abs(col(name) - col("edit_count")))
                for name in ("forecast_count", "baseline_count")
            )
        )
    )
    return ForecastErrors(*(error or 0.0 for error in errors_df.first()))


def _prediction_weights(observed_hours: int, horizon_hours: int) -> np.ndarray:
    """Return the three weights per forecast hour that map a wiki's sums to the square root of its forecast."""

    def design_matrix(hours: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(hours)),
                np.cos(hours * _RADIANS_PER_HOUR),
                np.sin(hours * _RADIANS_PER_HOUR),
            ]
        )

    past_hours = np.arange(-min(observed_hours, _WEIGHTED_HOURS), 0)
    normal_matrix = (
        design_matrix(past_hours).T * 2 ** (past_hours / _HALF_LIFE_HOURS)
    ) @ design_matrix(past_hours) + np.diag(
        [0, _SEASONALITY_PENALTY, _SEASONALITY_PENALTY]
    )
    return np.linalg.solve(normal_matrix, design_matrix(np.arange(horizon_hours)).T).T
