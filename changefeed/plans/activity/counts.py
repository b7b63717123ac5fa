"""Windowed event counts and breakdowns by dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, struct

from changefeed.functions.aggregates import bot_edit_count, edit_count, sum_columns
from changefeed.functions.times import HOUR, WINDOW, format_interval, period_start
from changefeed.model import DIMENSION_DEFAULTS, Series
from changefeed.plans.messages.enrichment import enrich
from changefeed.plans.series import series_label_columns


def window_bounds() -> list[Column]:
    """Return the start and end of the ``window`` struct as top-level columns."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def count_by_window(
    events: DataFrame,
    keys: Sequence[str],
    window: timedelta = WINDOW,
    slide: timedelta | None = None,
) -> DataFrame:
    """Count all events and bot events per epoch-aligned event-time window and key. Works on batches and streams.

    Windows are start-inclusive and end-exclusive, and empty ones produce no rows. Pass ``slide`` for sliding windows.
    """
    time_window = F.window(
        "event_ts", format_interval(window), format_interval(slide or window)
    )
    counts = events.groupBy(time_window, *keys).agg(edit_count(), bot_edit_count())
    return counts.select(*window_bounds(), *keys, "edit_count", "bot_edit_count")


def window_counts(
    events: DataFrame,
    series: Series,
    window: timedelta = WINDOW,
    slide: timedelta | None = None,
) -> DataFrame:
    """Return :func:`count_by_window` results in the series' history schema, excluding the write timestamp."""
    counts = count_by_window(events, series.name_columns, window, slide)
    return counts.select(
        "window_start", "window_end", *series.name_columns, *series.count_columns
    )


def series_counts(
    events: DataFrame,
    series_group: Sequence[Series],
    window: timedelta = WINDOW,
    slide: timedelta | None = None,
) -> DataFrame:
    """Apply :func:`count_by_window` to several series in a single aggregation, keyed by ``series`` and ``name``."""
    labels = inline(
        array(*(struct(*series_label_columns(series)) for series in series_group))
    )
    return count_by_window(
        events.select("event_ts", "bot", labels), ["series", "name"], window, slide
    )


def hourly_breakdown(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count each hour's events by project family, by language and by region, with each value's share of the hour.

    Events are pre-aggregated per wiki, so only those counts are enriched and unpivoted across the three dimensions.
    """
    wiki_counts = events.groupBy(
        period_start("event_ts", HOUR).alias("hour_start"), "wiki"
    ).agg(edit_count(), bot_edit_count())
    dimensions = list(DIMENSION_DEFAULTS)
    hour_total = F.sum("edit_count").over(Window.partitionBy("hour_start", "dimension"))
    return (
        enrich(wiki_counts, lookup)
        .unpivot(
            ["hour_start", "edit_count", "bot_edit_count"],
            dimensions,
            "dimension",
            "name",
        )
        .groupBy("hour_start", "dimension", "name")
        .agg(*sum_columns("edit_count", "bot_edit_count"))
        .withColumn("share", col("edit_count") / hour_total)
    )


def kind_breakdown(events: DataFrame) -> DataFrame:
    """Count each wiki's events by type and namespace, with each group's bot share and share of the wiki total."""
    wiki_total = F.sum("edit_count").over(Window.partitionBy("wiki"))
    return (
        events.fillna({"event_type": "unknown", "namespace_id": 0})
        .groupBy("wiki", "event_type", "namespace_id")
        .agg(
            edit_count(), bot_edit_count(), count_if("minor").alias("minor_edit_count")
        )
        .withColumn("bot_share", col("bot_edit_count") / col("edit_count"))
        .withColumn("wiki_share", col("edit_count") / wiki_total)
    )
