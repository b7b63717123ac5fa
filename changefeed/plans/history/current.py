"""Deduplicate history tables to the latest version per key, so counts can be summed without double counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from changefeed.model import Histories, Series


def current_rows(history: DataFrame, series: Series, *extras: Column) -> DataFrame:
    """Return the latest row per key, followed by any ``extras`` aggregated over all of the key's rows.

    The latest row is selected even if an older one has a higher count. Ties on write time are broken by the highest
    counts, so the result doesn't depend on storage order.
    """
    latest_row = F.max(
        struct("batch_written_at", *series.count_columns, "window_end")
    ).alias("newest")
    latest_per_key = history.groupBy(*series.key).agg(latest_row, *extras)
    extra_names = latest_per_key.columns[len(series.key) + 1 :]
    return latest_per_key.select("*", "newest.*").select(*series.columns, *extra_names)


def all_current_rows(histories: Histories) -> Histories:
    """Apply :func:`current_rows` to every series."""
    return {
        series: current_rows(history, series) for series, history in histories.items()
    }
