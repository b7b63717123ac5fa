"""Build the dashboard lists directly from the history tables.

"Latest" means most recently written. The latest batch contains only the keys that changed in it, possibly for several
windows, and stored rows are never merged. Every sort order includes tie-breakers, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc

from changefeed.functions.numbers import human_count
from changefeed.model import BY_FAMILY, BY_WIKI, THROUGHPUT, Series
from changefeed.operators.ranking import descending, first_rows, rows_at_maximum

# Number of most recently written rows to display per series.
RECENT_ROWS = {THROUGHPUT: 100, BY_WIKI: 25, BY_FAMILY: 25}


def busiest_first_order(series: Series) -> list[Column]:
    """Order a keyed series by edit count descending, breaking ties by newest window, then by name."""
    return [*descending("edit_count", "window_start"), asc(series.name_column)]


def latest_write_order(series: Series) -> list[Column]:
    """Order by write time, then by edit count (keyed series) or window start (throughput), all descending."""
    batch_order = (
        busiest_first_order(series)
        if series.name_column
        else descending("window_start", *series.count_columns)
    )
    return [desc("batch_written_at"), *batch_order, desc("window_end")]


def recent_rows(
    history: DataFrame, series: Series, limit: int | None = None
) -> DataFrame:
    """Return the most recently written rows, including older batches if needed to reach the limit."""
    return first_rows(
        history,
        latest_write_order(series),
        RECENT_ROWS[series] if limit is None else limit,
    )


def newest_window_rows(throughput: DataFrame, limit: int = 48) -> DataFrame:
    """Return the throughput rows for the newest windows. Each stored version of a window counts toward the limit."""
    order = descending(
        "window_start", "batch_written_at", *THROUGHPUT.count_columns, "window_end"
    )
    return first_rows(throughput, order, limit)


def get_latest_batch(history: DataFrame) -> DataFrame:
    """Return the rows of a history table's latest batch."""
    return rows_at_maximum(history, "batch_written_at")


def rank_latest_batch(history: DataFrame, series: Series, limit: int) -> DataFrame:
    """Rank the latest batch of a keyed series. Older batches are excluded even if the limit isn't reached."""
    ranked = first_rows(get_latest_batch(history), busiest_first_order(series), limit)
    return ranked.select(
        "position", series.name_column, "window_start", "edit_count", "batch_written_at"
    )


def throughput_chart(
    throughput: DataFrame, limit: int = RECENT_ROWS[THROUGHPUT]
) -> DataFrame:
    """Return the most recently written throughput rows with human edit counts, oldest window first."""
    recency_order = latest_write_order(THROUGHPUT)
    return (
        first_rows(
            throughput.orderBy(*recency_order).limit(limit),
            ["window_start", *recency_order],
            limit,
        )
        .fillna({"bot_edit_count": 0})
        .withColumn(
            "human_edit_count", human_count(col("edit_count"), col("bot_edit_count"))
        )
        .select(
            "position", *THROUGHPUT.columns[:-1], "human_edit_count", "batch_written_at"
        )
    )
