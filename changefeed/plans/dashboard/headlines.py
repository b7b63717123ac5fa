"""Current and point-in-time headline metrics for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, struct

from changefeed.functions.numbers import bot_percentage, human_count
from changefeed.model import (
    ALL_SERIES,
    BY_FAMILY,
    BY_WIKI,
    THROUGHPUT,
    Histories,
    Series,
)
from changefeed.operators.ranking import descending, top_n_per_group
from changefeed.operators.sequences import with_running_aggregates
from changefeed.operators.stacking import union_by_name
from changefeed.plans.dashboard.lists import busiest_first_order


def headline_columns(
    latest: Column, top_wiki: Column, top_family: Column
) -> list[Column]:
    """Build the eleven headline metrics from each series' top row. A null row yields null strings and zeros."""
    total = _count(latest, "edit_count")
    bots = _count(latest, "bot_edit_count")
    return [
        latest["window_start"].alias("latest_window_start"),
        latest["window_end"].alias("latest_window_end"),
        coalesce(latest["batch_written_at"], top_wiki["batch_written_at"]).alias(
            "latest_batch_written_at"
        ),
        total.alias("latest_edit_count"),
        bots.alias("latest_bot_edit_count"),
        human_count(total, bots).alias("latest_human_edit_count"),
        bot_percentage(total, bots).alias("latest_bot_percentage"),
        *_top_columns(top_wiki, BY_WIKI),
        *_top_columns(top_family, BY_FAMILY),
    ]


def get_headline_row(history: DataFrame, series: Series) -> DataFrame:
    """Return the latest batch's top row, used for the headline metrics, or no rows if the history is empty."""
    return history.orderBy(desc("batch_written_at"), *_headline_order(series)).limit(1)


def summary(histories: Histories) -> DataFrame:
    """Return the headline metrics as a single row, even when the tables are empty."""
    top_rows = union_by_name(
        get_headline_row(histories[series], series).select(
            struct(*series.columns).alias(series.name)
        )
        for series in ALL_SERIES
    )
    combined = top_rows.agg(
        *(F.max(series.name).alias(series.name) for series in ALL_SERIES)
    )
    return combined.select(
        *headline_columns(*(col(series.name) for series in ALL_SERIES))
    )


def summary_at_each_write(histories: Histories) -> DataFrame:
    """Return the headline metrics at each throughput write, using the other two tables as of that time.

    Each batch is reduced to its top row. The top rows of all three tables are unioned and ordered by write time, and
    the latest wiki and family rows are forward-filled.
    """

    def get_top_row_per_batch(series: Series) -> DataFrame:
        rows = top_n_per_group(
            histories[series], ["batch_written_at"], _headline_order(series), 1
        )
        top_row = struct("batch_written_at", *series.key, "edit_count")
        return rows.select(
            col("batch_written_at").alias("as_of"), top_row.alias(series.name)
        )

    latest = col(THROUGHPUT.name)
    # Sort throughput last on timestamp ties so it picks up wiki and family rows written at the same time.
    order = ["as_of", latest.isNotNull(), col(BY_WIKI.name).isNotNull()]
    return (
        with_running_aggregates(
            union_by_name(map(get_top_row_per_batch, ALL_SERIES)),
            [],
            order,
            F.max,
            BY_WIKI.name,
            BY_FAMILY.name,
        )
        .filter(latest.isNotNull())
        .select(
            "as_of",
            latest["window_start"].alias("latest_window_start"),
            latest["edit_count"].alias("latest_edit_count"),
            *_top_columns(col(f"{BY_WIKI.name}_before"), BY_WIKI),
            *_top_columns(col(f"{BY_FAMILY.name}_before"), BY_FAMILY),
        )
    )


def _headline_order(series: Series) -> list[Column]:
    """Order a batch: highest count first for keyed series, oldest (most complete) window first for throughput."""
    if series.name_column:
        return busiest_first_order(series)
    return [asc("window_start"), *descending(*series.count_columns, "window_end")]


def _top_columns(row: Column, series: Series) -> list[Column]:
    name = series.name_column
    return [
        row[name].alias(f"top_{name}"),
        _count(row, "edit_count").alias(f"top_{name}_edit_count"),
    ]


def _count(row: Column, name: str) -> Column:
    return coalesce(row[name], lit(0))
