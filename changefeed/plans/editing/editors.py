"""Per-editor activity analysis: sessionization and bot detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
)

from changefeed.functions.aggregates import bot_edit_count, edit_count, sum_columns
from changefeed.functions.numbers import floor_div
from changefeed.functions.text import is_non_empty
from changefeed.functions.times import MILLISECOND, MINUTE, period_index, shift_time
from changefeed.plans.messages.validation import is_human_editor

# Length, in rate periods, of the time blocks that partition an editor's events. One period per block is processed twice.
_PERIODS_PER_BLOCK = 10


def sessions(events: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Sessionize each editor's events across all wikis, starting a new session after more than ``gap`` of inactivity.

    A time bucket of length ``gap`` can't contain a session break, so events are first pre-aggregated into one interval
    per editor, wiki and bucket. Only these intervals are sorted, and their number doesn't grow with the edit rate.
    """
    intervals = (
        events.filter(is_non_empty("user"))
        .groupBy(
            col("user").alias("editor"),
            "wiki",
            period_index("event_ts", gap).alias("period"),
        )
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            edit_count(),
            bot_edit_count(),
        )
    )
    editor_window = Window.partitionBy("editor").orderBy("first_ts", "wiki")
    last_active_ts = F.max("last_ts").over(
        editor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "follows_gap", col("first_ts") > shift_time(last_active_ts, gap)
        )
        .withColumn("session", count_if("follows_gap").over(editor_window))
        .groupBy("editor", "session")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            *sum_columns("edit_count", "bot_edit_count"),
            count_distinct("wiki").alias("wiki_count"),
        )
        .drop("session")
    )


def find_suspected_bots(
    events: DataFrame, min_rate: int = 10, period: timedelta = MINUTE
) -> DataFrame:
    """Find editors with at least ``min_rate`` events without the bot flag in any sliding window of length ``period``.

    Events are counted per millisecond and partitioned into time blocks, each overlapping the next by one period. This
    bounds partition size by the block length. Each rate is computed as the difference of two running sums.
    """
    period_ms = period // MILLISECOND
    block_ms = period_ms * _PERIODS_PER_BLOCK
    event_ms = col("instant")
    count = col("edit_count")
    event_block = floor_div(event_ms, block_ms)
    block_window = Window.partitionBy("editor", "block").orderBy(event_ms)
    sum_to_period_end = F.sum(count).over(
        block_window.rangeBetween(Window.unboundedPreceding, period_ms - 1)
    )
    return (
        events.filter(is_human_editor())
        .groupBy(col("user").alias("editor"), unix_millis("event_ts").alias("instant"))
        .agg(edit_count())
        .withColumn(
            "block",
            explode(sequence(floor_div(event_ms - period_ms, block_ms), event_block)),
        )
        .withColumn("rate", sum_to_period_end - F.sum(count).over(block_window) + count)
        .filter(col("block") == event_block)
        .groupBy("editor")
        .agg(
            F.max("rate").alias("peak_rate"),
            timestamp_millis(F.min(struct(-col("rate"), event_ms))["instant"]).alias(
                "peak_start"
            ),
            *sum_columns("edit_count"),
        )
        .filter(col("peak_rate") >= min_rate)
    )
