"""Streaming jobs that detect temporal patterns: page edit bursts, inactive wikis and edits to new pages."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from changefeed.functions.aggregates import bot_edit_count, edit_count, sum_columns
from changefeed.functions.text import is_non_empty
from changefeed.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    format_interval,
    millis_between,
    period_index,
    shift_time,
)
from changefeed.operators.skew import join_groups
from changefeed.operators.stacking import union_by_name
from changefeed.plans.messages.codec import payload_may_contain
from changefeed.plans.messages.validation import valid_events
from changefeed.sources.scratch import materialize
from changefeed.streaming.runner import FolderJob

_COUNT_COLUMNS = ("edit_count", "bot_edit_count")


@dataclass
class _SessionWindowJob(FolderJob):
    """Sessionizes events by key, starting a new session after more than ``gap`` of inactivity.

    A session is appended to the output and evicted from state as soon as no event within the watermark can extend it.
    """

    gap: timedelta
    min_events: int = 1

    keys: ClassVar[tuple[str, ...]]

    def writers(self) -> dict[str, DataStreamWriter]:
        sessions = self._spells(
            self._keyed(self.timely_events(*self.keys, "bot")),
            edit_count(),
            bot_edit_count(),
        )
        return {"spells": self.append_to_output(self.lowered(sessions))}

    def closed_spells(self) -> DataFrame:
        """Return the sessions written by the stream, with their first and last event times and their counts."""
        key_schema = ", ".join(f"{key} string" for key in self.keys)
        metric_schema = "first_event_ts timestamp, last_event_ts timestamp, edit_count bigint, bot_edit_count bigint"
        return self.spark.read.schema(f"{key_schema}, {metric_schema}").parquet(
            self.output
        )

    def spells(self) -> DataFrame:
        """Return all sessions with an ``is_closed`` flag. Unlike :meth:`closed_spells`, this also scans the log."""
        closed_sessions = self.closed_spells()
        by_status = {True: closed_sessions, False: self._open_spells(closed_sessions)}
        return union_by_name(
            df.withColumn("is_closed", lit(is_closed))
            for is_closed, df in by_status.items()
        )

    def _open_spells(self, closed_sessions: DataFrame) -> DataFrame:
        """Build the open sessions from the logged events after each key's last closed session.

        Sessions close in order of last event time, so an open session ends after every closed one. Events in the same
        ``gap``-sized time bucket share a session, so they are pre-aggregated to reduce hot keys to two rows per bucket.
        """
        cutoffs = materialize(
            closed_sessions.groupBy(*self.keys).agg(
                F.max("last_event_ts").alias("closed_until")
            )
        )
        events = self._keyed(
            valid_events(self.log.read(self.spark, self.progress), *self.keys, "bot")
        )
        start_row = struct(
            F.min("event_ts").alias("event_ts"), edit_count(), bot_edit_count()
        )
        end_row = struct(
            F.max("event_ts").alias("event_ts"),
            *(lit(0).alias(name) for name in _COUNT_COLUMNS),
        )
        bucketed_events = (
            join_groups(events, cutoffs, self.keys, "left")
            .filter(coalesce(col("event_ts") > col("closed_until"), lit(True)))
            .groupBy(*self.keys, period_index("event_ts", self.gap))
            .agg(array(start_row, end_row).alias("ends"))
            .select(*self.keys, inline("ends"))
        )
        is_open = coalesce(
            col("last_event_ts") > cutoffs.select(F.max("closed_until")).scalar(),
            lit(True),
        )
        return self._spells(bucketed_events, *sum_columns(*_COUNT_COLUMNS)).filter(
            is_open
        )

    def _keyed(self, events: DataFrame) -> DataFrame:
        for key in self.keys:
            events = events.filter(is_non_empty(key))
        return events.select(*self.keys, "event_ts", "bot")

    def _spells(self, events: DataFrame, *count_exprs: Column) -> DataFrame:
        # A session window's end is exclusive, but an event exactly one gap later must still extend the session.
        session_window = F.session_window(
            "event_ts", format_interval(self.gap + MICROSECOND)
        )
        # If these bounds came from the window column, a filter on them would be pushed down below the session merge.
        time_bounds = F.min("event_ts").alias("first_event_ts"), F.max(
            "event_ts"
        ).alias("last_event_ts")
        sessions = events.groupBy(session_window, *self.keys).agg(
            *time_bounds, *count_exprs
        )
        return sessions.filter(col("edit_count") >= self.min_events).drop(
            "session_window"
        )


@dataclass
class PageBursts(_SessionWindowJob):
    """Detects bursts: ``min_events`` or more changes to one page, each within ``gap`` of the previous change."""

    gap: timedelta = 10 * MINUTE
    min_events: int = 5

    keys = ("wiki", "title")
    has_large_state = True

    def read(self) -> DataFrame:
        """Return the bursts detected so far, including ongoing ones."""
        return self.spells().drop("is_closed")


@dataclass
class WikiSilences(_SessionWindowJob):
    """Detects wikis that send no events for longer than ``gap``.

    Events from other wikis advance the watermark, so a wiki's session is emitted without waiting for its next event.
    Each output row therefore serves as an inactivity alert.
    """

    gap: timedelta = 30 * MINUTE

    keys = ("wiki",)

    def read(self) -> DataFrame:
        """Return the inactivity gaps detected so far. ``resumed_at`` is null while a wiki is still inactive."""
        # A late event can open a session next to a closed one, which shortens or eliminates the inactivity gap.
        wiki_window = Window.partitionBy("wiki").orderBy("first_event_ts")
        exceeds_gap = col("resumed_at") > shift_time("silent_from", self.gap)
        return (
            self.spells()
            .withColumn("silent_from", F.max("last_event_ts").over(wiki_window))
            .withColumn("resumed_at", lead("first_event_ts").over(wiki_window))
            .filter(coalesce(exceeds_gap, "is_closed"))
            .select("wiki", "silent_from", "resumed_at")
        )


@dataclass
class NewPageFollowups(FolderJob):
    """Joins each page creation to the edits other users make to that page during the ``within`` interval.

    State is retained only for that interval plus the watermark delay. The join key includes the edit's time bucket, to
    avoid comparing a creation with the page's entire edit history, and a salt, to spread hot pages across tasks.
    Creations are the smaller side, so they are replicated for every bucket and salt they can match.
    """

    within: timedelta = HOUR
    salts: int = 8

    has_large_state = True
    _SCHEMA = (
        "creation_id bigint, edit_id bigint, wiki string, title string, delay_ms bigint"
    )

    def writers(self) -> dict[str, DataStreamWriter]:
        events = self.timely_events("event_type", "title", "user").filter(
            is_non_empty("title") & is_non_empty("user")
        )
        period = period_index("event_ts", self.within)
        creations = (
            events.filter(payload_may_contain("new") & (col("event_type") == "new"))
            .withColumn("period", explode(array(period, period + 1)))
            .withColumn("salt", explode(sequence(lit(0), lit(self.salts - 1))))
            .alias("creation")
        )
        edits = (
            events.filter(col("event_type") == "edit")
            .withColumns(
                {"period": period, "salt": pmod(F.hash("message_id"), lit(self.salts))}
            )
            .alias("edit")
        )
        created_at = col("creation.event_ts")
        edited_at = col("edit.event_ts")
        join_conditions = [
            *(
                col(f"creation.{key}") == col(f"edit.{key}")
                for key in ("wiki", "title", "period", "salt")
            ),
            col("creation.user") != col("edit.user"),
            edited_at > created_at,
            edited_at <= created_at + self.within,
        ]
        pairs = creations.join(edits, join_conditions).select(
            col("creation.message_id").alias("creation_id"),
            col("edit.message_id").alias("edit_id"),
            "edit.wiki",
            "edit.title",
            millis_between(created_at, edited_at).alias("delay_ms"),
        )
        return {"followups": self.append_to_output(pairs)}

    def read(self) -> DataFrame:
        """Return the creation-edit pairs written so far."""
        return self.spark.read.schema(self._SCHEMA).parquet(self.output)
