"""Ingest captured feed text into the message log in a single stateless stage with no shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from changefeed.operators.spans import get_time_range
from changefeed.plans.feed.lines import extract_feed_events
from changefeed.plans.feed.normalize import COMMENT_LIMIT, SOURCE_TAG, to_messages
from changefeed.plans.messages.codec import encode
from changefeed.sources.feed import FeedCapture
from changefeed.streaming.runner import StreamJob

# Log the published message count each time it reaches another multiple of this value.
REPORT_INTERVAL_MESSAGES = 500

# Initial time span scanned by a bounded ingest, and the factor it grows by when too few events are found.
_INITIAL_SCAN_SPAN = timedelta(minutes=1)
_SCAN_GROWTH_FACTOR = 16


@dataclass
class FeedIngest(StreamJob):
    """Publishes one keyed message to ``log`` per event in ``feed``, from the beginning of the capture.

    ``published`` is the running message count, starting from the given value.
    """

    feed: FeedCapture
    progress_folder: str
    source: str = SOURCE_TAG
    comment_limit: int = COMMENT_LIMIT
    published: int = 0

    @property
    def progress(self) -> str:
        return self.progress_folder

    def has_output(self) -> bool:
        return self.log.holds_batches(self.spark)

    def writers(self) -> dict[str, DataStreamWriter]:
        messages = self._messages(self.feed.stream(self.spark))
        return {
            "ingest": self.log.stream_writer(
                messages.observe("published", count("*").alias("messages"))
            )
        }

    def report_batch(self, batch_progress: StreamingQueryProgress) -> None:
        previous_total = self.published
        self.published += sum(
            metrics.messages for metrics in batch_progress.observedMetrics.values()
        )
        if (
            self.published // REPORT_INTERVAL_MESSAGES
            > previous_total // REPORT_INTERVAL_MESSAGES
        ):
            self.settings.report(f"Published {self.published} messages to {self.log}")

    def publish_first(self, limit: int) -> None:
        """Publish only the first ``limit`` events in arrival order, as a smoke test. No checkpoint is written."""
        lines, event_count = take_first_event_lines(self.feed.read(self.spark), limit)
        self.log.append(self._messages(lines))
        self.settings.report(f"Published {event_count} messages to {self.log}")

    def _messages(self, lines: DataFrame) -> DataFrame:
        return encode(
            to_messages(extract_feed_events(lines), self.source, self.comment_limit)
        )


def take_first_event_lines(lines: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Return the lines up to and including the ``limit``-th event, and the number of events they contain.

    The filter on ``received_at`` is pushed down to the scan, so only the beginning of the capture is parsed. The time
    range is widened until it contains enough events or covers the whole capture.
    """
    start, end = get_time_range(lines, "received_at")
    sort_key = struct(unix_micros("received_at").alias("micros"), "line_id")
    scan_span = _INITIAL_SCAN_SPAN
    while True:
        scanned_lines = lines.filter(
            col("received_at") <= lit(start + min(scan_span, end - start))
        )
        event_keys = (
            extract_feed_events(scanned_lines)
            .select(sort_key.alias("place"))
            .orderBy("place")
            .limit(limit)
        )
        event_count, last_key = event_keys.agg(count("*"), F.max("place")).first()
        if event_count == limit or scan_span >= end - start:
            break
        scan_span *= _SCAN_GROWTH_FACTOR
    if not event_count:
        return lines.limit(0), 0
    return (
        scanned_lines.filter(
            sort_key <= struct(*(lit(value).cast("bigint") for value in last_key))
        ),
        event_count,
    )
