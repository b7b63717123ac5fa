"""Run the ingest and counting streams per delivery, and reconcile line and message counts in a progress ledger."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from changefeed.functions.times import HOUR, period_start_from_index, period_index
from changefeed.model import ALL_SERIES, THROUGHPUT
from changefeed.plans.history.current import current_rows
from changefeed.plans.messages.validation import VALID, with_verdict
from changefeed.sources import storage
from changefeed.sources.batch_table import WRITE_TIME_COLUMN, BatchTable
from changefeed.sources.feed import FeedCapture
from changefeed.sources.lookup import publish_lookup
from changefeed.sources.message_log import FolderLog
from changefeed.sources.warehouse import Warehouse
from changefeed.streaming.counting import WarehouseCounts
from changefeed.streaming.ingest import FeedIngest
from changefeed.streaming.runner import BACKFILL, StreamSettings

_METRICS = (
    "lines_read",
    "published_messages",
    "published_total",
    "rejected_messages",
    "late_events",
    "counted_events",
    *(f"{series.name}_rows" for series in ALL_SERIES),
)
_SCHEMA = ", ".join(
    [
        "delivery_start timestamp",
        *(f"{name} bigint" for name in _METRICS),
        f"{WRITE_TIME_COLUMN} timestamp",
    ]
)


@dataclass
class ProgressLedger:
    """Runs a feed capture through both streams and records metrics per delivery (one ``period`` of ``received_at``).

    Metrics are computed from the streams' stored output rather than from in-memory state, so a run interrupted at any
    step records the same row after a restart. No other writer may append to the warehouse.
    """

    warehouse: Warehouse
    folder: str
    period: timedelta = 3 * HOUR
    settings: StreamSettings = BACKFILL

    def catch_up(self, lines: DataFrame, lookup: DataFrame) -> None:
        """Process each non-empty period after the last recorded one. ``lines`` must be complete for those periods."""
        spark = self.warehouse.create().spark
        max_delivery_expr = F.max(period_index("delivery_start", self.period))
        last_delivery, *sums = (
            self.read().agg(max_delivery_expr, *map(F.sum, _METRICS)).first()
        )
        totals = Counter({name: value or 0 for name, value in zip(_METRICS, sums)})
        pending = (
            lines
            if last_delivery is None
            else lines.filter(col("received_at") >= self._start(last_delivery + 1))
        )

        feed = FeedCapture(f"{self.folder}/feed")
        published = totals["published_messages"]
        lookup = publish_lookup(lookup, f"{self.folder}/lookup")
        jobs = (
            FeedIngest(
                spark,
                self._log,
                feed,
                f"{self.folder}/progress",
                published=published,
                settings=self.settings,
            ),
            WarehouseCounts(
                spark, self._log, self.warehouse, lookup, settings=self.settings
            ),
        )
        for delivery, line_count in sorted(
            pending.groupBy(period_index("received_at", self.period)).count().collect()
        ):
            if not storage.exists(spark, f"{feed.path}/{delivery}"):
                with storage.staged(spark, feed.path, str(delivery)) as staging:
                    self._within(lines, "received_at", delivery).write.mode(
                        "append"
                    ).parquet(staging.path)
            for job in jobs:
                job.run()
            metrics = {"lines_read": line_count, **self._measure(delivery, totals)}
            self._record(delivery, metrics)
            totals.update(metrics)

    def read(self) -> DataFrame:
        """Return the ledger, with one row per delivery."""
        return self._table.read().drop(WRITE_TIME_COLUMN)

    @property
    def _log(self) -> FolderLog:
        return FolderLog(f"{self.folder}/log")

    @property
    def _table(self) -> BatchTable:
        return BatchTable(self.warehouse.spark, f"{self.folder}/ledger", _SCHEMA)

    def _measure(self, delivery: int, prior_totals: Counter[str]) -> dict[str, int]:
        """Compute a delivery's metrics. Valid events missing from the stored counts are reported as late."""
        messages = with_verdict(
            self._within(self._log.read(self.warehouse.spark), "logged_at", delivery)
        )
        published_count, valid_count = messages.agg(
            count("*"), count_if(col("verdict") == VALID)
        ).first()
        tables = self.warehouse.tables()
        row_counts = {
            f"{series.name}_rows": sum(part.rows for part in table.parts())
            for series, table in tables.items()
        }
        event_count = (
            current_rows(tables[THROUGHPUT].read(), THROUGHPUT)
            .agg(F.sum("edit_count"))
            .first()[0]
            or 0
        )
        deltas = {
            name: total - prior_totals[name]
            for name, total in {"counted_events": event_count, **row_counts}.items()
        }
        return {
            "published_messages": published_count,
            "published_total": prior_totals["published_messages"] + published_count,
            "rejected_messages": published_count - valid_count,
            "late_events": valid_count - deltas["counted_events"],
            **deltas,
        }

    def _record(self, delivery: int, metrics: dict[str, int]) -> None:
        now = self.settings.clock()
        metric_columns = (
            lit(metrics[name]).cast("bigint").alias(name) for name in _METRICS
        )
        columns = [
            self._start(delivery).alias("delivery_start"),
            *metric_columns,
            lit(now).alias(WRITE_TIME_COLUMN),
        ]
        row = self.warehouse.spark.range(1, numPartitions=1).select(*columns)
        self._table.append(row, f"delivery-{delivery}", stamp=(now, 1))
        self.settings.report(
            f"Delivery {delivery}: "
            + ", ".join(f"{name} {metrics[name]}" for name in _METRICS)
        )

    def _start(self, delivery: int) -> Column:
        return period_start_from_index(lit(delivery), self.period)

    def _within(self, df: DataFrame, time_column: str, delivery: int) -> DataFrame:
        return df.filter(
            (col(time_column) >= self._start(delivery))
            & (col(time_column) < self._start(delivery + 1))
        )
