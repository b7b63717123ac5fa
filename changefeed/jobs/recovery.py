"""Replay dead letters after additional message schema versions are accepted."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from changefeed.functions.aggregates import sum_columns
from changefeed.functions.times import WINDOW
from changefeed.jobs.maintenance import next_write_time
from changefeed.model import LOG_SCHEMA, Histories, Series
from changefeed.plans.activity.counts import count_by_window
from changefeed.plans.history.current import current_rows
from changefeed.plans.messages.enrichment import enrich
from changefeed.plans.messages.validation import VALID, with_verdict
from changefeed.session import run_concurrently
from changefeed.sources import storage
from changefeed.sources.batch_table import BatchTable
from changefeed.sources.scratch import materialize
from changefeed.sources.tables import no_rows
from changefeed.sources.versions import VersionedFolder


class DeadLetterReplay:
    """Adds events recovered from dead letters to the histories exactly once.

    A replay first publishes its output as the next version of ``folder``: the recovered message IDs, the remaining
    dead letters and the updated counts. Only then does it append those counts. The next replay completes the append
    if it was interrupted, and skips all records that an earlier version lists as recovered.

    As with a backfill, a stream that is still running supersedes the updated counts of its open windows.
    """

    def __init__(
        self, spark: SparkSession, tables: Mapping[Series, BatchTable], folder: str
    ) -> None:
        self._spark = spark
        self._tables = tables
        self._outcomes = VersionedFolder(spark, folder)

    def run(
        self,
        dead_letters: DataFrame,
        lookup: DataFrame,
        versions: Collection[str],
        window: timedelta = WINDOW,
    ) -> Histories:
        """Revalidate against the accepted ``versions``, and return the appended rows with ``recovered_events``."""
        prior_paths = [
            self._outcomes.path(number + 1)
            for number in range(self._outcomes.newest_number())
        ]
        if prior_paths:
            self._append_published()
        recovered_ids = self._spark.read.schema("message_id bigint").parquet(
            *(f"{path}/recovered" for path in prior_paths)
        )
        log_columns = no_rows(self._spark, LOG_SCHEMA).columns
        pending = dead_letters.select(*log_columns).join(
            recovered_ids, "message_id", "left_anti"
        )
        validated = materialize(with_verdict(pending, "bot", versions=versions))
        is_valid = col("verdict") == VALID
        name_columns = [name for series in self._tables for name in series.name_columns]
        granular_counts = materialize(
            count_by_window(
                enrich(validated.filter(is_valid), lookup), name_columns, window
            )
        )
        outputs = {
            "recovered": validated.filter(is_valid).select("message_id"),
            "dead_letters": validated.filter(~is_valid).select(*log_columns, "verdict"),
            **{
                series.name: _add_recovered_counts(
                    table.read(), granular_counts, series
                )
                for series, table in self._tables.items()
            },
        }
        with self._outcomes.publish() as version:
            run_concurrently(
                self._spark,
                lambda name: outputs[name].write.parquet(f"{version.path}/{name}"),
                outputs,
            )
            storage.write_json_file(
                self._spark, f"{version.path}/batch.json", f"replay-{uuid.uuid4().hex}"
            )
        return self._append_published()

    def remaining(self) -> DataFrame:
        """Return the records still invalid after the last replay, with their original bytes and new ``verdict``."""
        return self._spark.read.parquet(f"{self._outcomes.current()}/dead_letters")

    def _append_published(self) -> Histories:
        version_path = self._outcomes.current()
        batch_id = storage.read_json_file(self._spark, f"{version_path}/batch.json")

        def append_series(series: Series) -> DataFrame:
            reader = self._spark.read.schema(
                f"{series.schema}, recovered_events bigint"
            )
            updated_counts = reader.parquet(f"{version_path}/{series.name}")
            self._tables[series].append(
                updated_counts.select(*series.columns), batch_id
            )
            return updated_counts

        return dict(
            zip(
                self._tables, run_concurrently(self._spark, append_series, self._tables)
            )
        )


def _add_recovered_counts(
    history: DataFrame, granular_counts: DataFrame, series: Series
) -> DataFrame:
    """Return a new history row for each key with recovered events, summing its current and recovered counts."""
    recovered = granular_counts.groupBy(*series.key, "window_end").agg(
        *sum_columns(*series.count_columns)
    )
    stored = current_rows(history, series).select(
        *series.key, struct(*series.count_columns).alias("stored")
    )
    updated_counts = {
        name: col(name) + coalesce(col("stored")[name], lit(0))
        for name in series.count_columns
    }
    return (
        recovered.join(stored, list(series.key), "left")
        .withColumns(
            {
                "recovered_events": col("edit_count"),
                "batch_written_at": next_write_time(history),
                **updated_counts,
            }
        )
        .select(*series.columns, "recovered_events")
    )
