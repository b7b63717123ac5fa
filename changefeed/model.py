"""Data model and schemas for feed lines, messages, count histories and snapshots."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Set on every message at ingestion. The counting jobs accept only this version.
SCHEMA_VERSION = "1.0"

# Message fields and their types, in serialization order.
MESSAGE_FIELDS = {
    "event_time": "string",
    "ingest_time": "string",
    "source": "string",
    "schema_version": "string",
    "wiki": "string",
    "title": "string",
    "namespace_id": "int",
    "event_type": "string",
    "user": "string",
    "bot": "boolean",
    "minor": "boolean",
    "comment": "string",
    "meta_uri": "string",
}

# Wiki dimension attributes and the defaults used when the lookup table has no value.
DIMENSION_DEFAULTS = {
    "project_family": "Other",
    "language": "unknown",
    "region": "unknown",
}
LOOKUP_COLUMNS = ("wiki", *DIMENSION_DEFAULTS)

HISTORY_TIME_COLUMNS = ("window_start", "window_end", "batch_written_at")

FEED_SCHEMA = (
    "line_id bigint, connection_id bigint, received_at timestamp, raw_line binary"
)
LOG_SCHEMA = "message_id bigint, log_partition int, log_offset bigint, logged_at timestamp, message_key string, payload binary"
LOOKUP_SCHEMA = "wiki string, project_family string, language string, region string"
SNAPSHOT_FILE_SCHEMA = "file_path string, export_id bigint, file_name string, modified_at timestamp, file_text string"
FALLBACK_FILE_SCHEMA = (
    "file_name string, file_path string, modified_at timestamp, file_text string"
)

_HISTORY_TYPES = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "wiki": "string",
    "project_family": "string",
    "edit_count": "bigint",
    "bot_edit_count": "bigint",
    "batch_written_at": "timestamp",
}


def build_schema_ddl(column_types: Mapping[str, str], columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given columns."""
    return ", ".join(f"`{name}` {column_types[name]}" for name in columns)


@dataclass(frozen=True)
class Series:
    """A windowed event count, either overall or grouped by ``name_column``.

    A series is stored as an append-only *history* table. Each batch appends the cumulative counts of the keys that
    changed, so the latest row per key holds its current value and summing a history overcounts.
    """

    name: str
    name_column: str | None = None
    counts_bots: bool = False

    @property
    def name_columns(self) -> tuple[str, ...]:
        """``name_column`` as a tuple for unpacking into a column list; empty if unset."""
        return (self.name_column,) if self.name_column else ()

    @property
    def key(self) -> tuple[str, ...]:
        """The key columns that identify a count across its versions."""
        return ("window_start", *self.name_columns)

    @property
    def count_columns(self) -> tuple[str, ...]:
        """The count columns stored for each key."""
        return ("edit_count", "bot_edit_count") if self.counts_bots else ("edit_count",)

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns of the history table, in storage order."""
        return (
            "window_start",
            "window_end",
            *self.name_columns,
            *self.count_columns,
            "batch_written_at",
        )

    @property
    def schema(self) -> str:
        """The DDL schema of the history table."""
        return build_schema_ddl(_HISTORY_TYPES, self.columns)


THROUGHPUT = Series("throughput", counts_bots=True)
BY_WIKI = Series("by_wiki", "wiki")
BY_FAMILY = Series("project_family", "project_family")
ALL_SERIES = (THROUGHPUT, BY_WIKI, BY_FAMILY)

Histories = Mapping[Series, DataFrame]
