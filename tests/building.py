"""Builders for small test inputs. All wikis, pages, accounts and comments in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from changefeed.model import (
    ALL_SERIES,
    FEED_SCHEMA,
    LOG_SCHEMA,
    MESSAGE_FIELDS,
    Histories,
)
from changefeed.plans.messages.validation import valid_events
from changefeed.sources.message_log import FolderLog
from changefeed.sources.tables import TABLE_SCHEMAS, table_path

# Synthetic JSON objects that parse successfully, but that Spark fails to describe or copy.
HOSTILE_JSON = ('{"a":' * 990 + "1" + "}" * 990, r'{"\ud801":1,"\ud800":2}')

# JSON numbers that would be reformatted, be rounded or overflow to infinity if parsed as doubles.
SPELLED_NUMBERS = ("12345678.5", "3.14159265358979323846", "1e400", "1.00", "-0.0")

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "binary": pyarrow.binary(),
    "double": pyarrow.float64(),
    "int": pyarrow.int32(),
    "string": pyarrow.string(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
}


def at(time_of_day: str, day: int = 9) -> datetime:
    """Return a naive UTC datetime in March 2025. DST starts on the 9th in the test session's time zone."""
    return datetime.fromisoformat(f"2025-03-{day:02}T{time_of_day}")


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pyarrow.Table:
    """Build an Arrow table from rows and a flat DDL schema. Naive datetimes are treated as UTC."""
    columns = [column.replace("`", "").split() for column in schema.split(",")]
    arrow_schema = pyarrow.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    return pyarrow.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def with_task_failure(counts_df: DataFrame) -> DataFrame:
    """Replace ``edit_count`` with an expression that fails inside a Spark task."""
    return counts_df.repartition(1).withColumn(
        "edit_count", raise_error("failed on purpose").cast("bigint")
    )


def histories(
    spark: SparkSession,
    throughput: Sequence = (),
    by_wiki: Sequence = (),
    by_family: Sequence = (),
) -> Histories:
    tables = zip(ALL_SERIES, (throughput, by_wiki, by_family))
    return {series: make_df(spark, series.schema, rows) for series, rows in tables}


def read_folder_files(folder: Path) -> dict[str, bytes]:
    """Recursively read all files except checksum files, keyed by relative path."""
    files = (
        file for file in folder.rglob("*") if file.is_file() and file.suffix != ".crc"
    )
    return {str(file.relative_to(folder)): file.read_bytes() for file in files}


def write_data_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        pyarrow.parquet.write_table(
            arrow_table(TABLE_SCHEMAS[name], rows), table_path(str(folder), name)
        )
    return str(folder)


def message(
    time: str | datetime = "10:00", wiki: object = "a.example", **overrides: object
) -> bytes:
    """Build a message payload that is valid by default. ``overrides`` can make it invalid."""
    event_time = (at(time) if isinstance(time, str) else time).isoformat(
        timespec="milliseconds"
    ) + "Z"
    defaults = {
        "schema_version": "1.0",
        "title": "Page",
        "event_type": "edit",
        "user": "Ann",
        "bot": False,
    }
    return json.dumps(
        {"event_time": event_time, "wiki": wiki, **defaults, **overrides}
    ).encode()


def log_rows(
    payloads: Iterable[bytes | None],
    first_id: int = 1,
    logged_at: datetime = at("12:00"),
) -> list[tuple]:
    return [
        (offset, 0, offset, logged_at, None, payload)
        for offset, payload in enumerate(payloads, first_id)
    ]


def records(spark: SparkSession, payloads: Iterable[bytes | None]) -> DataFrame:
    return make_df(spark, LOG_SCHEMA, log_rows(payloads))


def events(spark: SparkSession, payloads: Iterable[bytes]) -> DataFrame:
    return valid_events(records(spark, payloads), *MESSAGE_FIELDS)


def data_line(event: object) -> bytes:
    return b"data: " + json.dumps(event).encode()


def feed_rows(lines: Iterable[bytes], first_id: int = 1) -> list[tuple]:
    return [
        (line_id, 1, at("12:00:00.123999"), line)
        for line_id, line in enumerate(lines, first_id)
    ]


def feed_lines(spark: SparkSession, lines: Iterable[bytes]) -> DataFrame:
    return make_df(spark, FEED_SCHEMA, feed_rows(lines))


class AppendableLog:
    """A ``FolderLog`` wrapper that lets a test append one file at a time."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir()
        self.log = FolderLog(str(folder))
        self._next_id = 1

    def add(self, *payloads: bytes | None) -> None:
        table = arrow_table(LOG_SCHEMA, log_rows(payloads, self._next_id))
        pyarrow.parquet.write_table(table, f"{self.log.path}/{self._next_id}.parquet")
        # Skip IDs to simulate offset gaps in the log.
        self._next_id += len(payloads) + 3
