"""Shared CLI option groups and the functions that convert their parsed values to library objects."""

from __future__ import annotations

import dataclasses
import logging
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from changefeed.model import ALL_SERIES, LOOKUP_COLUMNS, Histories, Series
from changefeed.plans.dashboard.lists import RECENT_ROWS
from changefeed.sources.feed import CAPTURE_FORMATS, FeedCapture
from changefeed.sources.lookup import read_lookup
from changefeed.sources.message_log import (
    START_POSITIONS,
    FolderLog,
    KafkaLog,
    MessageLog,
)
from changefeed.sources.tables import read_histories
from changefeed.sources.warehouse import Warehouse
from changefeed.streaming.runner import BACKFILL, LIVE, StreamSettings

AddOptions = Callable[[ArgumentParser], object]

# Jobs launched from the CLI report progress through the logging module.
LOGGED_BACKLOG = dataclasses.replace(
    BACKFILL, report=logging.getLogger("changefeed").info
)

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def option(*names: str, **kwargs: Any) -> AddOptions:
    """Return a function that adds one option to a parser. Arguments are forwarded to ``add_argument``."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def path(name: str, help_text: str) -> AddOptions:
    """Return a function that adds a required path option to a parser."""
    return option(name, required=True, metavar="PATH", help=help_text)


def duration(text: str) -> timedelta:
    """Parse a duration like ``30s``, ``5m``, ``2h`` or ``1d``."""
    match = re.fullmatch(r"([0-9]+)([smhd])", text)
    if not match:
        raise ArgumentTypeError(
            f"expected a duration like 30s, 5m, 2h or 1d, not {text!r}"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def add_feed(parser: ArgumentParser) -> None:
    """Add options for the captured feed's path and format."""
    parser.add_argument(
        "--feed", required=True, metavar="PATH", help="the captured feed"
    )
    parser.add_argument(
        "--feed-format",
        choices=CAPTURE_FORMATS,
        default="parquet",
        help="how the capture is stored",
    )


def feed(options: Namespace) -> FeedCapture:
    """Build the feed source from the :func:`add_feed` options."""
    return FeedCapture(options.feed, options.feed_format)


def add_log(parser: ArgumentParser) -> None:
    """Add options for the message log's location, batch size limit and read parallelism."""
    parser.add_argument(
        "--log",
        required=True,
        help="the message log: a folder, or kafka://BROKERS/TOPIC",
    )
    max_batch_help = "a batch's limit, for jobs that drop nothing as late: a folder's bytes or a topic's records"
    parser.add_argument("--max-batch", type=int, help=max_batch_help)
    parser.add_argument(
        "--read-tasks",
        type=int,
        help="the least number of tasks that share a topic's partitions",
    )


def log(options: Namespace) -> MessageLog:
    """Build a Kafka or file-based message log from the :func:`add_log` options."""
    kafka_match = re.fullmatch(r"kafka://([^/]+)/(.+)", options.log)
    if kafka_match:
        return KafkaLog(
            *kafka_match.groups(),
            max_batch_records=options.max_batch,
            min_read_tasks=options.read_tasks,
        )
    return FolderLog(options.log, max_batch_bytes=options.max_batch)


def add_pace(parser: ArgumentParser) -> None:
    """Add the streaming trigger options."""
    parser.add_argument(
        "--trigger",
        type=duration,
        default=LIVE.trigger,
        help="the time between batches",
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what is waiting, then stop"
    )


def pace(options: Namespace) -> StreamSettings:
    """Build stream settings from the :func:`add_pace` trigger options."""
    return dataclasses.replace(
        LOGGED_BACKLOG, trigger=None if options.once else options.trigger
    )


def add_stream(parser: ArgumentParser) -> None:
    """Add options for a stream's source, trigger, starting offset, window, watermark and state partitions."""
    add_log(parser)
    add_pace(parser)
    parser.add_argument(
        "--start",
        choices=START_POSITIONS,
        default=LIVE.start,
        help="where a first start begins",
    )
    parser.add_argument(
        "--window",
        type=duration,
        default=LIVE.window,
        help="the width of the counting windows",
    )
    parser.add_argument(
        "--lateness",
        type=duration,
        default=LIVE.lateness,
        help="how long to wait for late events",
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="the number of state partitions, fixed at the first start",
    )


def stream(options: Namespace) -> StreamSettings:
    """Build stream settings from the :func:`add_stream` options."""
    return dataclasses.replace(
        pace(options),
        window=options.window,
        lateness=options.lateness,
        start=options.start,
        state_partitions=options.state_partitions,
    )


def add_database(parser: ArgumentParser) -> None:
    """Add the option for the warehouse's database name in the catalog."""
    parser.add_argument(
        "--database",
        default="changefeed",
        help="the catalog name of the summary database",
    )


def add_warehouse(parser: ArgumentParser) -> None:
    """Add options for the warehouse's database name, location and per-table location overrides."""
    add_database(parser)
    parser.add_argument(
        "--location", required=True, metavar="PATH", help="the folder of the warehouse"
    )
    for spec in ALL_SERIES:
        parser.add_argument(
            _format_flag(spec, "location"),
            metavar="PATH",
            help="a folder of its own for this table",
        )


def warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    """Build a ``Warehouse`` from the :func:`add_warehouse` or :func:`add_histories` options."""
    table_paths = {
        spec: folder
        for spec in ALL_SERIES
        if (folder := getattr(options, f"{spec.name}_location", None))
    }
    return Warehouse(spark, options.database, options.location, table_paths)


def add_histories(parser: ArgumentParser) -> None:
    """Add options for the source of the three history tables: a warehouse or a data directory."""
    add_database(parser)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--location", metavar="PATH", help="the folder of the warehouse"
    )
    source_group.add_argument(
        "--data-dir",
        metavar="PATH",
        help="a data folder with the histories as Parquet tables",
    )


def histories(
    spark: SparkSession, options: Namespace, since: date | None = None
) -> Histories:
    """Read the tables selected by :func:`add_histories`. ``since`` is an inclusive start date, for warehouses only."""
    if options.data_dir:
        return read_histories(spark, options.data_dir)
    return (
        warehouse(spark, options).histories(since)
        if since
        else warehouse(spark, options).open().histories()
    )


def newest_parts(
    spark: SparkSession, options: Namespace, limits: Mapping[Series, int]
) -> Histories:
    """Read enough of the :func:`histories` to cover each table's most recently written rows, up to ``limits``."""
    return (
        histories(spark, options)
        if options.data_dir
        else warehouse(spark, options).newest_parts(limits)
    )


def add_series(parser: ArgumentParser) -> None:
    """Add the option that selects a series."""
    parser.add_argument(
        "--series",
        choices=[spec.name for spec in ALL_SERIES],
        default="by_wiki",
        help="the series",
    )


def series(options: Namespace) -> Series:
    """Return the series selected by the :func:`add_series` option."""
    return next(spec for spec in ALL_SERIES if spec.name == options.series)


def add_limits(parser: ArgumentParser) -> None:
    """Add a row limit option for each snapshot."""
    for spec, limit in RECENT_ROWS.items():
        parser.add_argument(
            _format_flag(spec, "rows"), type=int, default=limit, help="rows to export"
        )


def get_limits(options: Namespace) -> dict[Series, int]:
    """Return the row limit for each series from the :func:`add_limits` options."""
    return {spec: getattr(options, f"{spec.name}_rows") for spec in ALL_SERIES}


def add_lookup(parser: ArgumentParser) -> None:
    """Add the option for the lookup table's path."""
    parser.add_argument(
        "--lookup",
        required=True,
        metavar="PATH",
        help="the lookup: a CSV file, a published folder or NAME.parquet",
    )


def lookup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read the lookup table specified by the :func:`add_lookup` option."""
    if options.lookup.endswith(".parquet"):
        return spark.read.parquet(options.lookup).select(*LOOKUP_COLUMNS)
    return read_lookup(spark, options.lookup)


def _format_flag(spec: Series, suffix: str) -> str:
    return f"--{spec.name.replace('_', '-')}-{suffix}"
