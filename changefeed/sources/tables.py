"""Readers for a data directory, which stores each table as ``NAME.parquet`` (a file or a directory of files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed import model
from changefeed.model import Histories

HISTORY_TABLES = {
    model.THROUGHPUT: "throughput_history",
    model.BY_WIKI: "wiki_history",
    model.BY_FAMILY: "family_history",
}

TABLE_SCHEMAS = {
    "feed_lines": model.FEED_SCHEMA,
    "message_log": model.LOG_SCHEMA,
    "wiki_lookup": model.LOOKUP_SCHEMA,
    **{name: series.schema for series, name in HISTORY_TABLES.items()},
    "snapshot_files": model.SNAPSHOT_FILE_SCHEMA,
    "fallback_files": model.FALLBACK_FILE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. Unlike one built from a list, it needs no Python workers on the executors."""
    return spark.read.schema(schema).parquet()


def read_histories(spark: SparkSession, data_dir: str) -> Histories:
    """Read the count history of every series."""
    return {
        series: read_table(spark, data_dir, name)
        for series, name in HISTORY_TABLES.items()
    }
