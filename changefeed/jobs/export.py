"""CSV exports of the history tables: small snapshots for the dashboard and full dumps for external tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from changefeed.functions.times import iso_text
from changefeed.model import HISTORY_TIME_COLUMNS, Histories, Series
from changefeed.plans.dashboard.lists import RECENT_ROWS, latest_write_order
from changefeed.session import run_concurrently
from changefeed.sources.csv_files import read_csv, write_csv
from changefeed.sources.snapshots import write_snapshot
from changefeed.sources.versions import VersionedFolder


def export_snapshots(
    spark: SparkSession,
    histories: Histories,
    exports_dir: str,
    limits: Mapping[Series, int] = RECENT_ROWS,
) -> int:
    """Publish each history table's most recently written rows as a new export in ``exports_dir`` and return its ID.

    The export is atomic: if any write fails, the previous export remains the latest and no partial output is left.
    For a warehouse, pass its ``newest_parts`` so that the cost doesn't grow with the size of the history tables.
    """
    exports = VersionedFolder(spark, exports_dir)
    with exports.publish() as export:

        def export_series(series: Series) -> None:
            recent_df = (
                histories[series]
                .orderBy(*latest_write_order(series))
                .limit(limits[series])
            )
            write_snapshot(_format_time_columns(recent_df, series), series, export.path)

        run_concurrently(spark, export_series, histories)
    return exports.newest_number()


def dump_history(history_df: DataFrame, series: Series, dump_dir: str) -> None:
    """Publish a full history table as CSV files, replacing the previous dump. Requires no shuffle."""
    with VersionedFolder(history_df.sparkSession, dump_dir).publish() as dump:
        write_csv(_format_time_columns(history_df, series), dump.path)


def read_dump(spark: SparkSession, series: Series, dump_dir: str) -> DataFrame:
    """Read the published dump by header name, casting counts to bigint and leaving timestamps as strings."""
    df = read_csv(spark, VersionedFolder(spark, dump_dir).current(), series.columns)
    count_exprs = {name: col(name).cast("bigint") for name in series.count_columns}
    # Name columns are never null, so an empty CSV field represents an empty string.
    name_exprs = {name: coalesce(name, lit("")) for name in series.name_columns}
    return df.withColumns(count_exprs | name_exprs)


def _format_time_columns(history_df: DataFrame, series: Series) -> DataFrame:
    return history_df.select(*series.columns).withColumns(
        {name: iso_text(name) for name in HISTORY_TIME_COLUMNS}
    )
