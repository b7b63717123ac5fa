"""Audits of the history tables and the job that writes them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    greatest,
    inline,
    input_file_name,
    lit,
    max_by,
    rank,
    row_number,
    struct,
    when,
)

from changefeed.functions.times import (
    MINUTE,
    WINDOW,
    millis_between,
    shift_time,
    utc_day,
)
from changefeed.model import BY_FAMILY, BY_WIKI, THROUGHPUT, Histories, Series
from changefeed.operators.sequences import with_lags, with_running_aggregates
from changefeed.operators.skew import find_hot_keys
from changefeed.operators.stacking import union_by_name
from changefeed.plans.history.current import all_current_rows
from changefeed.plans.series import union_series
from changefeed.sources.scratch import materialize

_KEY_COLUMNS = ("series", "window_start", "name")
_RECONCILED_COLUMNS = {
    THROUGHPUT: "throughput_count",
    BY_WIKI: "wiki_total",
    BY_FAMILY: "family_total",
}


def compute_table_stats(histories: Histories) -> DataFrame:
    """Return the row, key and batch counts and the latest write time for each table, including empty tables."""

    def compute_stats(series: Series, history: DataFrame) -> DataFrame:
        return history.agg(
            lit(series.name).alias("series"),
            F.count("*").alias("row_count"),
            count_distinct(*series.key).alias("key_count"),
            count_distinct("batch_written_at").alias("batch_count"),
            F.max("batch_written_at").alias("newest_written_at"),
        )

    return union_by_name(
        compute_stats(series, history) for series, history in histories.items()
    )


def summarize_write_days(histories: Histories) -> DataFrame:
    """Summarize each table's files by UTC write date. A day is ``finished`` once the table has a later write date."""
    write_ts = col("batch_written_at")
    file_stats = union_by_name(
        history.select(
            utc_day(write_ts).alias("write_day"),
            write_ts,
            "edit_count",
            input_file_name().alias("file"),
        )
        .groupBy(lit(series.name).alias("series"), "write_day", write_ts, "file")
        .agg(F.count("*").alias("rows"), F.sum("edit_count").alias("edits"))
        for series, history in histories.items()
    )
    daily_stats = file_stats.groupBy("series", "write_day").agg(
        F.sum("rows").alias("row_count"),
        count_distinct(write_ts).alias("batch_count"),
        F.sum("edits").alias("edit_count_sum"),
        F.min(write_ts).alias("first_written_at"),
        F.max(write_ts).alias("last_written_at"),
        count_distinct("file").alias("file_count"),
    )
    is_finished = col("write_day") < F.max("write_day").over(
        Window.partitionBy("series")
    )
    return daily_stats.select(
        "series", "write_day", is_finished.alias("finished"), *daily_stats.columns[2:]
    )


def profile_columns(histories: Histories) -> DataFrame:
    """Return the ordinal position, data type, row count and null count for each column of each table."""

    def profile_table(series: Series, history: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(position).alias("position"),
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                count_if(col(name).isNull()).alias("null_count"),
            )
            for position, (name, data_type) in enumerate(history.dtypes, 1)
        ]
        aggregated = history.agg(array(*column_stats).alias("columns"))
        return aggregated.select(lit(series.name).alias("series"), inline("columns"))

    return union_by_name(
        profile_table(series, history) for series, history in histories.items()
    )


def reconcile_counts(histories: Histories) -> DataFrame:
    """Compare each window's overall count with the sums of its current wiki and family counts.

    The tables are written independently, so they are matched by window and never by write time.
    """
    totals = [
        F.sum(when(col("series") == series.name, col("edit_count"))).alias(name)
        for series, name in _RECONCILED_COLUMNS.items()
    ]
    overall_total, wiki_total, family_total = map(col, _RECONCILED_COLUMNS.values())
    status = (
        when(
            overall_total.isNull() | wiki_total.isNull() | family_total.isNull(),
            "missing",
        )
        .when((overall_total == wiki_total) & (overall_total == family_total), "ok")
        .otherwise("differs")
    )
    return (
        union_series(all_current_rows(histories))
        .groupBy("window_start")
        .agg(*totals)
        .withColumn("status", status)
    )


def find_version_anomalies(histories: Histories) -> DataFrame:
    """Find keys with duplicate rows, or whose count was unchanged (replay) or decreased (state loss) between writes.

    Rows for non-skewed keys are shuffled once. Rows for hot keys are distributed across tasks by write time.
    """
    history_rows = union_series(histories)
    hot_keys = find_hot_keys(history_rows, _KEY_COLUMNS)
    if hot_keys is None:
        return _summarize_anomalous_keys(_partition_versions_by_key(history_rows), None)
    join_condition = [
        history_rows[name].eqNullSafe(hot_keys[name]) for name in _KEY_COLUMNS
    ]
    non_skewed = _partition_versions_by_key(
        history_rows.join(hot_keys, join_condition, "left_anti")
    )
    skewed = materialize(
        _aggregate_versions(history_rows.join(hot_keys, join_condition, "left_semi"))
    )
    return union_by_name(
        [
            _summarize_anomalous_keys(non_skewed, None),
            _summarize_anomalous_keys(skewed, hot_keys),
        ]
    )


def find_write_stalls(
    histories: Histories, threshold: timedelta = 2 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``threshold`` between a table's consecutive writes, with the next write's row count."""
    writes = (
        union_series(histories)
        .groupBy("series", col("batch_written_at").alias("resumed_at"))
        .agg(F.count("*").alias("catch_up_rows"))
    )
    gap_ms = millis_between("stalled_from", "resumed_at").alias("gap_ms")
    return (
        with_running_aggregates(writes, ["series"], ["resumed_at"], F.max, "resumed_at")
        .withColumnRenamed("resumed_at_before", "stalled_from")
        .filter(col("resumed_at") > shift_time("stalled_from", threshold))
        .select("series", "stalled_from", "resumed_at", gap_ms, "catch_up_rows")
    )


def compute_settling_times(
    wiki_history: DataFrame, window_duration: timedelta = WINDOW
) -> DataFrame:
    """Summarize each wiki's delay from window end to the first write of the current count, ignoring replays."""
    counts = wiki_history.groupBy(*BY_WIKI.key, "edit_count").agg(
        F.min("batch_written_at").alias("first_written_at"),
        F.max("batch_written_at").alias("last_written_at"),
    )
    settled_at = F.max(struct("last_written_at", "edit_count", "first_written_at"))[
        "first_written_at"
    ]
    delay_ms = greatest(
        millis_between(shift_time("window_start", window_duration), "settled_at"),
        lit(0),
    )
    return (
        counts.groupBy(*BY_WIKI.key)
        .agg(settled_at.alias("settled_at"))
        .groupBy("wiki")
        .agg(
            F.count("*").alias("window_count"),
            count_if(delay_ms > 0).alias("revised_windows"),
            avg(delay_ms).alias("mean_delay_ms"),
            F.max(delay_ms).alias("max_delay_ms"),
        )
    )


def _aggregate_versions(history_rows: DataFrame) -> DataFrame:
    """Return the maximum ``edit_count`` and the row count (``stored_rows``) per key and write time."""
    return history_rows.groupBy(*_KEY_COLUMNS, "batch_written_at").agg(
        F.max("edit_count").alias("edit_count"), F.count("*").alias("stored_rows")
    )


def _partition_versions_by_key(history_rows: DataFrame) -> DataFrame:
    """Return the same rows as :func:`_aggregate_versions`, partitioned by key and sorted by write time.

    A ``groupBy`` would need an extra shuffle or, after a shuffle by key, hash tables of every version in the partition.
    """
    key_window = Window.partitionBy(*_KEY_COLUMNS).orderBy("batch_written_at")
    batch_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    version_columns = {
        "edit_count": F.max("edit_count").over(batch_window),
        "stored_rows": F.count("*").over(batch_window),
        "opens_write": row_number().over(key_window) == rank().over(key_window),
    }
    versions = history_rows.withColumns(version_columns).filter("opens_write")
    return versions.select(
        *_KEY_COLUMNS, "batch_written_at", "edit_count", "stored_rows"
    )


def _summarize_anomalous_keys(
    versions: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Compare each version with the previous one and summarize the keys that have anomalies."""
    count = col("edit_count")
    prev_count = col("previous_count")
    lagged = with_lags(
        versions,
        _KEY_COLUMNS,
        ["batch_written_at"],
        "edit_count",
        ["previous_count"],
        hot_keys,
    )
    if hot_keys is None:
        # Rows are already partitioned by key, so drop keys without anomalies early to keep the hash tables small.
        has_anomaly = bool_or((col("stored_rows") > 1) | (count <= prev_count)).over(
            Window.partitionBy(*_KEY_COLUMNS)
        )
        lagged = lagged.withColumn("amiss", has_anomaly).filter("amiss")
    return (
        lagged.groupBy(*_KEY_COLUMNS)
        .agg(
            F.count("*").alias("versions"),
            F.sum(col("stored_rows") - 1).alias("extra_rows"),
            count_if(count == prev_count).alias("unchanged_steps"),
            count_if(count < prev_count).alias("falling_steps"),
            F.max(count).alias("peak_count"),
            max_by(count, "batch_written_at").alias("current_count"),
        )
        .filter(greatest("extra_rows", "unchanged_steps", "falling_steps") > 0)
    )
