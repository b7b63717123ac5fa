"""Build the dashboard JSON document: headline metrics, three series lists and source file metadata."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bitwise_not,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)

from changefeed.functions.evaluation import let, once
from changefeed.functions.numbers import human_count
from changefeed.functions.times import iso_millis_text, iso_text, utc_now
from changefeed.model import (
    ALL_SERIES,
    BY_FAMILY,
    BY_WIKI,
    HISTORY_TIME_COLUMNS,
    THROUGHPUT,
    Series,
)
from changefeed.plans.dashboard import snapshots
from changefeed.plans.dashboard.headlines import headline_columns
from changefeed.plans.series import OVERALL_NAME
from changefeed.session import get_default_partition_count
from changefeed.sources.snapshots import FALLBACK_SUFFIX, SNAPSHOT_SUFFIX

WHOLE_VIEW = "dashboard"
FRESHNESS_VIEW = "freshness"

_COUNTS = ("edit_count", "bot_edit_count", "human_edit_count")


def documents(
    snapshot_files: DataFrame,
    fallback_files: DataFrame,
    *,
    exports_folder: str = snapshots.EXPORTS_FOLDER,
    quoted: bool = False,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Build one document per export, using a series' fallback file only when its snapshot is missing.

    The throughput list contains all rows, oldest window first. The other two contain the rows of their file's latest
    batch, sorted by edit count descending. Timestamps are compared as strings, and ties preserve file order.

    A single shuffle partitions the raw files by export. Each list is then parsed, filtered and sorted as an array in
    its file's row. The fallback files are parsed once into a single row, which is no larger than a document.
    """
    by_export = snapshot_files.repartition(
        get_default_partition_count(snapshot_files.sparkSession), "export_id"
    )
    fallbacks = (
        _build_series_lists(fallback_files, [], FALLBACK_SUFFIX, quoted)
        .select(struct("*"))
        .scalar()
    )
    assembled = (
        _build_series_lists(by_export, ["export_id"], SNAPSHOT_SUFFIX, quoted)
        .withColumn("samples", once(fallbacks))
        .withColumn(
            "sources",
            struct(
                *(
                    _build_source_metadata(series, exports_folder)
                    for series in ALL_SERIES
                )
            ),
        )
        .withColumns({series.name: _build_entries(series) for series in ALL_SERIES})
        .withColumn("latest", get(_filter_latest_write(col(THROUGHPUT.name)), 0))
    )
    headlines = headline_columns(
        col("latest"), get(BY_WIKI.name, 0), get(BY_FAMILY.name, 0)
    )
    return assembled.select(
        "export_id",
        iso_millis_text(lit(generated_at or utc_now())).alias("generated_at"),
        snapshots.export_folder(exports_folder).alias("data_dir"),
        "sources",
        struct(*headlines).alias("summary"),
        *(series.name for series in ALL_SERIES),
    )


def build_json_views(reports: DataFrame) -> DataFrame:
    """Serialize each document to five (``view``, ``json``) rows: the full document, its sources, and each list."""
    view_structs = {
        WHOLE_VIEW: struct(*reports.columns),
        FRESHNESS_VIEW: struct(
            lit(True).alias("ok"), "generated_at", "data_dir", "sources"
        ),
    } | {
        name: struct(
            "export_id", col(name).alias("rows"), col("sources")[name].alias("source")
        )
        for name in (series.name for series in ALL_SERIES)
    }
    payloads = array(
        *(
            to_json(view, {"ignoreNullFields": "false"})
            for view in view_structs.values()
        )
    )
    return reports.select(
        explode(map_from_arrays(lit(list(view_structs)), payloads)).alias(
            "view", "json"
        )
    )


def summarize_lists(reports: DataFrame) -> DataFrame:
    """Return the source metadata, list length and headline count for each document and ``series``."""

    def build_summary(series: Series) -> Column:
        source = col("sources")[series.name]
        headline_field = (
            f"top_{series.name_column}_edit_count"
            if series.name_column
            else "latest_edit_count"
        )
        return struct(
            lit(series.name).alias("series"),
            "export_id",
            source["path"].alias("file_path"),
            source["updated_at"].cast("timestamp").alias("updated_at"),
            source["using_fallback"].alias("using_fallback"),
            size(series.name).cast("bigint").alias("list_rows"),
            col("summary")[headline_field].alias("headline_count"),
        )

    return reports.select(inline(array(*map(build_summary, ALL_SERIES))))


def explode_list_entries(reports: DataFrame) -> DataFrame:
    """Explode each document's three lists into one row per entry, with its ``series`` and 1-based ``position``."""

    def normalize_entries(series: Series) -> Column:
        def to_common_schema(entry: Column, index: Column) -> Column:
            counts = _COUNTS if series.counts_bots else series.count_columns
            return struct(
                lit(series.name).alias("series"),
                (index + 1).alias("position"),
                (
                    entry[series.name_column]
                    if series.name_column
                    else lit(OVERALL_NAME)
                ).alias("name"),
                *(entry[name].alias(name) for name in HISTORY_TIME_COLUMNS),
                *(
                    (entry[name] if name in counts else lit(None).cast("bigint")).alias(
                        name
                    )
                    for name in _COUNTS
                ),
            )

        return transform(series.name, to_common_schema)

    return reports.select(
        "export_id", inline(concat(*map(normalize_entries, ALL_SERIES)))
    )


def _build_series_lists(
    files: DataFrame, folder_keys: list[str], suffix: str, quoted: bool
) -> DataFrame:
    """Return one row per folder, with each series' file metadata and its sorted display rows in ``shown``."""
    rows = col("rows")
    is_throughput = col("series") == THROUGHPUT.name

    def add_sort_keys(row: Column, index: Column) -> Column:
        by_window = when(is_throughput, coalesce(row["window_start"], lit(""))).alias(
            "by_window"
        )
        by_count = when(~is_throughput, bitwise_not(row["edit_count"])).alias(
            "by_count"
        )
        return struct(by_window, by_count, index.alias("index"), row.alias("row"))

    shown = sort_array(
        transform(
            when(is_throughput, rows).otherwise(_filter_latest_write(rows)),
            add_sort_keys,
        )
    )["row"]
    parsed = snapshots.with_parsed_rows(files, suffix, quoted).withColumn(
        "shown", shown
    )
    return snapshots.pivot_files_by_series(parsed, folder_keys, suffix, "shown")


def _filter_latest_write(rows: Column) -> Column:
    """Filter to the latest batch. If the file has no write time column, the all-null values count as one batch."""
    max_written_at = array_max(rows["batch_written_at"])
    return let(
        max_written_at,
        lambda ts: F.filter(rows, lambda row: row["batch_written_at"].eqNullSafe(ts)),
    )


def _build_source_metadata(series: Series, exports_folder: str) -> Column:
    primary = col(series.name)
    fallback = col("samples")[series.name]
    path, updated_at, using_fallback = snapshots.build_source_columns(
        primary, fallback, lit(series.name), exports_folder
    )
    full_precision = concat(iso_text(updated_at), lit("Z"))
    timestamp = when(
        unix_micros(updated_at) % 1000 == 0, iso_millis_text(updated_at)
    ).otherwise(full_precision)
    return struct(
        path.alias("path"), timestamp.alias("updated_at"), using_fallback
    ).alias(series.name)


def _build_entries(series: Series) -> Column:
    def build_entry(row: Column) -> Column:
        values = {
            name: row["name" if name == series.name_column else name]
            for name in series.columns[:-1]
        }
        if series.counts_bots:
            values["human_edit_count"] = human_count(
                row["edit_count"], row["bot_edit_count"]
            )
        values["batch_written_at"] = row["batch_written_at"]
        return struct(*(value.alias(name) for name, value in values.items()))

    shown = coalesce(series.name, col("samples")[series.name])["shown"]
    return coalesce(transform(shown, build_entry), array())
