"""Parse CSV snapshots from many exports at once.

Each file has its own header, and historical files have ragged rows. Spark's CSV reader assumes one header for all
files, so each file is loaded as a single text row and split into lines and fields with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from changefeed.functions import labels
from changefeed.functions.evaluation import once
from changefeed.functions.numbers import bot_percentage, human_count
from changefeed.functions.text import parse_integer, strip
from changefeed.model import ALL_SERIES, HISTORY_TIME_COLUMNS, THROUGHPUT
from changefeed.operators.skew import join_lookup
from changefeed.operators.stacking import union_by_name
from changefeed.plans.series import OVERALL_NAME
from changefeed.sources.snapshots import FALLBACK_SUFFIX, SNAPSHOT_SUFFIX

# Root folder of the paths stored in a snapshot files table.
EXPORTS_FOLDER = "exports"

# Match a CSV record, which may contain quoted newlines, and a single field with its leading comma.
_CSV_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?)++'
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'

_SERIES_NAMES = [series.name for series in ALL_SERIES]


def resolve_sources(
    snapshot_files: DataFrame,
    fallback_files: DataFrame,
    exports_folder: str = EXPORTS_FOLDER,
) -> DataFrame:
    """Resolve the source file for each export and series.

    The export's snapshot takes precedence, even if empty. The series' fallback file is used only when the snapshot is
    missing. If neither exists, the path is the expected snapshot location and ``updated_at`` is null.
    """
    exports = _get_file_per_series(
        snapshot_files, ["export_id"], SNAPSHOT_SUFFIX
    ).withColumnRenamed("file", "own")
    fallbacks = _get_file_per_series(
        fallback_files, [], FALLBACK_SUFFIX
    ).withColumnRenamed("file", "sample")
    source_columns = build_source_columns(
        col("own"), col("sample"), col("series"), exports_folder
    )
    # Safe to broadcast: the fallbacks have exactly one row per series and no file contents.
    return exports.join(broadcast(fallbacks), "series").select(
        "export_id", "series", *source_columns
    )


def build_source_columns(
    primary: Column, fallback: Column, series: Column, exports_folder: str
) -> list[Column]:
    """Derive ``file_path``, ``updated_at`` and ``using_fallback`` from a series' primary and fallback files."""
    expected_path = concat(
        export_folder(exports_folder), lit("/"), series, lit(SNAPSHOT_SUFFIX)
    )
    return [
        coalesce(primary["file_path"], fallback["file_path"], expected_path).alias(
            "file_path"
        ),
        coalesce(primary["modified_at"], fallback["modified_at"]).alias("updated_at"),
        (primary.isNull() & fallback.isNotNull()).alias("using_fallback"),
    ]


def pivot_files_by_series(
    files: DataFrame, folder_keys: list[str], suffix: str, *extra_columns: str
) -> DataFrame:
    """Pivot to one row per folder, with a struct of modification time, path and ``extra_columns`` per series."""
    file_info = struct("modified_at", "file_path", *extra_columns)
    aggs = [
        F.max(when(col("file_name") == name + suffix, file_info)).alias(name)
        for name in _SERIES_NAMES
    ]
    return files.groupBy(*folder_keys).agg(*aggs)


def get_export_times(snapshot_files: DataFrame) -> DataFrame:
    """Return the latest snapshot modification time, as ``exported_at``, for each export that has a snapshot."""
    snapshots = _filter_series_files(snapshot_files, SNAPSHOT_SUFFIX)
    return snapshots.groupBy("export_id").agg(F.max("modified_at").alias("exported_at"))


def get_latest_export_files(snapshot_files: DataFrame) -> DataFrame:
    """Return the latest export's files, breaking ties by highest ID. The lookup doesn't read file contents."""
    latest_id = (
        get_export_times(snapshot_files)
        .agg(F.max(struct("exported_at", "export_id"))["export_id"])
        .first()[0]
    )
    return snapshot_files.filter(col("export_id") == lit(latest_id))


def export_folder(exports_folder: str) -> Column:
    """Build the folder path for a row's export."""
    return concat(lit(f"{exports_folder}/"), col("export_id").cast("string"))


def snapshot_rows(
    sources: DataFrame,
    snapshot_files: DataFrame,
    fallback_files: DataFrame,
    *,
    quoted: bool = False,
) -> DataFrame:
    """Parse the files selected by :func:`resolve_sources` into rows, numbered from 1 within each file.

    Fields are mapped by header name. Timestamps remain strings and are null if missing from the header; a count that
    isn't a plain integer defaults to 0. Unless ``quoted``, every comma is a delimiter and quotes are literal.
    """
    primary = _filter_series_files(snapshot_files, SNAPSHOT_SUFFIX)
    fallbacks = _filter_series_files(fallback_files, FALLBACK_SUFFIX)
    used_fallbacks = join_lookup(
        sources.filter("using_fallback"), fallbacks, ["series"]
    )
    files = union_by_name(
        df.select("export_id", "series", "file_text")
        for df in (primary, used_fallbacks)
    )
    rows = (
        _with_lines(files, quoted)
        .select(
            "export_id", "series", "places", posexplode("lines").alias("row_no", "line")
        )
        .filter(col("row_no") > 0)
        .withColumn("cells", _split_csv_fields(col("line"), quoted))
        .select("export_id", "series", "row_no", *_build_row_columns(col("cells")))
    )
    human_edits = human_count(col("edit_count"), col("bot_edit_count")).alias(
        "human_edit_count"
    )
    return rows.select(*rows.columns[:-1], human_edits, "batch_written_at")


def with_parsed_rows(files: DataFrame, suffix: str, quoted: bool) -> DataFrame:
    """Add each file's ``series`` and a ``rows`` array, parsed as in :func:`snapshot_rows`.

    Both are null if the file name doesn't match a series.
    """
    tagged = _with_series(files, suffix).withColumn(
        "file_text", when(col("series").isNotNull(), col("file_text"))
    )
    records = transform(
        F.slice("lines", 2, array_size("lines")),
        lambda line: _split_csv_fields(line, quoted),
    )
    rows = transform(records, lambda fields: struct(*_build_row_columns(fields)))
    return _with_lines(tagged, quoted).withColumn("rows", once(rows))


def split_csv_records(file_text: Column) -> Column:
    """Split quoted CSV text into records, skipping empty lines."""
    return regexp_extract_all(file_text, lit(_CSV_RECORD_PATTERN), 0)


def with_display_labels(rows: DataFrame) -> DataFrame:
    """Add display labels for the window, write time, count and bot percentage of snapshot rows."""
    percentage = bot_percentage(col("edit_count"), col("bot_edit_count"))
    return rows.withColumns(
        {
            "window_label": labels.clock_label(col("window_start")),
            "written_label": labels.clock_label(col("batch_written_at"), seconds=True),
            "count_label": labels.count_label(col("edit_count")),
            "percent_label": when(
                col("series") == THROUGHPUT.name, labels.percent_label(percentage)
            ),
        }
    )


def _get_file_per_series(
    files: DataFrame, folder_keys: list[str], suffix: str
) -> DataFrame:
    """Return the ``file`` metadata (modification time and path) per folder and ``series``, or null if missing."""
    return pivot_files_by_series(files, folder_keys, suffix).unpivot(
        folder_keys, _SERIES_NAMES, "series", "file"
    )


def _with_series(files: DataFrame, suffix: str) -> DataFrame:
    """Add a ``series`` column derived from the file name, or null if no series matches."""
    is_series_file = col("file_name").isin([name + suffix for name in _SERIES_NAMES])
    return files.withColumn(
        "series", when(is_series_file, replace("file_name", lit(suffix)))
    )


def _filter_series_files(files: DataFrame, suffix: str) -> DataFrame:
    return _with_series(files, suffix).filter(col("series").isNotNull())


def _with_lines(files: DataFrame, quoted: bool) -> DataFrame:
    """Add each file's ``lines`` and a ``places`` struct with the header index of each known column."""
    name_header = coalesce(
        *(when(col("series") == s.name, lit(s.name_column)) for s in ALL_SERIES)
    )
    headers = {"name": name_header} | {
        name: lit(name) for name in (*HISTORY_TIME_COLUMNS, *THROUGHPUT.count_columns)
    }
    indices = struct(
        *(
            _last_index(col("header"), header).alias(name)
            for name, header in headers.items()
        )
    )
    return (
        files.withColumn("lines", _lines(col("file_text"), quoted))
        .withColumn(
            "header", transform(_split_csv_fields(get("lines", 0), quoted), strip)
        )
        .withColumn("places", once(indices))
    )


def _build_row_columns(fields: Column) -> list[Column]:
    def get_field(name: str) -> Column:
        index = col("places")[name]
        return when(index.isNotNull(), coalesce(get(fields, index), lit("")))

    def parse_count(name: str) -> Column:
        return coalesce(parse_integer(get_field(name), "bigint"), lit(0))

    is_throughput = col("series") == THROUGHPUT.name
    return [
        get_field("window_start").alias("window_start"),
        get_field("window_end").alias("window_end"),
        when(is_throughput, OVERALL_NAME).otherwise(get_field("name")).alias("name"),
        parse_count("edit_count").alias("edit_count"),
        when(is_throughput, parse_count("bot_edit_count")).alias("bot_edit_count"),
        get_field("batch_written_at").alias("batch_written_at"),
    ]


def _lines(file_text: Column, quoted: bool) -> Column:
    """Split file contents into stripped, non-blank lines."""
    raw_lines = split_csv_records(file_text) if quoted else split(file_text, "\n")
    return array_remove(transform(raw_lines, strip), "")


def _split_csv_fields(line: Column, quoted: bool) -> Column:
    if not quoted:
        return split(line, ",")
    return transform(
        regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1), _unquote
    )


def _unquote(cell: Column) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(cell)


def _last_index(names: Column, name: Column) -> Column:
    """Return the 0-based index of the last occurrence of ``name``, or null if not found."""
    return (size(names) - nullif(array_position(reverse(names), name), lit(0))).cast(
        "int"
    )
