"""Export directories: one CSV snapshot per series in ``FOLDER/EXPORT_ID/``, plus fallback sample files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part

from changefeed.functions.text import decode_utf8
from changefeed.model import Series
from changefeed.sources import storage
from changefeed.sources.csv_files import write_csv

# File names consist of the series name and one of these suffixes.
SNAPSHOT_SUFFIX = "_latest.csv"
FALLBACK_SUFFIX = "_sample.csv"


def write_snapshot(df: DataFrame, series: Series, output_dir: str) -> None:
    """Write a top-N query result as a single snapshot file for the series, preserving row order."""
    spark = df.sparkSession
    staging_dir = storage.ManagedFolder(spark, output_dir, "_parts")
    try:
        write_csv(df, staging_dir.path, rows_per_file=0)
        (part_file,) = (
            name
            for name in storage.list_names(spark, staging_dir.path)
            if name.startswith("part-")
        )
        storage.move(
            spark,
            f"{staging_dir.path}/{part_file}",
            f"{output_dir}/{series.name}{SNAPSHOT_SUFFIX}",
        )
    finally:
        staging_dir.remove()


def read_export_files(
    spark: SparkSession, export_dir: str, export_id: int | None = None
) -> DataFrame:
    """Read all exports in ``export_dir``, or only ``export_id``, as one row per file with the snapshot file columns."""
    files = _read_files(
        spark,
        export_dir if export_id is None else f"{export_dir}/{export_id}",
        recursive=True,
    )
    # Derive the ID from file metadata so that filters on it can prune other exports' files without reading them.
    export_id_col = _path_part("_metadata.file_path", -2).try_cast("bigint")
    return files.withColumn("export_id", export_id_col).filter(
        col("export_id").isNotNull()
    )


def read_fallback_files(spark: SparkSession, fallback_dir: str | None) -> DataFrame:
    """Return one row per sample file, or an empty DataFrame if ``fallback_dir`` is unset or missing."""
    return _read_files(spark, fallback_dir, recursive=False)


def _read_files(
    spark: SparkSession, directory: str | None, *, recursive: bool
) -> DataFrame:
    paths = [directory] if directory and storage.exists(spark, directory) else []
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .load(paths)
    )
    return files.select(
        col("path").alias("file_path"),
        col("modificationTime").alias("modified_at"),
        decode_utf8(col("content")).alias("file_text"),
    ).withColumn("file_name", _path_part("file_path", -1))


def _path_part(path_col: str, index: int) -> Column:
    return split_part(col(path_col), lit("/"), lit(index))
