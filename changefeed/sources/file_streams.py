"""Structured Streaming file source reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.sources import storage


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a single file, or all files under a directory recursively.

    Without ``max_batch_bytes``, each micro-batch processes all available files.
    """
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    if storage.is_file(spark, path):
        # The file source only accepts directories and globs, so convert a single file path to a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.load(path)
