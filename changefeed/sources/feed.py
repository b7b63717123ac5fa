"""Batch and streaming readers for captures of the server-sent event feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, shiftrightunsigned, split, xxhash64

from changefeed.functions.text import decode_utf8
from changefeed.model import FEED_SCHEMA
from changefeed.sources.file_streams import read_file_stream

# Spark source format and read schema for each capture format.
_READERS = {
    "parquet": ("parquet", FEED_SCHEMA),
    "text": (
        "binaryFile",
        "path string, modificationTime timestamp, length bigint, content binary",
    ),
}
CAPTURE_FORMATS = tuple(_READERS)


@dataclass(frozen=True)
class FeedCapture:
    """Raw feed lines, as received by the feed client.

    A ``parquet`` capture has one row per line. A ``text`` capture is the raw feed text, split into small files at line
    boundaries. Each text file is treated as one connection, with its modification time as ``received_at``.
    """

    path: str
    file_format: str = "parquet"
    max_batch_bytes: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the lines captured so far as a batch DataFrame."""
        return self._lines(
            spark.read.load(
                self.path, *_READERS[self.file_format], recursiveFileLookup=True
            )
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the lines from the beginning of the capture."""
        return self._lines(
            read_file_stream(
                spark, self.path, *_READERS[self.file_format], self.max_batch_bytes
            )
        )

    def _lines(self, raw_df: DataFrame) -> DataFrame:
        if self.file_format == "parquet":
            return raw_df
        connection_id = shiftrightunsigned(xxhash64("path"), 2)
        lines = posexplode(split(decode_utf8(col("content")), "\n"))
        return raw_df.select("*", lines.alias("index", "line")).select(
            (connection_id + col("index")).alias("line_id"),
            connection_id.alias("connection_id"),
            col("modificationTime").alias("received_at"),
            col("line").cast("binary").alias("raw_line"),
        )
