"""Token ids stored as Parquet list columns, laid out for selective reads.

A store is a directory with two tables. ``tokens`` has one row per document, sorted by id within and across files.
``manifest`` has one row per file and is written last, so a store without it is incomplete. Row groups and pages are
small, and Parquet page indexes enable page skipping for filters on id or position. Queries that don't select
``token_ids`` never read that column.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    substring,
)
from pyspark.sql.types import StructType

from changefeed.llm.expressions import sanitize_text
from changefeed.llm.tokens import Encoder
from changefeed.llm.workers import prepare_workers
from changefeed.operators.sequences import with_running_aggregates
from changefeed.operators.skew import join_lookup

ENCODINGS = ("dictionary", "delta")

_ENCODED_COLUMNS = "start_in_part long, end_in_part long, token_ids array<int>"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings for the token files.

    Attributes:
        encoding: encoding of the token ids. Document ids and positions are sorted, so they are always delta-encoded.
        row_group_bytes: target size of a row group, the unit of read parallelism.
        page_bytes, page_rows: limits for a page, the unit of data skipping. A page ends when either is reached.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ENCODINGS:
            raise ValueError(f"the encoding must be one of {ENCODINGS}")

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so check the page size frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """A token store backed by a directory on any file system accessible to Spark."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        meta_cols: Sequence[str] = (),
        layout: StorageLayout = StorageLayout(),
    ) -> TokenStore:
        """Tokenize and write all documents. The store must not already exist.

        Null or empty text is encoded as just the end id. Null ids sort first, and rows with duplicate ids are all
        stored, ordered by text. ``meta_cols`` are nested in the ``meta`` struct to avoid name collisions; other columns
        are ignored. Empty input produces an empty store.
        """
        prepare_workers(self.spark)
        meta = [struct(*meta_cols).alias("meta")] if meta_cols else []
        sorted_docs = (
            docs.select("doc_id", sanitize_text(), *meta)
            .repartitionByRange("doc_id", substring("text", 1, 32))
            .sortWithinPartitions("doc_id", "text")
            .withColumn("part", spark_partition_id())
        )
        schema = StructType(
            [*sorted_docs.drop("text").schema, *StructType.fromDDL(_ENCODED_COLUMNS)]
        )

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            token_offset = 0
            for rows, ids in encoder.encode(batches):
                positions = token_offset + ids.offsets.to_numpy().astype(np.int64)
                token_offset = positions[-1]
                columns = [
                    *rows.drop_columns("text").columns,
                    positions[:-1],
                    positions[1:],
                    ids,
                ]
                yield pa.record_batch(columns, names=schema.names)

        sorted_docs.mapInArrow(encode, schema).write.options(
            **layout.writer_options()
        ).parquet(f"{self.path}/tokens")
        self._write_manifest()
        return self

    def manifest(self) -> DataFrame:
        """Return one row per file: ``part`` number, id range, document and token counts, and global token offset."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return one row per document: ``doc_id``, global ``start``, ``n_tokens``, ``token_ids`` and any ``meta``."""
        return self._positioned(self._tokens())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at positions ``[start, stop)``, one row per document: ``doc_id, start, token_ids``."""
        offset = col("part_start")
        matching_parts = self.manifest().filter(
            (offset < stop) & (offset + col("n_tokens") > start)
        )
        first, last = matching_parts.agg(
            *(agg_fn(struct("part", "part_start")) for agg_fn in (F.min, F.max))
        ).first()
        predicate = lit(False)
        if first is not None and start < stop:
            part = col("part")
            predicate = (
                part.between(first.part, last.part)
                & (
                    (part > first.part)
                    | (col("end_in_part") > start - first.part_start)
                )
                & ((part < last.part) | (col("start_in_part") < stop - last.part_start))
            )
        slice_start = greatest("start", lit(start))
        end = least(col("start") + col("n_tokens"), lit(stop))
        ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            (end - slice_start).cast("int"),
        )
        overlapping_docs = self._positioned(self._tokens().filter(predicate))
        return overlapping_docs.select(
            "doc_id", slice_start.alias("start"), ids.alias("token_ids")
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/tokens")

    def _positioned(self, tokens: DataFrame) -> DataFrame:
        return join_lookup(
            tokens, self.manifest().select("part", "part_start"), ["part"]
        ).select(
            "doc_id",
            (col("part_start") + col("start_in_part")).alias("start"),
            (col("end_in_part") - col("start_in_part")).alias("n_tokens"),
            "token_ids",
            *({"meta"} & set(tokens.columns)),
        )

    def _write_manifest(self) -> None:
        aggregates = [
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_documents"),
            F.max("end_in_part").alias("n_tokens"),
        ]
        parts = self._tokens().groupBy("part").agg(*aggregates)
        part_start = coalesce("n_tokens_before", lit(0)).alias("part_start")
        manifest = with_running_aggregates(
            parts, [], ["part"], F.sum, "n_tokens"
        ).select(*parts.columns, part_start)
        manifest.hint("rebalance").write.parquet(f"{self.path}/manifest")
