"""Pack documents into training sequences using best-fit decreasing on a length histogram.

Pieces of equal length are interchangeable, so planning needs only the count of each length, regardless of corpus size
(Krell et al., "Efficient sequence packing without cross-contamination", 2021). The plan reserves runs of slots for each
length, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from changefeed.llm.expressions import sanitize_text
from changefeed.llm.tokens import Encoder, checksums
from changefeed.llm.workers import (
    lengths_to_offsets,
    positions_in_runs,
    prepare_workers,
)
from changefeed.operators.skew import join_groups
from changefeed.sources.scratch import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids array<int>"

_RANKED_GROUPS_PER_TASK = 16


class SlotRun(NamedTuple):
    """Slots for pieces of one length, with ranks from ``first_rank`` (inclusive) to ``end_rank`` (exclusive).

    The slots span consecutive sequences, ``per_sequence`` in each, starting at the same offset in every sequence.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_into_pieces(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize documents, splitting those longer than ``capacity`` into full-length pieces and a remainder.

    A null or empty text yields only the end token. Each row is a separate document, even if its id is null or
    duplicated. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    prepare_workers(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids in encoder.encode(batches):
            token_counts = np.diff(token_ids.offsets.to_numpy())
            doc_indices, piece_indices = positions_in_runs(-(-token_counts // capacity))
            starts = piece_indices * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            pieces = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths).astype(np.int32), token_ids.values
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids_crc32": checksums(pieces),
                    "token_ids": pieces,
                }
            )

    return docs.select(col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        tokenize_and_split, PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece from :func:`tokenize_into_pieces` a ``sequence_id`` and ``offset``, both contiguous from 0.

    The pieces are materialized once and shuffled once; drop ``token_ids`` first if only the assignments are needed.
    Pieces of equal length are ordered by a hash and then by their ids, so the result is deterministic. Duplicate pieces
    get separate slots.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop("sequence_id", "offset")).select(
        "length", struct("*").alias("piece")
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )

    slot_runs = _create_broadcast_table(
        spark, plan_slots(histogram, capacity), SlotRun._fields
    )
    slot_index = col("rank") - col("first_rank")
    return (
        _with_rank(materialized, histogram)
        .join(slot_runs, "length")
        .filter((slot_index >= 0) & (col("rank") < col("end_rank")))
        .select(
            "piece.*",
            (
                col("first_sequence")
                + call_function("div", slot_index, col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset") + slot_index % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Group :func:`pack_pieces` output by sequence into ``token_ids`` and the pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "pieces"
    )
    columns = [
        flatten("pieces.token_ids").alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    ]
    return (
        packed_pieces.groupBy("sequence_id").agg(pieces).select("sequence_id", *columns)
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing on the histogram. The result is the same as packing the pieces individually.

    Sequences with the same layout form a block. Each length adds at most two blocks, and filling a block at least
    halves its free space, so the plan has at most on the order of ``capacity * log2(capacity)`` runs.
    """
    runs: list[SlotRun] = []
    # Sorted (free space, first sequence, sequence count) tuples. Start with enough empty sequences for the worst case.
    blocks = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            free_space, first_sequence, num_available = blocks.pop(
                bisect_left(blocks, (length,))
            )
            per_sequence = min(free_space // length, count - num_placed)
            num_used = min(num_available, (count - num_placed) // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    num_placed,
                    num_placed + num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            num_placed += num_used * per_sequence
            insort(
                blocks, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_available:
                insort(
                    blocks,
                    (free_space, first_sequence + num_used, num_available - num_used),
                )
    return runs


def _with_rank(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting each length by its share of the pieces or tokens."""
    spark = pieces.sparkSession
    num_groups = _RANKED_GROUPS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_pieces = sum(histogram.values())
    num_tokens = sum(length * count for length, count in histogram.items())
    shares = {
        length: max(count / num_pieces, length * count / num_tokens)
        for length, count in histogram.items()
    }
    salt_counts = [
        (length, 1 + int(share * num_groups)) for length, share in shares.items()
    ]
    key_columns = ["piece.doc_id", "piece.piece", "piece.ids_crc32"]
    salted = pieces.join(
        _create_broadcast_table(spark, salt_counts, ("length", "salts")), "length"
    ).withColumn("salt", pmod(xxhash64(*key_columns), col("salts")))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    rank_offsets = materialize(
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("before"))
    )
    numbered = salted.withColumn(
        "number",
        row_number().over(Window.partitionBy("length", "salt").orderBy(*key_columns)),
    )
    return join_groups(numbered, rank_offsets, ["length", "salt"]).withColumn(
        "rank", col("before") + col("number") - 1
    )


def _create_broadcast_table(
    spark: SparkSession, rows: list[tuple[int, ...]], column_names: tuple[str, ...]
) -> DataFrame:
    """Create an integer DataFrame with a broadcast hint. Its size is bounded by the capacity, not the corpus size."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast(spark.createDataFrame(pa.table(dict(zip(column_names, columns)))))
