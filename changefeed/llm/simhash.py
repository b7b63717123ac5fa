"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r if and only if some *variant* lies within r/2 bits of both. Each distinct
fingerprint therefore emits all its variants (2,081 for r = 4). A shuffle co-locates equal variants, and the resulting
candidate pairs are deduplicated, verified and emitted as edges.

Variants are partitioned by their *fold*, the XOR of their bit groups. A fingerprint's variants have few distinct folds
(79 at a width of 12 bits), so those with the same fold are shuffled as one row and expanded by the receiving task. The
fold width grows with the corpus to bound the number of variants per fold.

Fingerprints are deduplicated before the search, and a collision yields at most one edge per member, never all pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    struct,
)

from changefeed.llm.expressions import encode_utf8
from changefeed.llm.rows import fetch_rows, row_key
from changefeed.llm.workers import prepare_workers
from changefeed.operators.contraction import connected_components
from changefeed.operators.skew import join_shuffled
from changefeed.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_MIN_FOLD_BITS = 12
_VARIANTS_PER_FOLD = 2**19


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Matches are transitive. Null or blank text has fingerprint zero and is matched like any other. Rows with null or
    duplicate ids each produce an output row; ``component_id`` is null only if every id in the group is null.
    """
    members, representatives = _group_documents(docs, shingle_words, max_distance)
    return join_shuffled(members, representatives, ["group"]).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), _BITS // 4, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the minimum id is kept. Null ids sort last, and ties are broken by row hash.
    """
    _, representatives = _group_documents(docs, shingle_words, max_distance)
    return fetch_rows(docs, representatives.select(col("leader").alias("key"))).select(
        "row.*"
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed integer: the bits set in over half of its XXH64 word shingle hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. Text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_votes = np.zeros(_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``one``, ``other``) between ``fingerprint`` values within ``max_distance`` of each other.

    Not every such pair is returned, but the connected components are the same as for the full set of pairs.
    """
    prepare_workers(fingerprints.sparkSession)
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    radius = (max_distance + 1) // 2
    num_variants = distinct_fingerprints.count() * sum(
        comb(_BITS, num_flips) for num_flips in range(radius + 1)
    )
    fold_bits = max(_MIN_FOLD_BITS, (num_variants // _VARIANTS_PER_FOLD).bit_length())
    masks = _masks_by_fold(radius, fold_bits)

    def generate_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_fold(batches):
            sources, variants = _expand_variants(
                rows["fingerprint"].to_numpy(), rows["change"].to_numpy(), masks
            )
            yield pa.record_batch(
                list(_link_collisions(sources, variants, max_distance)),
                names=["one", "other"],
            )

    # Set the partition count explicitly: the input is small before the explode, so its size must not limit parallelism.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        distinct_fingerprints.repartition(num_partitions, "fingerprint")
        .withColumn("change", explode(lit(list(masks))))
        .withColumn(
            "fold", _xor_fold(col("fingerprint"), fold_bits).bitwiseXOR(col("change"))
        )
        .repartition("fold")
        .sortWithinPartitions("fold")
        .mapInArrow(generate_edges, "one long, other long")
    )


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``key``, ``fingerprint`` and ``group``, and each group's representative (``leader``)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and the distance can't be negative")
    prepare_workers(docs.sparkSession)

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    fingerprints = materialize(
        docs.select(row_key(), simhash(encode_utf8(col("text"))).alias("fingerprint"))
    )
    components = connected_components(find_hamming_edges(fingerprints, max_distance))
    joined = join_shuffled(
        fingerprints, components.toDF("fingerprint", "group"), ["fingerprint"], "left"
    )
    members = materialize(joined.withColumn("group", coalesce("group", "fingerprint")))
    representative_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    # Spark can split a skewed join partition only if neither side is aggregated in the same stage.
    return members, materialize(
        members.groupBy("group").agg(representative_key.alias("leader"))
    )


def _xor_fold(value: Column, fold_bits: int) -> Column:
    folded = value
    for shift in range(fold_bits, _BITS, fold_bits):
        folded = folded.bitwiseXOR(shiftrightunsigned(value, shift))
    return folded.bitwiseAND(2**fold_bits - 1)


def _masks_by_fold(radius: int, fold_bits: int) -> dict[int, np.ndarray]:
    """Return all bitmasks with at most ``radius`` bits set, grouped by the XOR delta they apply to the fold."""
    masks = defaultdict(list)
    for num_flips in range(radius + 1):
        for positions in combinations(range(_BITS), num_flips):
            delta = 0
            for position in positions:
                delta ^= 1 << position % fold_bits
            masks[delta].append(sum(1 << position for position in positions))
    return {
        delta: np.array(group, np.uint64).view(np.int64)
        for delta, group in masks.items()
    }


def _rebatch_by_fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by fold so that no fold is split across output tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        folds = batch["fold"].to_numpy()
        last_fold_start = int(np.searchsorted(folds, folds[-1]))
        if last_fold_start:
            yield pa.Table.from_batches([*buffered, batch[:last_fold_start]])
            buffered = []
        buffered.append(batch[last_fold_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _expand_variants(
    fingerprints: np.ndarray, fold_deltas: np.ndarray, masks: dict[int, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (fingerprint, fold delta) rows into parallel arrays of source fingerprints and their variants."""
    groups = [
        (fingerprints[fold_deltas == delta], group_masks)
        for delta, group_masks in masks.items()
    ]
    sources = np.concatenate(
        [np.repeat(members, len(group_masks)) for members, group_masks in groups]
    )
    return sources, np.concatenate(
        [(members[:, None] ^ group_masks).ravel() for members, group_masks in groups]
    )


def _link_collisions(
    sources: np.ndarray, variants: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each variant's source fingerprints to its *hub*, the smallest source within ``max_distance // 2`` bits.

    Two fingerprints share many variants, so a pair is emitted only at its midpoint. If the midpoint of a < b has a hub
    other than a, that hub is smaller and close to both, and by induction connected to both. Connectivity is preserved.
    """
    order = np.argsort(variants)
    is_duplicate = np.diff(variants[order]) == 0
    collision_indices = order[
        np.append(is_duplicate, False) | np.insert(is_duplicate, 0, False)
    ]
    sources = sources[collision_indices]
    variants = variants[collision_indices]

    distinct_variants, bucket_ids = np.unique(variants, return_inverse=True)
    is_hub_candidate = _hamming_distance(sources, variants) <= max_distance // 2
    bucket_hubs = np.full(len(distinct_variants), np.iinfo(np.int64).max)
    np.minimum.at(bucket_hubs, bucket_ids[is_hub_candidate], sources[is_hub_candidate])
    hubs = bucket_hubs[bucket_ids]

    is_candidate_edge = (hubs < sources) & (
        _midpoint(hubs, sources, max_distance // 2) == variants
    )
    is_verified = is_candidate_edge & (_hamming_distance(hubs, sources) <= max_distance)
    return hubs[is_verified], sources[is_verified]


def _midpoint(start: np.ndarray, target: np.ndarray, steps: int) -> np.ndarray:
    """Return ``start`` with the lowest ``steps`` bits that differ from ``target`` flipped."""
    diff_bits = start ^ target
    for _ in range(steps):
        diff_bits &= diff_bits - 1
    return target ^ diff_bits


def _hamming_distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64))
