"""Tests for best-fit packing against a sequential reference implementation."""

from __future__ import annotations

import struct
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changefeed.llm import packing
from changefeed.llm.queries import load_word_encoder
from changefeed.sources.scratch import materialize
from tests.building import make_df
from tests.llm.corpora import edge_case_documents

PIECES_SCHEMA = "doc_id bigint, piece int, ids_crc32 bigint, length bigint, offset string, rank string"


def reference_best_fit(lengths, capacity):
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_sequence_lengths(slots):
    """Return the sorted sequence lengths, asserting that sequence IDs and offsets are contiguous."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(slots):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_sequential_best_fit(histogram):
    slots = []
    for run in packing.plan_slots(histogram, 30):
        for i in range(run.end_rank - run.first_rank):
            sequence_index, slot_index = divmod(i, run.per_sequence)
            slots.append(
                (
                    run.first_sequence + sequence_index,
                    run.first_offset + slot_index * run.length,
                    run.length,
                )
            )
    assert Counter(length for _, _, length in slots) == histogram
    assert get_sequence_lengths(slots) == reference_best_fit(
        Counter(histogram).elements(), 30
    )


def test_plan_size_is_bounded_regardless_of_piece_count():
    assert (
        len(
            packing.plan_slots(
                {length: 10**12 // length for length in range(1, 4097)}, 4096
            )
        )
        < 5 * 4096
    )


def test_edge_case_documents_round_trip_through_packing(odd_docs, plain_ids):
    capacity, expected = 256, Counter()
    for doc_id, text, *_ in edge_case_documents():
        token_ids = plain_ids(text, 1)
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = tuple(token_ids[start : start + capacity])
            expected[
                doc_id,
                piece,
                start,
                len(chunk),
                zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                chunk,
            ] += 1

    packed_df = materialize(
        packing.pack_pieces(
            packing.tokenize_into_pieces(odd_docs, load_word_encoder(1), capacity),
            capacity,
        )
    )
    actual = packed_df.collect()
    sequences = {
        row.sequence_id: row.token_ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    unpacked = (
        (*row[:5], tuple(sequences[row.sequence_id][row.offset :][: row.length]))
        for row in actual
    )
    assert Counter(unpacked) == expected
    slots = [(row.sequence_id, row.offset, row.length) for row in actual]
    assert get_sequence_lengths(slots) == reference_best_fit(
        (row.length for row in actual), capacity
    )


def test_skewed_lengths_are_ranked_contiguously_and_deterministically(
    spark, as_if_large
):
    lengths = [3] * 300 + list(range(1, 11)) * 5
    rows = [
        (i % 200, 0, 0, length, "extra", "extra") for i, length in enumerate(lengths)
    ]
    actual, rerun = (
        packing.pack_pieces(make_df(spark, PIECES_SCHEMA, data), 10).collect()
        for data in (rows, rows[::-1])
    )
    assert get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    ) == reference_best_fit(lengths, 10)
    assert sorted(actual) == sorted(rerun)


def test_invalid_piece_lengths_raise_instead_of_being_dropped(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            make_df(
                spark,
                PIECES_SCHEMA,
                [(1, 0, 0, length, "", "") for length in (None, 0, 10, 11)],
            ),
            10,
        )
