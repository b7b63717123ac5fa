"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from changefeed.llm import simhash
from tests import brute_force
from tests.building import make_df
from tests.llm.corpora import edge_case_documents, generate_text, split_words

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) & ALL_BITS).bit_count()


def groups(nodes, edges):
    return set(
        map(
            frozenset,
            brute_force.components([*({node} for node in nodes), *map(set, edges)]),
        )
    )


def reference_groups(fingerprints, max_distance):
    return groups(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if distance(*pair) <= max_distance
        ),
    )


@pytest.mark.parametrize(
    "text", ["", "A", "a b c d e", "x " * 9 + "É", generate_text(1, 70_000)], ids=len
)
def test_fingerprint_bit_requires_strict_majority_of_shingles(text):
    assert simhash.compute_fingerprint(
        text.encode(), 4
    ) & ALL_BITS == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "variants_per_fold"), [(0, 99), (3, 2**19), (4, 2**19), (4, 1)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, max_distance, variants_per_fold
):
    monkeypatch.setattr(simhash, "_VARIANTS_PER_FOLD", variants_per_fold)
    rng = Random(max_distance)
    fingerprints = [
        0,
        ALL_BITS,
        2**63,
        2**63 - 1,
        *(rng.getrandbits(64) for _ in range(10)),
    ]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed_fingerprints = {value - (value >> 63 << 64) for value in fingerprints}
    df = make_df(
        spark, "fingerprint bigint", [(value,) for value in signed_fingerprints]
    )

    edges = simhash.find_hamming_edges(df, max_distance).collect()
    assert len(set(edges)) == len(edges)
    assert all(distance(*edge) <= max_distance for edge in edges)
    assert groups(signed_fingerprints, edges) == reference_groups(
        signed_fingerprints, max_distance
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [
        sum(1 << bit for bit in bits) for bits in combinations(range(30), 2)
    ]
    edges = simhash.find_hamming_edges(
        make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints * 3]),
        4,
    ).collect()
    assert groups(fingerprints, edges) == {frozenset(fingerprints)}
    assert len(edges) < len(fingerprints) ** 2 / 8


def test_min_doc_id_identifies_each_group_and_is_retained_by_deduplication(
    odd_docs, as_if_large
):
    rows = edge_case_documents()
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    min_id_by_group = {}
    for group in reference_groups(set(fingerprints), 4):
        ids = (
            row[0]
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in group and row[0] is not None
        )
        min_id_by_group[group] = min(ids, default=None)
    expected = [
        (row[0], f"{fingerprint:016x}", min_id)
        for row, fingerprint in zip(rows, fingerprints)
        for group, min_id in min_id_by_group.items()
        if fingerprint in group
    ]
    assert Counter(
        map(tuple, simhash.find_near_duplicate_groups(odd_docs).collect())
    ) == Counter(expected)

    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    actual = [row[:5] for row in deduplicated_df.collect()]
    assert set(actual) < set(rows)
    assert Counter(row[0] for row in actual) == Counter(min_id_by_group.values())
