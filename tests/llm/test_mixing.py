"""Tests for mixing sources by weighted fair queueing."""

from __future__ import annotations

from collections import Counter

import pytest

from changefeed.llm import mixing
from changefeed.llm.queries import MIX
from tests.llm.corpora import documents, edge_case_documents, split_words


def reference_targets(sizes, weights, budget, passes):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        active = sizes.keys() - capped.keys()
        per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in active
        )
        newly_capped = {
            source: passes * sizes[source]
            for source in active
            if per_weight * weights[source] > passes * sizes[source]
        }
        if not newly_capped:
            return capped | {source: per_weight * weights[source] for source in active}
        capped |= newly_capped


def test_each_source_is_within_one_document_of_target(odd_docs, as_if_large):
    rows, sizes = edge_case_documents(), Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_words(text))
    weights = dict(zip(["B", "b", "hot", "😀", None], [3, 1, 2, 3, 1]))
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)

    actual = mixing.summarize_mix(odd_docs, MIX).collect()
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)
    assert sum(row.taken for row in actual) <= 1.5 * sizes.total()
    for source, target in targets.items():
        group = [row for row in actual if row.source == source]
        assert [(row.source_size, row.target) for row in group] == [
            (sizes[source], pytest.approx(target))
        ] * len(group)
        assert abs(sum(row.taken for row in group) - target) < max(
            row.size for row in group
        )
        passes = [row.times_taken for row in group if row.size]
        assert max(passes) - min(passes) <= 1


def test_every_prefix_has_target_proportions_regardless_of_input_order(spark):
    rows = [
        (doc_id, "two words", None, ["big", "big", "small", "unwanted"][doc_id % 4], 9)
        for doc_id in range(80)
    ]
    config = mixing.MixConfig(
        mixing.named_weights({"big": 1, "small": 3}), budget=0.5, max_passes=2
    )
    docs_df = documents(spark, rows)
    mixed_df = mixing.mix(docs_df, config)
    assert mixed_df.dtypes == docs_df.dtypes

    actual = mixed_df.collect()
    assert len(actual) == 40
    for length in range(40):
        assert (
            abs(sum(row.source == "small" for row in actual[:length]) - 0.75 * length)
            <= 1
        )
    small_source_ids = [row.doc_id for row in actual if row.source == "small"]
    assert (
        small_source_ids[:20] != sorted(small_source_ids[:20]) == list(range(2, 80, 4))
    )
    assert (
        mixing.mix(documents(spark, rows[::-1]).repartition(3), config).collect()
        == actual
    )


def test_duplicate_rows_and_null_ids_count_as_separate_documents(odd_docs):
    mixed_df = mixing.mix(
        odd_docs,
        mixing.MixConfig(mixing.named_weights({}, others=1), budget=9, max_passes=2),
    )
    expected = Counter(row for row in edge_case_documents() * 2 if split_words(row[1]))
    assert Counter(row[:5] for row in mixed_df.collect()) == expected


def test_rejects_invalid_mix_config():
    with pytest.raises(ValueError, match="negative"):
        mixing.named_weights({"a": -1})
    with pytest.raises(ValueError, match="one pass"):
        mixing.MixConfig(MIX.weigh, max_passes=0)
