"""Tests for bottom-k sketches against exact shingle sets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from changefeed.llm.sketches import BottomK, sketch_to_hex
from tests.building import make_df
from tests.llm.corpora import (
    from_texts,
    edge_case_documents,
    generate_text,
    split_words,
)


def shingles(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def estimates(spark, bottom_k, pairs):
    pairs_df = make_df(spark, "text string, other string", pairs)
    sketched_df = bottom_k.with_sketch(bottom_k.with_sketch(pairs_df), "other", "other")
    left, right = col("sketch"), col("other")
    columns = (
        bottom_k.resemblance(left, right),
        bottom_k.containment(left, right),
        bottom_k.distinct_shingles(left),
    )
    return [tuple(row) for row in sketched_df.select(*columns).collect()]


def exact(left_text, right_text):
    left = shingles(left_text)
    right = shingles(right_text)
    overlap = len(left & right)
    return (
        overlap / len(left | right) if left | right else 1,
        overlap / len(left) if left else 1,
        len(left),
    )


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        (None, " "),
        ("", "a"),
        ("a", None),
        ("a b", "a\n b"),
        ("a b", "ab"),
        (generate_text(1, 30), generate_text(1, 60) * 2),
    ]
    assert estimates(spark, BottomK(), pairs) == [exact(*pair) for pair in pairs]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    pairs = [
        (
            generate_text(1, overlap) + " " + generate_text(2, 20_000 - overlap),
            generate_text(1, 30_000),
        )
        for overlap in (0, 5_000, 20_000)
    ]
    for (*similarities, cardinality), pair in zip(
        estimates(spark, BottomK(k=400), pairs), pairs
    ):
        assert similarities == pytest.approx(exact(*pair)[:2], abs=0.08)
        assert cardinality == pytest.approx(exact(*pair)[2], rel=0.15)


def test_containment_in_much_larger_text_is_null(spark):
    assert (
        estimates(
            spark, BottomK(k=2), [(generate_text(1, 5), generate_text(1, 10_000))]
        )[0][1]
        is None
    )


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    bottom_k = BottomK()
    words = generate_text(1, 10_000).split()
    chunks = [
        ("long", " ".join(words[start : start + 1004]))
        for start in range(0, 10_000, 1000)
    ]
    sketched_df = bottom_k.with_sketch(
        make_df(
            spark,
            "group string, text string",
            [*chunks, chunks[0], ("long", None), (None, "")],
        )
    )
    full_sketch = (
        bottom_k.with_sketch(from_texts(spark, [" ".join(words)])).first().sketch
    )
    assert len(full_sketch) == bottom_k.k
    assert dict(bottom_k.merge_groups(sketched_df, ["group"]).collect()) == {
        "long": full_sketch,
        None: [],
    }


def test_sketches_every_row_without_python_udf_or_shuffle(spark, odd_docs, capsys):
    sketched_df = BottomK().with_sketch(odd_docs)
    assert sketched_df.columns == odd_docs.columns
    actual = sketched_df.select("text", sketch_to_hex(col("sketch"))).collect()
    assert [len(hex_sketch) for _, hex_sketch in actual] == [
        16 * min(len(shingles(row[1])), 128) for row in edge_case_documents()
    ]
    assert len(set(actual)) == len(dict(actual))
    assert BottomK().with_sketch(from_texts(spark, [])).isEmpty()
    sketched_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan
    assert "Exchange" not in plan
