"""Tests for text statistics against a pure-Python reference, and for the quality rules learned from them."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit

from changefeed.llm import quality_rules
from changefeed.llm.decision_list import Condition, DecisionList, learn_decision_list
from changefeed.llm.tables import read_corpus_table
from tests.building import make_df
from tests.llm.corpora import (
    SCHEMAS,
    from_texts,
    edge_case_documents,
    generate_text,
    stored_rows,
    split_words,
)


def plain_counts(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def make_numeric_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_counts_and_base_checks_match_reference(spark):
    boundary_texts = [
        make_numeric_text(0, 19),
        make_numeric_text(0, 20),
        *(
            f"{make_numeric_text(0, size)} {make_numeric_text(0, 9)}"
            for size in (50, 51)
        ),
    ]
    repetitive_texts = [
        "a " * 8,
        "a " * 8,
        "a " * 9,
        f"{make_numeric_text(0, 7)} x {make_numeric_text(0, 7)}",
        "a\n \n \na\na \na\r\n\xa0\n\xa0<#>",
    ]
    texts = (
        [row[1] for row in edge_case_documents()] + boundary_texts + repetitive_texts
    )
    evaluated_df = quality_rules.evaluate_quality(
        from_texts(spark, texts), DecisionList()
    )
    actual = evaluated_df.select(
        *quality_rules.REPORTED_COUNTS, "base_failed", "kept"
    ).collect()
    assert actual == [(*counts, not counts[-1]) for counts in map(plain_counts, texts)]


def test_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(1)

    def generate_examples():
        features = {name: rng.random(3000) for name in ("a", "b", "c", "noise")}
        return features, (features["a"] > 0.6) & (features["b"] <= 0.5) | (
            features["c"] > 0.9
        )

    features, is_bad = generate_examples()
    rules = learn_decision_list(features, is_bad ^ (rng.random(3000) < 0.02)).rules
    assert sum(map(len, rules)) <= 8
    features, is_bad = generate_examples()
    rejected = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (rejected == is_bad).mean() > 0.99


def test_learns_no_rules_from_single_class_or_constant_features():
    for values, is_bad in (
        (np.arange(9.0), [True] * 9),
        (np.arange(9.0), [False] * 9),
        (np.ones(40), [True, False] * 20),
    ):
        assert learn_decision_list({"a": values}, np.array(is_bad)) == DecisionList()


def test_first_match_returns_rule_as_sql_predicate(spark):
    rules = DecisionList(
        (
            (Condition("a", True, 0.5), Condition("b", False, 2.0)),
            (Condition("a", True, 0.1),),
        )
    )
    df = make_df(spark, "a double, b double", [(0.6, 2.0), (0.5, 2.0), (0.1, 0.0)])
    actual = [
        row[0]
        for row in df.select(
            rules.first_match({name: col(name) for name in "ab"})
        ).collect()
    ]
    assert actual == ["a > 0.5 AND b <= 2.0", "a > 0.1", None]
    assert df.filter(actual[0]).collect() == [(0.6, 2.0)]


def test_rules_learned_with_edge_cases_filter_in_single_pass(spark, odd_docs, capsys):
    # Synthetic spam, with a doc_id that does not collide with the edge-case documents.
    spam_df = from_texts(
        spark, [generate_text(seed, 40).replace(" ", "$$$ ") for seed in range(12)]
    ).withColumn("doc_id", lit(999))
    labels_df = make_df(
        spark,
        SCHEMAS["labels"],
        [
            (999, 0, None),
            (1, None, 0),
            *((row[0], 1, 0) for row in edge_case_documents()),
        ],
    )
    docs_df = odd_docs.union(spam_df)
    filtered_df = quality_rules.filter_by_quality(
        docs_df.repartition(2), quality_rules.learn_quality_rules(docs_df, labels_df)
    )
    assert filtered_df.dtypes == docs_df.dtypes
    expected = Counter(
        row for row in edge_case_documents() if not plain_counts(row[1])[-1]
    )
    assert Counter(row[:5] for row in filtered_df.collect()) == expected
    quality_rules.filter_by_quality(
        spam_df, DecisionList(((Condition("echo_share", True, 0.5),),))
    ).explain()
    assert capsys.readouterr().out.count("count(") == 1


def test_learned_rules_predict_holdout_labels(spark, sample_data):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    rules = quality_rules.learn_quality_rules(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    )
    predictions = dict(
        quality_rules.evaluate_quality(docs_df, rules)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    holdout = [
        row
        for row in stored_rows(sample_data, "labels")
        if row["doc_id"] % 2 and row["doc_id"] in predictions
    ]
    assert {row["quality"] for row in holdout} == {0, 1}
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in holdout])
        > 0.98
    )
