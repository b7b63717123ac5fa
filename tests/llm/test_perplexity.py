"""Tests for the Kneser-Ney model against a pure-Python reference, and for the perplexity classifier."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from changefeed.llm import perplexity
from changefeed.llm.kneser_ney import SYMBOLS, train_kneser_ney
from changefeed.llm.labels import get_good_texts
from changefeed.llm.tables import read_corpus_table
from tests.building import make_df
from tests.llm.corpora import (
    SCHEMAS,
    documents,
    from_texts,
    edge_case_documents,
    generate_text,
    stored_rows,
)

NGRAM_ORDER = 4
SCORE_SCHEMA = "doc_id bigint, lang string, n_grams bigint, perplexity double"
TRUSTED_TEXTS = [None, "", "é", *(generate_text(seed, 25) for seed in range(100, 115))]


def extract_ngrams(text):
    symbols = ["start"] * (NGRAM_ORDER - 1) + [*text.encode(), "end"] if text else []
    return [
        tuple(symbols[start : start + NGRAM_ORDER])
        for start in range(len(symbols) - NGRAM_ORDER + 1)
    ]


class ReferenceModel:
    def __init__(self, texts):
        self.next_counts = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for order in range(NGRAM_ORDER, 0, -1):
            for ngram, count in counts.items():
                self.next_counts[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[order] = [0, 0.5, 1, 1.5]
            if all(n[count] for count in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimated = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                if min(estimated) > 0:
                    self.discounts[order] = [0, *estimated]
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / SYMBOLS
        backoff_prob = self.probability(ngram[1:])
        counts = self.next_counts[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            counts[ngram[-1]]
            - discounts[min(counts[ngram[-1]], 3)]
            + discount_mass * backoff_prob
        ) / counts.total()

    def perplexity(self, text):
        ngram_counts = Counter(extract_ngrams(text))
        neg_log_likelihood = -sum(
            count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return (
            math.exp(neg_log_likelihood / ngram_counts.total())
            if ngram_counts
            else None
        )


@pytest.fixture(scope="module")
def model(spark):
    return train_kneser_ney(from_texts(spark, TRUSTED_TEXTS), NGRAM_ORDER)


def test_probabilities_sum_to_one_for_each_context(spark, model):
    contexts = [
        int.from_bytes(context, "big")
        for context in (b"ren", b"xka", b"???", b"\xff\xff\xff")
    ]
    ngrams_df = make_df(
        spark,
        "gram bigint",
        [(context << 8 | symbol,) for context in contexts for symbol in range(SYMBOLS)],
    )
    sums = Counter()
    for ngram, probability in model.probabilities(ngrams_df).collect():
        sums[ngram >> 8] += probability
    assert sums == pytest.approx(dict.fromkeys(contexts, 1.0))


@pytest.mark.parametrize("hot_grams", [0, 300])
def test_perplexities_match_reference_with_and_without_hot_key_split(
    odd_docs, model, as_if_large, hot_grams
):
    reference = ReferenceModel(TRUSTED_TEXTS)
    assert reference.discounts[NGRAM_ORDER][1] != 0.5

    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[-1] or 0))

    expected = sort_rows(
        (doc_id, lang, len(extract_ngrams(text)), reference.perplexity(text))
        for doc_id, text, lang, *_ in edge_case_documents()
    )
    actual = sort_rows(
        perplexity.compute_perplexities(odd_docs, model, hot_grams).collect()
    )
    assert actual == [
        (*key, value and pytest.approx(value, rel=1e-5)) for *key, value in expected
    ]


def test_threshold_is_per_language_quantile_floored_at_median_multiple(
    spark, as_if_large
):
    scores_by_lang = {
        "even": [4, 4, 5, 8, 9],
        "spread": [1, 1, 1, 1, 7, 7, 7, 8],
        None: [50, None],
        "blank": [None],
    }
    rows = [
        (1, lang, 10_000 if score else 0, score)
        for lang, scores in scores_by_lang.items()
        for score in scores
    ]
    actual = perplexity.classify(
        make_df(spark, SCORE_SCHEMA, rows), median_ratio=2
    ).collect()
    assert len(actual) == len(rows)
    assert {row.lang: row.threshold for row in actual} == {
        "even": 10,
        "spread": 7,
        None: 100,
        "blank": None,
    }
    assert {(row.lang, row.perplexity) for row in actual if not row.kept} == {
        ("spread", 8),
        (None, None),
        ("blank", None),
    }


def test_threshold_tolerance_is_larger_for_short_texts(spark):
    baseline_rows = [(0, "en", 1000, 4.0)] * 20
    # The base threshold of 5 scales to 5 * e ** 1 = 13.59 for 16 n-grams, and to 5 * e ** 0.1 = 5.53 for 1,600.
    outlier_rows = [
        (1, "en", 16, 13.5),
        (2, "en", 16, 13.7),
        (3, "en", 1600, 5.5),
        (4, "en", 1600, 5.6),
    ]
    scores_df = make_df(spark, SCORE_SCHEMA, baseline_rows + outlier_rows)
    assert {
        row.doc_id for row in perplexity.classify(scores_df).filter("kept").collect()
    } == {0, 1, 3}
    assert {
        row.doc_id
        for row in perplexity.classify(scores_df, leeway=0).filter("kept").collect()
    } == {0}


def test_get_good_texts_requires_all_labels_to_be_good(spark):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, 0),
        (1, 0, 0),
        (2, None, 0),
        (None, 1, 0),
        (9, 1, None),
    ]
    docs_df = documents(
        spark, [(doc_id, "text", None, None, None) for doc_id in (0, 1, 2, 3, None)]
    )
    assert get_good_texts(
        docs_df, make_df(spark, SCHEMAS["labels"], labels)
    ).collect() == [(0, "text")]


def test_classifier_keeps_good_and_rejects_most_bad_holdout_documents(
    spark, sample_data
):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    scores_df = perplexity.compute_perplexities(
        docs_df,
        train_kneser_ney(get_good_texts(docs_df, labels_df.filter("doc_id % 2 = 0"))),
    )
    predictions = {
        row.doc_id: row.kept for row in perplexity.classify(scores_df).collect()
    }
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]])
        for row in stored_rows(sample_data, "labels")
        if row["doc_id"] % 2
    )
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
