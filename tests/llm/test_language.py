"""Tests for GRU gradients and for language identification on held-out and edge-case documents."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from changefeed.llm import language, queries
from changefeed.llm.gru import PADDING, Network
from tests.llm.corpora import (
    documents,
    from_texts,
    edge_case_documents,
    generate_text,
    stored_rows,
)

FAST_TRAINING = language.TrainingConfig(max_documents=40, steps=40, windows_per_step=16)
TO_GREEK = str.maketrans("abdeiklmnoprstuv", "αβδεικλμνοπρστυω")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on two synthetic languages with imbalanced classes."""
    rows = [(seed, generate_text(seed, 40), "latin", None, None) for seed in range(400)]
    rows += [
        (None, generate_text(seed, 40).translate(TO_GREEK), "greek", None, None)
        for seed in range(15)
    ]
    rows += [
        (1, None, "no text", None, None),
        (2, "1 2 3", "no letter", None, None),
        (3, "text", None, None, None),
    ]
    return language.train_language_model(documents(spark, rows), FAST_TRAINING)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(weights.astype(np.float64) for weights in Network.random(3, 2, rng))
    )
    windows = np.array([[1, 2, 1, 3, 2], [3, 1, PADDING, PADDING, PADDING]]).T
    classes = np.array([0, 1])

    def compute_loss(direction, step_size):
        perturbed = Network(
            *(weights + step_size * delta for weights, delta in zip(network, direction))
        )
        return -np.log(
            perturbed.label(windows)[:, classes, [0, 1]][windows != PADDING]
        ).mean()

    for param_index, gradient in enumerate(network.gradients(windows, classes)):
        direction = [
            rng.normal(size=weights.shape) * (i == param_index)
            for i, weights in enumerate(network)
        ]
        direction[0][:, :, PADDING] = 0
        numerical_derivative = (
            compute_loss(direction, 1e-6) - compute_loss(direction, -1e-6)
        ) / 2e-6
        assert (gradient * direction[param_index]).sum() == pytest.approx(
            numerical_derivative, rel=1e-4
        )


def test_network_is_bidirectional_and_ignores_padding():
    network = Network.random(4, 3, np.random.default_rng(0))
    baseline, changed_start, changed_end = network.label(
        np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    )[1].T
    assert not np.allclose(baseline, changed_start)
    assert not np.allclose(baseline, changed_end)
    padded = network.label(np.array([[1, 2, 3, PADDING, PADDING]]).T)[:, :, 0]
    assert padded[1] == pytest.approx(baseline)
    assert padded.sum(axis=1) == pytest.approx([1, 1, 1, 0, 0])


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    assert model.languages == ("greek", "latin")
    prefix = generate_text(1, 10_000)
    body = generate_text(2, 20_000).translate(TO_GREEK)
    prediction = language.identify_language(
        from_texts(spark, [prefix + body]), model
    ).first()
    assert prediction.lang_pred == "greek"
    assert prediction.score == pytest.approx(
        len(body.encode()) / len((prefix + body).encode()), abs=0.05
    )


def test_only_texts_without_letters_are_undetermined(odd_docs, model):
    rows = edge_case_documents()
    has_letter = [any(map(str.isalpha, row[1] or "")) for row in rows]
    predictions_df = language.identify_language(odd_docs, model)
    assert predictions_df.columns == odd_docs.columns
    actual = predictions_df.collect()
    assert (
        [row.lang_pred != "und" for row in actual]
        == [0 < row.score <= 1 for row in actual]
        == has_letter
    )

    filtered_rows = language.filter_by_language(odd_docs, model).collect()
    assert Counter(row[:5] for row in filtered_rows) == Counter(
        row for row, keep in zip(rows, has_letter) if keep
    )
    assert {row.score for row in filtered_rows} == {"extra"}
    assert language.filter_by_language(
        odd_docs.filter("n_chars > 99"), model, languages=["greek"]
    ).isEmpty()


def test_mixed_text_is_split_at_language_boundaries(spark, model):
    parts = [
        generate_text(1, 9000),
        " " + generate_text(2, 100).translate(TO_GREEK),
        " " + generate_text(3, 50) + " λο " + generate_text(4, 50),
    ]
    spans = language.detect_language_spans(
        from_texts(spark, ["".join(parts)]), model
    ).collect()
    assert [span.lang_pred for span in spans] == ["latin", "greek", "latin"]
    assert [span.start for span in spans] == [0, *(span.stop for span in spans[:-1])]
    assert [span.stop for span in spans] == pytest.approx(
        np.cumsum([len(part) for part in parts]), abs=32
    )
    assert min(span.score for span in spans) > 0.8


@pytest.mark.parametrize("reach", [0, 100])
def test_batched_labelling_matches_whole_text_labelling(monkeypatch, reach):
    monkeypatch.setattr(language, "_WINDOWS_AT_ONCE", 3)
    network = Network(
        *(
            weights.astype(np.float64)
            for weights in Network.random(4, 3, np.random.default_rng(0))
        )
    )
    texts = [generate_text(1, 150), "", "é😀", generate_text(2, 60).translate(TO_GREEK)]
    expected = []
    for text in texts:
        encoded, width = text.encode(), language.WINDOW_BYTES
        windows = (
            np.array([list(encoded[start : start + width])]).T
            for start in range(0, len(encoded), width)
        )
        byte_probs = [
            probs for window in windows for probs in network.label(window)[:, :, 0]
        ]
        byte_offsets = (len(text[:i].encode()) for i in range(len(text)))
        expected += [
            sum(byte_probs[max(offset - reach, 0) : offset + reach + 1]).argmax()
            for offset in byte_offsets
        ]
    untrained_model = language.LanguageModel(("a", "b", "c"), network)
    labels, _ = untrained_model.label_characters(
        [text.encode() for text in texts], reach
    )
    assert labels.tolist() == expected


def test_spans_fully_cover_only_texts_with_letters(odd_docs, model):
    actual, expected = Counter(), Counter()
    for span in language.detect_language_spans(odd_docs, model).collect():
        actual[span.doc_id] += span.stop - span.start
    for doc_id, text, *_ in edge_case_documents():
        expected[doc_id] += len(text) if any(map(str.isalpha, text or "")) else 0
    assert actual == expected
    assert language.detect_language_spans(odd_docs.limit(0), model).isEmpty()


def test_model_without_training_examples_predicts_undetermined(spark):
    docs_df = from_texts(spark, ["some text"], lang=None)
    untrained_model = language.train_language_model(docs_df, FAST_TRAINING)
    assert language.identify_language(docs_df, untrained_model).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
    assert language.detect_language_spans(docs_df, untrained_model).isEmpty()


def test_accuracy_on_held_out_documents(spark, sample_data):
    labels = {
        row["doc_id"]: row["lang"] for row in stored_rows(sample_data, "documents")
    }
    actual = queries.predicted_languages(spark, sample_data).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        key: zlib.crc32(b"%d" % key) % 5 == 0 for key in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.97
    )
