"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample. At inference it processes each full text in fixed-size windows and outputs
language probabilities for every byte. These are averaged over the whole text to classify a document, or over a sliding
window to segment a multilingual text into spans. Inference runs in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    inline,
    lit,
    map_from_arrays,
    pmod,
    substring,
    when,
    xxhash64,
)

from changefeed.llm.adam import optimize
from changefeed.llm.expressions import encode_utf8, sanitize_text
from changefeed.llm.gru import PADDING, Network
from changefeed.llm.rows import with_struct_fields
from changefeed.llm.workers import (
    lengths_to_offsets,
    positions_in_runs,
    prepare_workers,
    slice_texts,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
WINDOW_BYTES = 64

_WINDOWS_AT_ONCE = 768
_BYTES_AT_ONCE = 2**22
_SAMPLING_BUCKETS = 2**40
_SPAN_FIELDS = {
    "start": "long",
    "stop": "long",
    "lang_pred": "string",
    "score": "double",
}


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training the network.

    Attributes:
        max_documents: maximum sample size, split roughly evenly across languages.
        excerpt_chars: number of characters fetched from each sampled document, starting at a hash-based offset.
        units: hidden state size per direction. Many or similar languages need more units and more steps.
    """

    max_documents: int = 4000
    excerpt_chars: int = 1024
    units: int = 12
    steps: int = 300
    windows_per_step: int = 64
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language of each output class."""

    languages: tuple[str, ...]
    network: Network

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return probabilities with one row per text and one column per language. Empty texts get all zeros."""
        windows, text_indices = _build_byte_windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            np.add.at(
                sums,
                text_indices[batch],
                self.network.label(windows[:, batch].astype(np.intp, "C"))
                .sum(axis=0)
                .T,
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 0.5)

    def label_characters(
        self, texts: Sequence[bytes], radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a class and a score for each character of the concatenated texts.

        The class is the most likely one within ``radius`` bytes. The score is its probability at that character.
        """
        windows, text_indices = _build_byte_windows(texts)
        overlap = -(-radius // WINDOW_BYTES)
        labels = [np.empty(0, np.int16)]
        scores = [np.empty(0, np.float32)]
        for batch_start in range(0, len(text_indices), _WINDOWS_AT_ONCE):
            context = slice(
                max(batch_start - overlap, 0), batch_start + _WINDOWS_AT_ONCE + overlap
            )
            symbols = windows[:, context].T.ravel()
            byte_to_text = np.repeat(text_indices[context], WINDOW_BYTES)
            probs = self.network.label(windows[:, context].astype(np.intp, "C"))
            probs = probs.transpose(2, 0, 1).reshape(len(symbols), -1)
            prefix_sums = np.pad(probs, ((1, 0), (0, 0))).cumsum(
                axis=0, dtype=np.float64
            )

            # Label each character at its first UTF-8 byte. Overlap windows only provide context for smoothing.
            positions = np.flatnonzero((symbols != PADDING) & (symbols & 0xC0 != 0x80))
            window_indices = context.start + positions // WINDOW_BYTES - batch_start
            positions = positions[
                (window_indices >= 0) & (window_indices < _WINDOWS_AT_ONCE)
            ]
            low = np.maximum(
                positions - radius,
                np.searchsorted(byte_to_text, byte_to_text[positions]),
            )
            high = np.minimum(
                positions + radius + 1,
                np.searchsorted(byte_to_text, byte_to_text[positions], "right"),
            )
            labels.append(
                (prefix_sums[high] - prefix_sums[low]).argmax(axis=1).astype(np.int16)
            )
            scores.append(probs[positions, labels[-1]])
        return np.concatenate(labels), np.concatenate(scores)


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Rows with a null language or no letters are excluded. Training is deterministic.
    """
    examples = _sample(docs.filter(col("lang").isNotNull()), config)
    languages = tuple(sorted({language for language, _ in examples}))
    rng = np.random.default_rng(config.seed)
    network = Network.random(config.units, len(languages), rng)
    classes = np.array([languages.index(language) for language, _ in examples])

    def random_crop(text: bytes) -> bytes:
        # A quarter of the crops are shorter than a window, to match final windows and very short texts at inference.
        length = min(int(rng.integers(1, 4 * WINDOW_BYTES)), WINDOW_BYTES, len(text))
        start = rng.integers(len(text) - length + 1)
        return text[start : start + length]

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(examples), size=config.windows_per_step)
        grads = network.gradients(
            _build_byte_windows([random_crop(examples[i][1]) for i in batch])[0],
            classes[batch],
        )
        norm = sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        return [grad / max(norm, 1.0) for grad in grads]

    if examples:
        optimize(network, compute_gradients, config.steps, config.rate)
    return LanguageModel(languages, network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, the most likely language of ``text``, and ``score``, its probability.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model was trained on no
    rows. Ties go to the language that sorts first. Each prediction depends only on that row's text.
    """
    prepare_workers(docs.sparkSession)
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows that :func:`identify_language` assigns to one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages.
    """
    prepare_workers(docs.sparkSession)
    prediction = _predict_language(model)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def detect_language_spans(
    docs: DataFrame, model: LanguageModel, radius: int = 128
) -> DataFrame:
    """Return one row per single-language span: ``doc_id``, ``start``, ``stop``, ``lang_pred`` and ``score``.

    Positions are zero-based code point offsets, and the spans cover the text without gaps. Each character is assigned
    the most likely language within ``radius`` bytes on either side, so a much shorter quotation stays in the
    surrounding span. Rows that :func:`identify_language` classifies as ``und`` produce no spans. Rows with null or
    duplicate ids are segmented independently.
    """
    if radius < 0:
        raise ValueError("the reach can't be negative")
    prepare_workers(docs.sparkSession)
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in _SPAN_FIELDS.items()
    )

    @arrow_udf(f"array<struct<{fields}>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_spans(texts[batch], model, radius)
                for batch in slice_texts(texts, _BYTES_AT_ONCE)
            ]
        )

    return docs.filter(_has_letter() & bool(model.languages)).select(
        "doc_id", inline(detect_spans(sanitize_text()))
    )


def _predict_spans(texts: pa.Array, model: LanguageModel, radius: int) -> pa.ListArray:
    labels, char_scores = model.label_characters(
        texts.cast(pa.large_binary()).to_pylist(), radius
    )
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    boundaries = np.union1d(text_offsets, np.flatnonzero(np.diff(labels)) + 1)
    starts, stops = boundaries[:-1], boundaries[1:]
    text_starts = text_offsets[np.searchsorted(text_offsets, starts, "right") - 1]
    scores = np.add.reduceat(char_scores, starts, dtype=np.float64) / (stops - starts)
    columns = [
        starts - text_starts,
        stops - text_starts,
        pa.array(model.languages).take(labels[starts]),
        scores,
    ]
    spans = pa.StructArray.from_arrays(columns, list(_SPAN_FIELDS))
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, text_offsets).astype(np.int32), spans
    )


def _predict_language(model: LanguageModel) -> Column:
    class_names = pa.array([UNDETERMINED, *model.languages])

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), len(class_names)))
        if model.languages:
            for batch in slice_texts(texts, _BYTES_AT_ONCE):
                probs[batch, 1:] = model.probabilities(texts[batch].to_pylist())
        columns = [class_names.take(probs.argmax(axis=1)), pa.array(probs.max(axis=1))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(encode_utf8(when(_has_letter(), col("text"))))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample(docs: DataFrame, config: TrainingConfig) -> list[tuple[str, bytes]]:
    """Collect a hash-based sample of (language, excerpt) pairs, stratified by language."""
    lang_counts = docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return []
    doc_count = map_from_arrays(*(lit(list(column)) for column in zip(*lang_counts)))[
        col("lang")
    ]
    doc_hash = xxhash64(lit(config.seed), "doc_id", "text")
    expected_rank = (
        pmod(doc_hash, lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS * doc_count
    )
    start = (
        pmod(
            F.hash(doc_hash),
            greatest(F.length("text") - config.excerpt_chars + 1, lit(1)),
        )
        + 1
    )
    excerpt = encode_utf8(substring("text", start, config.excerpt_chars)).alias(
        "excerpt"
    )
    candidates = docs.filter((expected_rank < config.max_documents) & _has_letter())
    ranked = candidates.select(expected_rank.alias("rank"), "lang", excerpt).orderBy(
        "rank", "lang", "excerpt"
    )
    return [
        (row.lang, bytes(row.excerpt))
        for row in ranked.limit(config.max_documents).collect()
    ]


def _build_byte_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased texts as padded byte windows, one per column, and the text index of each window."""
    lengths = np.array([len(text) for text in texts], np.int64)
    text_indices, window_indices = positions_in_runs(-(-lengths // WINDOW_BYTES))
    windows = np.full((len(text_indices), WINDOW_BYTES), PADDING, np.int16)
    is_text = (
        np.arange(WINDOW_BYTES)
        < (lengths[text_indices] - window_indices * WINDOW_BYTES)[:, None]
    )
    windows[is_text] = np.frombuffer(b"".join(texts).lower(), np.uint8)
    return windows.T, text_indices
