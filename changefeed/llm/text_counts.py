"""Document-level text statistics, computed in a single pass without a shuffle."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from changefeed.llm.expressions import sanitize_text
from changefeed.llm.workers import slice_texts

# Byte values included in each count. Every character in a word has exactly one byte that is neither whitespace nor a
# UTF-8 continuation byte.
_BYTE_CLASSES = {
    "word_chars": bytes(
        {*range(256)} - {*range(0x80, 0xC0), *string.whitespace.encode()}
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:!?",
}
COUNTS = (
    "n_words",
    "n_echoes",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTE_CLASSES,
)

_WINDOW_WORDS = 8
_BYTES_AT_ONCE = 2**18


def text_counts() -> Column:
    """Return a struct of ``COUNTS`` for the ``text`` column. All counts are zero for null text.

    Words are split on ASCII whitespace. ``n_echoes`` counts words equal to the previous word, and ``n_repeat_words``
    counts words covered by an 8-gram that occurs more than once in the text. Blank lines are ignored, and
    ``n_dup_lines`` counts lines that duplicate an earlier line.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_counts(texts[chunk])
                for chunk in slice_texts(texts, _BYTES_AT_ONCE)
            ]
        )

    return count(sanitize_text())


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in text_bytes
        ]
    )
    lines_by_doc = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in text_bytes
    ]
    counts = {
        **_compute_word_counts(texts),
        **{
            name: histograms.reshape(-1, 256)[:, list(values)].sum(axis=1)
            for name, values in _BYTE_CLASSES.items()
        },
        "n_lines": [len(lines) for lines in lines_by_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNTS], COUNTS
    )


def _compute_word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.values, "")
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    # Word ids are scoped to a document, so n-grams built from them never match across documents.
    word_ids = _factorize_pairs(
        doc_indices,
        tokens.values.filter(is_word).dictionary_encode().indices.to_numpy(),
    )
    masks = {
        "n_words": slice(None),
        "n_echoes": np.diff(word_ids, prepend=-1) == 0,
        "n_repeat_words": _in_repeated_windows(word_ids),
    }
    return {
        name: np.bincount(doc_indices[mask], minlength=len(texts))
        for name, mask in masks.items()
    }


def _in_repeated_windows(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram.

    N-grams are compared exactly, by factorizing pairs of words, then pairs of pairs, and so on.
    """
    ngram_ids, width = word_ids, 1
    while width < _WINDOW_WORDS:
        ngram_ids = _factorize_pairs(ngram_ids[:-width], ngram_ids[width:])
        width = 2 * width
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(_WINDOW_WORDS):
        is_covered[repeat_starts + offset] = True
    return is_covered


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a unique integer id to each distinct pair."""
    return pd.factorize(first.astype(np.int64) << 32 | second)[0]
