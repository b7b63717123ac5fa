"""Turning texts into token ids inside tasks."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from changefeed.llm.workers import lengths_to_offsets, slice_texts

_ID_LISTS = pa.list_(pa.int32())
_BYTES_AT_ONCE = 5 * 2**20
_BYTES_PER_CALL = 2**12
_REMEMBERED_BYTES = 48 * 2**20
_SPACING_PROBE = " It's a  test,\tof 12 kinds\r\n\nof   spacing. "


@dataclass(frozen=True)
class Encoder:
    """A tokenizer of the ``tokenizers`` library and the id that closes every document.

    Attributes:
        definition: the tokenizer's JSON. It travels with the job, so executors don't need the file.
        by_word: encode each distinct word once and reuse its ids, which is several times faster. This gives the same
            ids only for tokenizers that split at white space and drop it.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str | Path, end_id: int, by_word: bool = False) -> Encoder:
        """Load a tokenizer. ``by_word`` is refused for one whose ids are seen to depend on white space."""
        encoder = cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)
        if by_word:
            coder = _CachedTokenizer(encoder.definition)
            probe = pa.array([_SPACING_PROBE])
            if coder.word_by_word(probe) != coder.whole(probe):
                raise ValueError(
                    f"{path} encodes white space, so it can't be applied word by word"
                )
        return encoder

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield runs of rows and their ids, end id included. The rows need ``expressions.valid_text``."""
        coder = _get_tokenizer(self.definition)
        for batch in batches:
            for run in slice_texts(batch["text"], _BYTES_AT_ONCE):
                rows = batch[run]
                ids = (
                    coder.word_by_word(rows["text"])
                    if self.by_word
                    else coder.whole(rows["text"])
                )
                offsets = ids.offsets.to_numpy()
                closed = np.insert(ids.values.to_numpy(), offsets[1:], self.end_id)
                yield rows, pa.ListArray.from_arrays(
                    offsets + np.arange(len(offsets), dtype=np.int32), closed
                )
                # Left alone, Arrow's allocator would keep every outgrown copy of the remembered words.
                pa.default_memory_pool().release_unused()


def checksums(ids: pa.Array) -> pa.Array:
    """The CRC-32 of each list of ids, written as little-endian unsigned 32-bit integers."""
    values = ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(values[start:stop])
            for start, stop in pairwise(ids.offsets.to_pylist())
        ],
        pa.int64(),
    )


class _CachedTokenizer:
    """A loaded tokenizer, with a bounded memory of the words that it has seen and their ids."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)

    def whole(self, texts: pa.Array) -> pa.ListArray:
        def encoded(run: slice) -> pa.Array:
            encodings = self._tokenizer.encode_batch_fast(
                texts[run].to_pylist(), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)

        return pa.concat_arrays(
            [encoded(run) for run in slice_texts(texts, _BYTES_PER_CALL)]
        )

    def word_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        numbered = words.values.dictionary_encode()
        ids = self._ids_of(numbered.dictionary).take(numbered.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _ids_of(self, distinct: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # The words that were met first are mostly the frequent ones.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        wanted_as = pc.index_in(self._words, value_set=distinct)
        places = np.full(len(distinct), -1)
        places[wanted_as.drop_null().to_numpy()] = np.flatnonzero(wanted_as.is_valid())
        unknown = np.flatnonzero(places < 0)
        places[unknown] = len(self._words) + np.arange(len(unknown))
        new = distinct.take(unknown)
        learned = (
            self._together(new[run]) for run in slice_texts(new, _BYTES_PER_CALL)
        )
        self._words, self._ids = pa.concat_arrays([self._words, new]), pa.concat_arrays(
            [self._ids, *learned]
        )
        return self._ids.take(places)

    def _together(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one text, which costs far less than one call each, and divide the ids by their offsets."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        firsts = np.searchsorted(
            token_starts, lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        )
        return pa.ListArray.from_arrays(
            firsts.astype(np.int32), np.array(encoding.ids, np.int32)
        )


@lru_cache(maxsize=1)
def _get_tokenizer(definition: str) -> _CachedTokenizer:
    """The coder of this worker process, which outlives a task. A task has one core, so it gets one thread."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachedTokenizer(definition)
