"""Tests for text tokenization and token store round trips."""

from __future__ import annotations

import os
from itertools import accumulate
from pathlib import Path

import pyarrow
import pyarrow.parquet
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changefeed.llm import tokens
from changefeed.llm.queries import load_word_encoder
from changefeed.llm.token_store import StorageLayout, TokenStore
from changefeed.session import session_settings
from tests.llm.corpora import from_texts, edge_case_documents, generate_text

# Fragments where splitting, Unicode composition or lowercasing could depend on the adjacent word.
FRAGMENTS = [*" \t\n\x0b\r\x1c\x85\xa0 'sΣéİ1.😀\0", "ll", "word", "<|endoftext|>"]
ENCODER = load_word_encoder(2)


def encode_texts(encoder, texts):
    batch = pyarrow.record_batch({"text": pyarrow.array(texts, pyarrow.string())})
    return [
        ids for _, encoded in encoder.encode([batch]) for ids in encoded.to_pylist()
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(plain_ids, texts):
    assert encode_texts(ENCODER, texts) == [plain_ids(text, 2) for text in texts]


def test_small_batches_and_cache_eviction_preserve_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 1000)
    texts = [generate_text(seed, 40) for seed in range(30)]
    assert encode_texts(ENCODER, texts) == [plain_ids(text, 2) for text in texts]


def test_whitespace_sensitive_tokenizer_rejects_per_word_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        tokens.Encoder.from_file(path, 0, by_word=True)
    single_space_ids, double_space_ids = encode_texts(
        tokens.Encoder.from_file(path, 0), ["a b", "a  b"]
    )
    assert single_space_ids != double_space_ids


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_round_trips_edge_case_documents(
    spark, odd_docs, plain_ids, tmp_path, as_if_large, encoding, stored_as
):
    rows = sorted(
        edge_case_documents(),
        key=lambda row: (row[0] is not None, row[0], row[1] or ""),
    )
    ids_per_doc = [plain_ids(row[1], 2) for row in rows]
    store = TokenStore(spark, str(tmp_path)).write(
        odd_docs, ENCODER, ["source", "part"], StorageLayout(encoding)
    )

    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(ids), ids, (row[3], "extra"))
        for row, start, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert sorted(store.documents().collect(), key=lambda row: row.start) == expected
    files = [
        pyarrow.parquet.ParquetFile(file)
        for file in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    assert len(files) > 1
    assert [
        ids for file in files for ids in file.read()["token_ids"].to_pylist()
    ] == ids_per_doc
    row_group = files[0].metadata.row_group(0)
    assert stored_as in row_group.column(row_group.num_columns - 1).encodings


def test_token_range_prunes_parquet_pages(spark, plain_ids, tmp_path):
    texts = [generate_text(seed, 30) for seed in range(2000)]
    all_tokens = [token for text in texts for token in plain_ids(text, 2)]
    layout = StorageLayout(row_group_bytes=2**16, page_rows=16)
    store = TokenStore(spark, str(tmp_path)).write(
        from_texts(spark, texts), ENCODER, layout=layout
    )
    metadata = pyarrow.parquet.read_metadata(next(tmp_path.glob("tokens/*.parquet")))
    assert metadata.num_row_groups > 1
    assert metadata.row_group(0).num_rows > 64
    assert metadata.row_group(0).column(0).has_column_index

    for start, stop in (
        (0, 1),
        (7, 7),
        (len(all_tokens) - 3, len(all_tokens) + 9),
        (50_000, 50_200),
    ):
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            range_df = store.token_range(start, stop)
            assert [
                token for row in sorted(range_df.collect()) for token in row.token_ids
            ] == all_tokens[start:stop]
    scan = range_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 64
