"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from changefeed.llm.queries import TOKENIZER_FILE
from tests.llm.corpora import documents, edge_case_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, edge_case_documents())


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizer library on a whole text and appends ``end_id``."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text, end_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]
