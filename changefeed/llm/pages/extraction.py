"""Train the main-text extractor on labelled pages and apply it to all pages."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, xxhash64

from changefeed.llm.expressions import sanitize_text
from changefeed.llm.pages.blocks import extract_blocks
from changefeed.llm.pages.crf import Crf, fit_crf
from changefeed.llm.workers import prepare_workers

MAX_TRAINING_PAGES = 1200
MAX_TRAINING_PAGE_BYTES = 200_000


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> Crf:
    """Fit a CRF on pages with ``html`` and ``main_text`` (one block per line), sampled by :func:`sample_pages`.

    Rows with a null in either column are dropped. A model trained on no pages extracts nothing.
    """
    valid_pages = labelled_pages.dropna(subset=["html", "main_text"]).select(
        sanitize_text("html"), sanitize_text("main_text")
    )
    feature_sequences, labels = [], []
    for html, main_text in sample_pages(
        valid_pages, max_pages, max_page_bytes
    ).collect():
        blocks, main_lines = extract_blocks(html), {
            " ".join(line.split()) for line in main_text.split("\n")
        }
        feature_sequences.append([block.features for block in blocks])
        labels.append([block.text in main_lines for block in blocks])
    return fit_crf(feature_sequences, labels)


def extract_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Add or replace the ``text`` column with the article blocks extracted from ``html``, one per line.

    The text is empty if the page is null, empty or has no article. Each row is processed independently, without
    truncation or a shuffle.
    """
    prepare_workers(pages.sparkSession)

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), model) for html in htmls], pa.string()
        )

    return pages.withColumn("text", extract(sanitize_text("html")))


def extract_page_text(html: str, model: Crf) -> str:
    """Extract the main text of a single page."""
    blocks = extract_blocks(html)
    predictions = model.decode([block.features for block in blocks])
    return "\n".join(
        block.text for block, is_main in zip(blocks, predictions) if is_main
    )


def sample_pages(pages: DataFrame, max_pages: int, max_page_bytes: int) -> DataFrame:
    """Sample up to ``max_pages`` rows by row hash, from those whose ``html`` is 1 to ``max_page_bytes`` bytes."""
    eligible_pages = pages.filter(octet_length("html").between(1, max_page_bytes))
    return (
        eligible_pages.withColumn("lot", xxhash64("*"))
        .orderBy("lot")
        .limit(max_pages)
        .drop("lot")
    )
