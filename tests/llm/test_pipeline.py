"""Tests for the end-to-end corpus pipeline, and for every corpus query on empty tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from changefeed.llm import queries
from changefeed.session import run_concurrently
from changefeed.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    stored_rows,
    split_words,
    write_corpus,
)


def test_every_stage_takes_effect_and_clean_documents_reach_mixing_stage(
    spark, data_root, plain_ids
):
    data_dir = str(data_root / "sf0.001")
    rows = [tuple(row.values()) for row in stored_rows(data_dir, "documents")]
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in stored_rows(data_dir, "labels")
    }
    clean_rows = [
        row
        for row in rows
        if quality_by_id.get(row[0]) == 1 and len(split_words(row[1])) > 100
    ]
    longest = max(clean_rows, key=lambda row: row[4])
    # Inject a synthetic near-duplicate and a synthetic spam document.
    injected_rows = [
        (1000, f"{longest[1]} the", *longest[2:]),
        (1001, longest[1].replace(" ", "### "), *longest[2:]),
    ]
    edge_case_rows = [
        (None if row[0] is None else row[0] + 2000, *row[1:])
        for row in edge_case_documents()
    ]

    input_df = docs_df = documents(
        spark, [*rows, *injected_rows, longest, *edge_case_rows]
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    identified, filtered, deduplicated, mixed = (
        Counter(row.doc_id for row in result) for result in results[:4]
    )

    assert all(any(map(str.isalpha, row.text)) for row in results[0])
    assert (identified[1001], filtered[1001]) == (1, 0)
    assert {row[0] for row in clean_rows} <= filtered.keys()
    assert (filtered[1000], deduplicated[1000]) == (1, 0)
    assert (
        len({row.text for row in results[2]})
        == len(results[2])
        > 0.85 * len(results[1])
    )
    assert mixed.keys() <= deduplicated.keys()
    assert set(mixed.values()) == {1, 2}
    expected_tokens = Counter(
        token
        for row in results[3]
        for token in plain_ids(row.text, queries.PACKED_END_ID)
    )
    assert (
        Counter(token for row in results[4] for token in row.token_ids)
        == expected_tokens
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    jobs = [corpus_pipeline.run, *queries.ALL_QUERIES]
    assert run_concurrently(
        spark, lambda job: job(spark, data_dir).collect(), jobs
    ) == [[]] * len(jobs)
