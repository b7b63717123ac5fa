"""Tests for Hilbert curve sharding."""

from __future__ import annotations

import re
import time
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from changefeed.llm import queries, sharding
from changefeed.llm.queries import SHARD_DIMENSIONS
from changefeed.llm.tables import read_corpus_table
from changefeed.sources.scratch import materialize
from tests.llm.corpora import documents, from_texts, edge_case_documents, write_corpus


def write_and_verify_shards(docs_df, plan_df, output_dir):
    """Write shards, assert they match the plan with consecutive slots per file, and return each file's rows."""
    sharding.write_shards(docs_df, plan_df, str(output_dir))
    readers = {
        file: pyarrow.parquet.ParquetFile(file)
        for file in output_dir.glob("shard=*/*.parquet")
    }
    rows_by_file = {
        file: reader.read(["doc_id", "text", "slot"]).to_pylist()
        for file, reader in readers.items()
    }
    written = Counter()
    for file, rows in rows_by_file.items():
        assert [row["slot"] - rows[0]["slot"] for row in rows] == list(range(len(rows)))
        shard = int(file.parent.name.removeprefix("shard="))
        written.update(
            (
                shard,
                row["slot"],
                row["doc_id"],
                zlib.crc32((row["text"] or "").encode()),
            )
            for row in rows
        )
    assert written == Counter(
        (row.shard, row.slot, row.key.doc_id, row.text_crc32)
        for row in plan_df.collect()
    )
    return list(rows_by_file.values())


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = sharding.hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1)) == {1}


def test_shards_are_contiguous_curve_ranges_balanced_by_bytes(odd_docs, as_if_large):
    rows = [row for row in edge_case_documents() if len(row[1] or "") < 10_000]
    docs_df = odd_docs.filter("coalesce(length(text), 0) < 10000")
    actual = sorted(
        sharding.plan_shards(docs_df, SHARD_DIMENSIONS, 4).collect(),
        key=lambda row: (row.shard, row.slot),
    )

    contents = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = Counter(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
    assert (
        Counter((row.key.doc_id, row.size, row.text_crc32) for row in actual)
        == expected
    )
    assert [row.curve_index for row in actual] == sorted(
        row.curve_index for row in actual
    )
    sizes = [row.size for row in actual]
    for shard in range(4):
        shard_rows = [row for row in actual if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 4) <= max(sizes)


def test_shard_row_counts_differ_by_at_most_one_despite_duplicates(spark):
    rows = edge_case_documents() + [(1, "same", "en", "hot", 4)] * 60
    counts = Counter(
        row.shard
        for row in sharding.plan_shards(
            documents(spark, rows), ["lang"], 16, "rows"
        ).collect()
    )
    assert (counts.total(), len(counts), set(counts.values())) == (
        len(rows),
        16,
        {6, 7},
    )


def test_filter_on_either_dimension_can_prune_most_shards(spark, tmp_path):
    grid = enumerate(product(range(16), repeat=2))
    docs_df = documents(
        spark,
        [
            (doc_id, "text", "en", f"s{source:02}", 2**power)
            for doc_id, (source, power) in grid
        ],
    )
    sharding.write_shards(
        docs_df,
        sharding.plan_shards(docs_df, ["source", "n_chars"], 16),
        str(tmp_path / "shards"),
    )

    shards = [
        pyarrow.parquet.read_table(shard_dir).to_pydict()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sorted(doc_id for shard in shards for doc_id in shard["doc_id"]) == list(
        range(256)
    )
    assert all(shard["slot"] == list(range(16)) for shard in shards)
    for column, filter_value in (("source", "s05"), ("n_chars", 512)):
        assert (
            sum(
                min(shard[column]) <= filter_value <= max(shard[column])
                for shard in shards
            )
            == 4
        )


def test_write_shards_shuffles_texts_only_once(
    spark, as_if_large, tmp_path, monkeypatch, capsys
):
    docs_df = from_texts(spark, [f"text {i}" for i in range(100)])
    plan_df = materialize(sharding.plan_shards(docs_df, SHARD_DIMENSIONS, 4))
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    write_and_verify_shards(docs_df, plan_df, tmp_path / "shards")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    payload_shuffles = [
        columns
        for columns in exchange_inputs
        if set(re.findall(r"(\w+)#", columns)) - set(plan_df.columns)
    ]
    assert len(payload_shuffles) == 1


@pytest.mark.parametrize(
    "ids", [range(400), [None] * 400], ids=["equal texts", "equal rows"]
)
def test_duplicates_in_one_shard_are_split_across_write_tasks(
    spark, as_if_large, tmp_path, ids
):
    docs_df = documents(
        spark,
        edge_case_documents() + [(doc_id, "same", "en", "hot", 4) for doc_id in ids],
    )
    rows_per_file = write_and_verify_shards(
        docs_df, sharding.plan_shards(docs_df, SHARD_DIMENSIONS, 1), tmp_path / "shards"
    )
    assert max(map(len, rows_per_file)) < 120


def test_writes_subset_of_shards_from_saved_plan(spark, odd_docs, tmp_path):
    sharding.plan_shards(
        odd_docs, SHARD_DIMENSIONS, 4, "rows", cell_bits=3
    ).write.parquet(str(tmp_path / "plan"))
    plan_df = spark.read.parquet(str(tmp_path / "plan")).filter("shard in (1, 3)")
    assert write_and_verify_shards(
        odd_docs.repartition(5), plan_df, tmp_path / "shards"
    )


def test_atomic_type_dimensions_are_written_as_planned_regardless_of_timezone(
    spark, tmp_path, monkeypatch
):
    expressions = {
        "real": "float(if(doc_id = 1, 'NaN', string(doc_id / 7)))",
        "exact": "cast(doc_id / 7 as decimal(30, 12))",
        "day": "date_from_unix_date(doc_id)",
        "time": "timestamp_micros(1762050600000000 + doc_id * 300000001)",
        "span": "make_dt_interval(0, 0, 0, doc_id)",
        "bytes": "unhex(hex(doc_id * 4))",
        "flag": "doc_id % 2 = 0",
    }
    columns = {
        name: when(col("doc_id") % 9 > 0, F.expr(expr))
        for name, expr in expressions.items()
    }
    docs_df = from_texts(spark, ["text"] * 60).withColumns(columns)
    plan_df = sharding.plan_shards(docs_df, list(expressions), 4)
    monkeypatch.setenv("TZ", "JST-9")
    time.tzset()
    try:
        assert write_and_verify_shards(docs_df, plan_df, tmp_path / "shards")
    finally:
        monkeypatch.undo()
        time.tzset()


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_query_result_matches_written_shards(spark, tmp_path, monkeypatch, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "scratch_path", lambda _, label: str(tmp_path / label))
    actual = queries.hilbert_shards(spark, str(tmp_path)).collect()

    written = [
        (
            int(file.parent.name.removeprefix("shard=")),
            row["slot"],
            row["doc_id"],
            (row["text"] or "").encode(),
        )
        for file in tmp_path.glob("shards/shard=*/*.parquet")
        for row in pyarrow.parquet.ParquetFile(file).read().to_pylist()
    ]
    assert Counter(row[2:] for row in written) == Counter(
        (row[0], (row[1] or "").encode()) for row in rows
    )
    expected = Counter(
        (*key, len(content) + 1, zlib.crc32(content)) for *key, content in written
    )
    assert (
        Counter(
            (row.shard, row.slot, row.doc_id, row.size, row.text_crc32)
            for row in actual
        )
        == expected
    )


@pytest.mark.parametrize("copies", [0, 20], ids=["odd", "often repeated"])
def test_query_reads_back_planned_assignments_without_shuffle(
    spark, as_if_large, tmp_path, capsys, copies
):
    data_dir = write_corpus(
        tmp_path,
        documents=edge_case_documents() + [(None, "same", "en", "hot", 4)] * copies,
    )
    actual_df = queries.hilbert_shards(spark, data_dir)
    plan_df = sharding.plan_shards(
        read_corpus_table(spark, data_dir, "documents"),
        SHARD_DIMENSIONS,
        queries.SHARDS,
    )

    columns = ["size", "text_crc32", "shard", "slot", "curve_index"]
    assert Counter(actual_df.select("doc_id", *columns).collect()) == Counter(
        plan_df.select("key.doc_id", *columns).collect()
    )
    assert actual_df.schema["curve_index"] == plan_df.schema["curve_index"]
    actual_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_curve_index_is_not_written_by_default(spark, odd_docs, tmp_path):
    sharding.write_shards(
        odd_docs,
        sharding.plan_shards(odd_docs, SHARD_DIMENSIONS, 2),
        str(tmp_path / "shards"),
    )
    assert "curve_index" not in spark.read.parquet(str(tmp_path / "shards")).columns
