"""Schemas and reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema, ignoring any extra columns in the files."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
