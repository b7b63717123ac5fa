"""Attach results to rows that may have null or duplicate ids and arbitrary column names.

Operators that sort or group work on narrow rows identified by :func:`row_key`. The text is shuffled only once, when
:func:`fetch_rows` joins the selected keys back to the full rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, xxhash64

from changefeed.functions.evaluation import once


def row_key() -> Column:
    """Build the ``key`` column from ``doc_id`` and a hash of the whole row. Only exact duplicates share a key."""
    return struct("doc_id", xxhash64(to_json(struct("*"))).alias("content")).alias(
        "key"
    )


def fetch_rows(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Join ``selected_keys`` to ``docs`` on ``key``, adding the matching document as the struct column ``row``."""
    # A materialized key is nullable. An implicit cast in the join would shuffle the text a second time.
    key = row_key().cast(selected_keys.schema["key"].dataType).alias("key")
    deduplicated_docs = docs.select(key, struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return selected_keys.join(deduplicated_docs, "key")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any columns with the same names."""
    temp_name = f"record_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_name, once(struct_col))
    return with_struct.withColumns(
        {
            field: col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)
