"""Document quality labels. A document can have zero or more labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every

from changefeed.operators.skew import join_groups
from changefeed.sources.scratch import materialize


def aggregate_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled ``doc_id``, with ``is_good`` true if every ``quality`` is 1. Nulls are ignored."""
    is_good = every(col("quality") == 1).alias("is_good")
    return labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(is_good)


def get_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``text`` of all documents labelled as good."""
    good_ids = materialize(
        aggregate_quality_labels(labels).filter("is_good").select("doc_id")
    )
    return join_groups(docs.select("doc_id", "text"), good_ids, ["doc_id"])
