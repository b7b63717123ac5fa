"""Exact percentiles per group, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from changefeed.operators.sequences import with_running_aggregates


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute a frequency distribution with one row per group and distinct value.

    ``copies`` counts the rows with that value, ``copies_before`` counts those with a lower value (null if none), and
    ``copies_overall`` counts all rows in the group.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    return with_running_aggregates(histogram, keys, [value_col], F.sum, "copies")


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate the output of :func:`compute_distribution` to the nearest-rank percentile at ``percent``."""
    is_within_rank = (
        coalesce("copies_before", lit(0)) * 100 < col("copies_overall") * percent
    )
    return F.max(when(is_within_rank, col(value_col)))
