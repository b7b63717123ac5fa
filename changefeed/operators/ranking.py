"""Top-N selection and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, row_number

Order = Sequence[Column | str]


def descending(*columns: str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [desc(column) for column in columns]


def first_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based ``position`` as the first column.

    Each task keeps only its local top rows, which avoids a full sort. Only the selected rows are numbered.
    """
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``limit`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def rows_at_maximum(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` equals its maximum. The filter is pushed down to Parquet scans."""
    return df.filter(col(column) == df.select(F.max(column)).scalar())


def with_count_rank(
    df: DataFrame, keys: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a higher ``count_col``.

    Only the distinct counts of a group are sorted. Counts that sum to n have at most sqrt(2n) distinct values, so
    the sort stays small even for large groups.
    """
    higher_counts = (
        Window.partitionBy(*keys)
        .orderBy(desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        df.groupBy(*keys, count_col)
        .agg(count("*").alias("tied_rows"))
        .select(
            *keys,
            count_col,
            (coalesce(F.sum("tied_rows").over(higher_counts), lit(0)) + 1)
            .cast("int")
            .alias(rank_col),
        )
    )
    return df.join(ranks, [*keys, count_col])
