"""Combine multiple series in one table, with each row labelled by ``series`` and ``name`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from changefeed.model import Histories, Series
from changefeed.operators.stacking import union_by_name

OVERALL_NAME = "all"


def series_label_columns(series: Series) -> list[Column]:
    """Return the ``series`` and ``name`` label columns, where ``name`` is the wiki, the family or ``all``."""
    name = col(series.name_column) if series.name_column else lit(OVERALL_NAME)
    return [lit(series.name).alias("series"), name.alias("name")]


def union_series(tables: Histories) -> DataFrame:
    """Union the per-series tables, prepending the columns from :func:`series_label_columns`."""
    return union_by_name(
        df.select(*series_label_columns(series), "*").drop(*series.name_columns)
        for series, df in tables.items()
    )


def select_series(combined_df: DataFrame, series: Series) -> DataFrame:
    """Filter a combined table to one series and select whichever of that series' columns are present."""
    series_df = combined_df.filter(col("series") == series.name).withColumnRenamed(
        "name", series.name_column or "name"
    )
    return series_df.select(
        *(name for name in series.columns if name in series_df.columns)
    )
