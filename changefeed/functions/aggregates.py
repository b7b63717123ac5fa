"""Shared aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if


def edit_count() -> Column:
    """Count the events in a group. Despite the name, this includes all event types."""
    return count("*").alias("edit_count")


def bot_edit_count() -> Column:
    """Count the events in a group that have the bot flag set."""
    return count_if("bot").alias("bot_edit_count")


def sum_columns(*col_names: str) -> list[Column]:
    """Sum each column under its original name, to roll up finer-grained counts."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]
