"""Rankings and totals of the current per-wiki counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    try_divide,
)

from changefeed.functions.aggregates import sum_columns
from changefeed.functions.times import DAY, HOUR, period_start
from changefeed.model import BY_FAMILY, BY_WIKI, Series
from changefeed.operators.ranking import top_n_per_group
from changefeed.operators.stacking import union_by_name
from changefeed.plans.history.current import current_rows
from changefeed.plans.messages.enrichment import enrich

_GRAINS = {"hour": HOUR, "day": DAY}


def get_top_wikis_per_window(wiki_history: DataFrame, limit: int = 15) -> DataFrame:
    """Return each window's top wikis by edit count, with their share of the window's total."""
    current_counts = current_rows(wiki_history, BY_WIKI)
    window_totals = current_counts.groupBy("window_start").agg(
        F.sum("edit_count").alias("total")
    )
    return (
        top_n_per_group(
            current_counts, ["window_start"], [desc("edit_count"), "wiki"], limit
        )
        .join(window_totals, "window_start")
        .select(
            "window_start",
            "position",
            "wiki",
            "edit_count",
            try_divide("edit_count", "total").alias("share"),
        )
    )


def compute_period_totals(wiki_history: DataFrame) -> DataFrame:
    """Compute each wiki's hourly and daily totals and peak window, breaking ties by the earliest window."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("hour_start", duration).alias("period_start"),
        )
        for grain, duration in _GRAINS.items()
    ]
    peak = F.min(struct(bitwise_not("edit_count"), "window_start", "edit_count"))
    return (
        current_rows(wiki_history, BY_WIKI)
        .groupBy(period_start("window_start", HOUR).alias("hour_start"), "wiki")
        .agg(
            *sum_columns("edit_count"),
            count("*").alias("window_count"),
            peak.alias("peak"),
        )
        .select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "wiki")
        .agg(
            *sum_columns("edit_count", "window_count"),
            F.min("peak")["edit_count"].alias("peak_count"),
            F.min("peak")["window_start"].alias("peak_window_start"),
        )
    )


def recompute_family_counts(
    wiki_history: DataFrame, family_history: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Recompute family counts from the per-wiki counts using ``lookup`` and compare them with the stored counts."""
    recomputed = enrich(current_rows(wiki_history, BY_WIKI), lookup).withColumnRenamed(
        "edit_count", "restated_count"
    )
    stored = current_rows(family_history, BY_FAMILY).withColumnRenamed(
        "edit_count", "stored_count"
    )
    return (
        union_by_name([recomputed, stored])
        .groupBy(*BY_FAMILY.key)
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("stored_count", "restated_count")
            )
        )
        .withColumn("difference", col("restated_count") - col("stored_count"))
    )


def corrections(history: DataFrame, recomputed: DataFrame, series: Series) -> DataFrame:
    """Return the ``recomputed`` rows whose count differs from the current ``stored_count`` (0 for missing keys)."""
    stored = current_rows(history, series).select(
        *series.key, col("edit_count").alias("stored_count")
    )
    return (
        recomputed.join(stored, list(series.key), "left")
        .fillna({"stored_count": 0})
        .filter(col("edit_count") != col("stored_count"))
    )
