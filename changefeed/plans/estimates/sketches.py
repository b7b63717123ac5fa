"""Approximate distinct counts, quantiles and frequent pages. Only the sketches built by each task are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    instr,
    lit,
    percentile_approx,
    spark_partition_id,
    substr,
    substring_index,
    unhex,
)

from changefeed.functions.aggregates import edit_count, sum_columns
from changefeed.functions.text import is_non_empty
from changefeed.functions.times import HOUR, period_start, utc_day
from changefeed.plans.messages.delays import LAG_PERCENTILES, lag_ms
from changefeed.plans.messages.enrichment import enrich
from changefeed.plans.messages.validation import is_human_editor

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_HLL_BITS = 14

# Accuracy for percentile_approx: the maximum rank error is the number of values divided by this.
_QUANTILE_ACCURACY = 2000

# Number of intermediate groups that per-task frequent-page sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def estimate_active_editors(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the exact human event count and approximate distinct editor count per hour and project family."""
    editor_estimate = hll_sketch_estimate(hll_sketch_agg("user", _HLL_BITS))
    return (
        enrich(events.filter(is_human_editor()), lookup)
        .groupBy(period_start("event_ts", HOUR).alias("hour_start"), "project_family")
        .agg(edit_count(), editor_estimate.alias("editor_estimate"))
    )


def build_hourly_page_sketches(events: DataFrame) -> DataFrame:
    """Return the page event count and a mergeable HyperLogLog sketch of page titles per hour and wiki."""
    return (
        events.filter(is_non_empty("title"))
        .groupBy(period_start("event_ts", HOUR).alias("hour_start"), "wiki")
        .agg(edit_count(), hll_sketch_agg("title", _HLL_BITS).alias("page_sketch"))
    )


def estimate_distinct_pages(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate each wiki's daily and all-time (``all``) distinct pages from :func:`build_hourly_page_sketches`."""
    periods = array(utc_day("hour_start").cast("string"), lit("all"))
    return (
        hourly_sketches.withColumn("period", explode(periods))
        .groupBy("wiki", "period")
        .agg(
            *sum_columns("edit_count"),
            hll_sketch_estimate(hll_union_agg("page_sketch")).alias("page_estimate"),
        )
    )


def estimate_lag_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median and tail ingestion lag per wiki. Results are observed values, never interpolated."""
    quantiles = percentile_approx(
        lag_ms(), [percent / 100 for percent in LAG_PERCENTILES], _QUANTILE_ACCURACY
    )
    lag_columns = [
        col("lags")[index].alias(f"p{percent}_lag_ms")
        for index, percent in enumerate(LAG_PERCENTILES)
    ]
    wiki_stats = events.groupBy("wiki").agg(
        count("*").alias("event_count"), quantiles.alias("lags")
    )
    return wiki_stats.select("wiki", "event_count", *lag_columns)


def find_frequent_pages(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find pages with at least ``min_share`` of all page events in a single pass, using a frequent-items sketch.

    The sketch never underestimates, so there are no false negatives. With 10 / ``min_share`` counters it overestimates
    by less than a third of that share, which bounds how far below the threshold a false positive can be.
    """
    max_items = lit(math.ceil(10 / min_share))
    # The sketch needs a string key. A hex-encoded wiki contains no colon, so the first colon is always the delimiter.
    page_key = concat(F.hex("wiki"), lit(":"), "title")
    wiki = unhex(substring_index("item", ":", 1)).cast("string")
    title = substr("item", instr("item", ":") + 1)
    partial_sketch = call_function("approx_top_k_accumulate", page_key, max_items)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_items)
    return (
        events.filter(is_non_empty("title"))
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), edit_count())
        # Group by a constant so that empty input, which has no sketches to merge, produces no rows.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("edit_count").alias("total_events"))
        .select(
            inline(call_function("approx_top_k_estimate", col("sketch"), max_items)),
            "total_events",
        )
        .filter(col("count") / col("total_events") >= min_share)
        .select(
            wiki.alias("wiki"),
            title.alias("title"),
            col("count").alias("edit_estimate"),
            "total_events",
        )
    )
