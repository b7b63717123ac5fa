"""Compare estimates with exact results on the test datasets and synthetic data large enough to make sketches lossy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, timestamp_seconds, xxhash64

from changefeed.plans.estimates import queries, sketches
from tests.comparing import collect_sorted_rows, run_reference_sql


def assert_distinct_counts(actual, values_by_key):
    assert sorted(row[:2] for row in actual) == sorted(values_by_key)
    for *key, count, estimate in actual:
        values = values_by_key[tuple(key)]
        assert count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def assert_hot_pages(actual, counts):
    total = sum(counts.values())
    assert {page for page, count in counts.items() if count * 1000 >= total} <= {
        row[:2] for row in actual
    }
    for wiki, title, estimate, reported_total in actual:
        assert reported_total == total
        assert counts[wiki, title] * 2000 >= total
        assert abs(estimate - counts[wiki, title]) * 2000 <= total


def test_active_editors(spark, any_data):
    editors = defaultdict(list)
    enriched = collect_sorted_rows(
        run_reference_sql("enriched_events", any_data),
        "event_ts",
        "project_family",
        "user",
        "bot",
    )
    for time, family, user, bot in enriched:
        if user and not bot:
            editors[time.replace(minute=0, second=0, microsecond=0), family].append(
                user
            )
    assert_distinct_counts(
        collect_sorted_rows(queries.approx_active_editors(spark, any_data)), editors
    )


def test_page_reach(spark, any_data):
    titles = defaultdict(list)
    for time, wiki, title in collect_sorted_rows(
        run_reference_sql("valid_events", any_data), "event_ts", "wiki", "title"
    ):
        if title:
            titles[wiki, "all"].append(title)
            titles[wiki, str(time.date())].append(title)
    assert_distinct_counts(
        collect_sorted_rows(queries.approx_page_reach_rollup(spark, any_data)), titles
    )


def test_lag_quantiles(spark, any_data):
    lags = defaultdict(list)
    for wiki, lag in collect_sorted_rows(
        run_reference_sql("valid_events", any_data), "wiki", "lag_ms"
    ):
        lags[wiki].append(lag)
    actual = collect_sorted_rows(queries.approx_lag_quantiles(spark, any_data))
    assert [row[:2] for row in actual] == [
        (wiki, len(values)) for wiki, values in lags.items()
    ]
    for wiki, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in lags[wiki][max(min_rank, 1) - 1 : max_rank]


def test_hot_pages(spark, any_data):
    counts = Counter(
        page
        for page in collect_sorted_rows(
            run_reference_sql("valid_events", any_data), "wiki", "title"
        )
        if page[1]
    )
    assert_hot_pages(
        collect_sorted_rows(queries.approx_hot_pages(spark, any_data)), counts
    )


@pytest.fixture
def many_pages(spark):
    """Generate two days of skewed events with a page cardinality far above sketch capacity."""
    page = floor(F.pow(lit(1e8), pmod(xxhash64("id"), lit(10**9)) / 1e9))
    time = timestamp_seconds(col("id") % (2 * 86400))
    columns = {"wiki": lit("a"), "title": page.cast("string"), "event_ts": time}
    return spark.range(0, 400_000, 1, 4).withColumns(columns)


def test_hot_pages_when_cardinality_exceeds_sketch_capacity(many_pages):
    counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(many_pages.groupBy("wiki", "title").count())
    }
    assert len(counts) > 100_000
    assert_hot_pages(
        collect_sorted_rows(sketches.find_frequent_pages(many_pages)), counts
    )


def test_page_reach_is_within_tolerance_at_high_cardinality(many_pages):
    reach = (
        sketches.estimate_distinct_pages(
            sketches.build_hourly_page_sketches(many_pages)
        )
        .filter("period = 'all'")
        .first()
    )
    assert reach.page_estimate == pytest.approx(
        many_pages.select("title").distinct().count(), rel=0.05
    )
