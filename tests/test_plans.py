"""Tests for the physical plan properties that determine whether queries scale to large data."""

from __future__ import annotations

import re

import pytest

from changefeed.catalog import get_queries
from changefeed.model import BY_WIKI
from changefeed.plans.dashboard.lists import get_latest_batch
from changefeed.plans.messages.codec import payload_may_contain
from changefeed.plans.messages.stored import read_valid_events
from changefeed.session import session_settings
from changefeed.sources.batch_table import BatchTable
from tests.building import at, make_df
from tests.comparing import assert_same, run_reference_sql

QUERIES = get_queries()


@pytest.fixture
def plan_of(spark, awkward_data, capsys):
    """Return a function that runs a named query and returns its final adaptive plan."""

    def get_final_plan(name):
        result_df = QUERIES[name](spark, awkward_data)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.rpartition("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "window_count_by_family",
        "activity_by_dimension",
        "throughput_moving_average",
        "wiki_activity_trend",
        "wiki_rank_movers",
        "duplicate_message_audit",
        "lookup_coverage",
        "editor_sessions",
        "approx_hot_pages",
    ],
)
def test_log_is_scanned_and_parsed_once(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"FileScan parquet \[[^\]]*payload", plan)) == 1
    assert plan.count("from_json(") == 1
    assert "StructField(comment" not in plan


def test_ingest_parses_each_line_once_without_shuffle(spark, awkward_data, capsys):
    QUERIES["encode_messages"](spark, awkward_data).explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


def test_family_counts_use_broadcast_join_and_partial_aggregation(plan_of):
    plan = plan_of("window_count_by_family")
    assert re.search(
        r"(?s)Exchange hashpartitioning\(window.*partial_count.*BroadcastHashJoin", plan
    )


def test_lookup_above_broadcast_threshold_uses_shuffle_join(plan_of, as_if_large):
    assert "Broadcast" not in plan_of("enrich_events")


@pytest.mark.parametrize(
    "name",
    [
        "contested_pages",
        "history_version_audit",
        "activity_summary_as_of",
        "enrich_events",
        "stream_sliding_counts",
    ],
)
def test_key_splitting_and_salting_preserve_results(
    spark, as_if_large, awkward_data, name
):
    assert_same(
        QUERIES[name](spark, awkward_data).toArrow(),
        run_reference_sql(name, awkward_data),
    )


def test_version_audit_shuffles_and_sorts_histories_once(plan_of):
    plan = plan_of("history_version_audit")
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*batch_written_at", plan)


def test_version_audit_range_partitions_hot_keys_and_shuffles_other_keys_once(
    plan_of, as_if_large
):
    regular_key_plan, _, hot_key_plan = (
        plan_of("history_version_audit")
        .partition("Union\n")[2]
        .partition("\n      +- ")
    )
    assert regular_key_plan.count("Exchange hashpartitioning") == 1
    assert "Exchange rangepartitioning" in hot_key_plan


def test_report_scans_and_shuffles_each_file_once(plan_of):
    plan = plan_of("report_lists")
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["export_id"]
    assert len(re.findall(r"FileScan parquet \[[^\]]*export_id", plan)) == 1
    assert "posexplode" not in plan


def test_top_n_queries_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject(limit=15" in plan_of("top_wikis")
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_pages_per_wiki"))


@pytest.mark.parametrize(
    "name", ["encode_messages", "message_contract_audit", "report_labels"]
)
def test_codegen_method_size_is_below_jit_limit(spark, awkward_data, capsys, name):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        QUERIES[name](spark, awkward_data).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_payload_prefilter_runs_before_json_parsing(spark, awkward_data, capsys):
    read_valid_events(spark, awkward_data, "comment").filter(
        payload_may_contain("renamed")
    ).explain()
    assert "renamed" in capsys.readouterr().out.partition("from_json(")[2]


def test_get_latest_batch_skips_older_files(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), BY_WIKI.schema)
    for minute, row_count in ((1, 500), (2, 3)):
        rows = [(at("10:00"), None, "a", 1, at(f"10:0{minute}"))] * row_count
        table.append(make_df(spark, BY_WIKI.schema, rows), f"minute-{minute}")
    latest_df = get_latest_batch(table.read())
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        latest_df.collect()
    scan = latest_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 3
