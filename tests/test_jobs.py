"""Tests for the batch jobs that publish files and for the end-to-end pipeline."""

from __future__ import annotations

import dataclasses
import json
from datetime import timezone
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from changefeed.jobs import export, maintenance
from changefeed.jobs.end_to_end import run_feed_to_dashboard
from changefeed.jobs.ledger import ProgressLedger
from changefeed.jobs.recovery import DeadLetterReplay
from changefeed.jobs.report import publish_reports
from changefeed.model import BY_FAMILY, BY_WIKI, FEED_SCHEMA, LOOKUP_SCHEMA, THROUGHPUT
from changefeed.plans.history.current import current_rows
from changefeed.sources.feed import FeedCapture
from changefeed.sources.snapshots import read_export_files, read_fallback_files
from changefeed.sources.tables import read_histories
from changefeed.streaming.runner import BACKFILL
from tests.building import (
    at,
    data_line,
    events,
    with_task_failure,
    read_folder_files,
    make_df,
    histories,
    message,
    records,
)
from tests.comparing import collect_sorted_rows

THROUGHPUT_ROWS = [
    (at("10:00"), None, 16, None, at("10:01:00.600")),
    (at("09:55"), at("10:00"), 3, 1, at("10:00")),
]
WIKI_ROWS = [
    (at("10:00"), at("10:05"), name, 2, at("10:01"))
    for name in ("", " padded ", 'a,"b"')
]


def read_json_lines(folder):
    return [
        json.loads(line)
        for file in folder.glob("part-*")
        for line in file.read_text().splitlines()
    ]


def test_export_writes_three_named_files_with_minimal_quoting(spark, tmp_path):
    limits = {THROUGHPUT: 1, BY_WIKI: 25, BY_FAMILY: 25}
    assert (
        export.export_snapshots(
            spark, histories(spark, THROUGHPUT_ROWS, WIKI_ROWS), str(tmp_path), limits
        )
        == 1
    )
    window = "2025-03-09T10:00:00,2025-03-09T10:05:00"
    assert {
        name: content.decode().splitlines()
        for name, content in read_folder_files(tmp_path).items()
    } == {
        "1/throughput_latest.csv": [
            ",".join(THROUGHPUT.columns),
            "2025-03-09T10:00:00,,16,,2025-03-09T10:01:00.6",
        ],
        "1/by_wiki_latest.csv": [
            ",".join(BY_WIKI.columns),
            *(
                f"{window},{cell},2,2025-03-09T10:01:00"
                for cell in ('""', " padded ", '"a,""b"""')
            ),
        ],
        "1/project_family_latest.csv": [",".join(BY_FAMILY.columns)],
    }


def test_failed_export_preserves_previous_export(spark, tmp_path):
    tables = histories(spark, THROUGHPUT_ROWS, WIKI_ROWS)
    export.export_snapshots(spark, tables, str(tmp_path))
    files_before = read_folder_files(tmp_path)
    with pytest.raises(PySparkException):
        export.export_snapshots(
            spark,
            {**tables, BY_WIKI: with_task_failure(tables[BY_WIKI])},
            str(tmp_path),
        )
    assert read_folder_files(tmp_path) == files_before
    assert export.export_snapshots(spark, tables, str(tmp_path)) == 2


def test_failed_dump_preserves_previous_dump(spark, tmp_path):
    history = make_df(spark, BY_WIKI.schema, WIKI_ROWS)
    export.dump_history(history.limit(1), BY_WIKI, str(tmp_path))
    export.dump_history(history, BY_WIKI, str(tmp_path))
    with pytest.raises(PySparkException):
        export.dump_history(with_task_failure(history), BY_WIKI, str(tmp_path))
    assert collect_sorted_rows(
        export.read_dump(spark, BY_WIKI, str(tmp_path)), "wiki"
    ) == collect_sorted_rows(history, "wiki")


def test_report_publishes_full_dashboard_and_per_series_views(spark, tmp_path):
    exports = tmp_path / "exports"
    samples = tmp_path / "samples"
    for folder in (exports / "7", samples):
        folder.mkdir(parents=True)
    (exports / "7" / "throughput_latest.csv").write_text(
        "window_start,edit_count,bot_edit_count\nB,4,4\nA,16,1\n"
    )
    (samples / "by_wiki_sample.csv").write_text(
        "wiki,edit_count,batch_written_at\nold,9,1\nlow,1,2\nhigh,5,2\n"
    )
    publish_reports(
        read_export_files(spark, str(exports)),
        read_fallback_files(spark, str(samples)),
        str(tmp_path / "report"),
        exports_folder=str(exports),
        generated_at=at("12:00").replace(tzinfo=timezone.utc),
    )

    (document,) = read_json_lines(tmp_path / "report" / "1" / "view=dashboard")
    assert (document["generated_at"], document["data_dir"]) == (
        "2025-03-09T12:00:00.000Z",
        f"{exports}/7",
    )
    assert [entry["human_edit_count"] for entry in document["throughput"]] == [15, 0]
    assert [entry["wiki"] for entry in document["by_wiki"]] == ["high", "low"]
    assert document["project_family"] == []
    assert list(document["summary"].values()) == [
        "A",
        None,
        "2",
        16,
        1,
        15,
        6.3,
        "high",
        5,
        None,
        0,
    ]
    assert [source["using_fallback"] for source in document["sources"].values()] == [
        False,
        True,
        False,
    ]
    missing_source = {
        "path": f"{exports}/7/project_family_latest.csv",
        "updated_at": None,
        "using_fallback": False,
    }
    assert document["sources"]["project_family"] == missing_source
    for name, source in document["sources"].items():
        series_view = read_json_lines(tmp_path / "report" / "1" / f"view={name}")
        assert series_view == [
            {"export_id": 7, "rows": document[name], "source": source}
        ]
    freshness = {"ok": True} | {
        name: document[name] for name in ("generated_at", "data_dir", "sources")
    }
    assert read_json_lines(tmp_path / "report" / "1" / "view=freshness") == [freshness]


def test_refresh_uses_export_with_latest_snapshot_without_fallback_to_older_exports(
    answer,
):
    def make_file_row(export_id, name, modified_at):
        return (
            f"exports/{export_id}/{name}",
            export_id,
            name,
            modified_at,
            f"edit_count\n{export_id}",
        )

    files = [
        make_file_row(1, "throughput_latest.csv", at("10:00", day=1)),
        make_file_row(2, "throughput_latest.csv", at("10:00", day=1)),
        make_file_row(3, "throughput_latest.csv", at("23:00", day=1)),
        make_file_row(3, "by_wiki_latest.csv", at("00:00", day=2)),
        make_file_row(0, "by_wiki_latest.csv", at("00:00:00.000001", day=2)),
        make_file_row(9, "by_wiki_latest.csv.tmp", at("10:00", day=3)),
    ]
    assert [
        (*row[:3], *row[4:])
        for row in answer("dashboard_refresh_job", snapshot_files=files)
    ] == [
        (1, "by_wiki", 2, None, False, 0, 0),
        (1, "project_family", 2, None, False, 0, 0),
        (1, "throughput", 2, at("10:00", day=1), False, 1, 2),
        (2, "by_wiki", 0, at("00:00:00.000001", day=2), False, 1, 0),
        (2, "project_family", 0, None, False, 0, 0),
        (2, "throughput", 0, None, False, 0, 0),
    ]


def test_dead_letters_are_recovered_exactly_once_after_interrupted_replay(
    spark, warehouse, tmp_path, monkeypatch
):
    maintenance.load_histories(
        warehouse, histories(spark, [(at("10:00"), at("10:05"), 4, 1, at("10:01"))])
    )
    unrecoverable = [
        message(schema_version="2.0", wiki=""),
        message(schema_version="2.00"),
        b"\xff",
    ]
    dead_letters = records(
        spark, [*[message(schema_version="2.0", bot=True)] * 2, *unrecoverable]
    )
    tables = {series: warehouse.table(series) for series in (THROUGHPUT, BY_WIKI)}
    replay = DeadLetterReplay(spark, tables, str(tmp_path / "replays"))
    replay_args = dead_letters, make_df(spark, LOOKUP_SCHEMA, []), ["1.0", "2.0"]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(
            tables[BY_WIKI], "append", Mock(side_effect=OSError("failed on purpose"))
        )
        replay.run(*replay_args)
    assert all(df.isEmpty() for df in replay.run(*replay_args).values())
    assert collect_sorted_rows(
        tables[THROUGHPUT].read(), "edit_count", "bot_edit_count"
    ) == [(4, 1), (6, 3)]
    assert collect_sorted_rows(tables[BY_WIKI].read(), "edit_count") == [(2,)]
    rejection_reasons = ["no_wiki", "bad_version", "malformed"]
    assert collect_sorted_rows(replay.remaining(), "payload", "verdict") == sorted(
        zip(unrecoverable, rejection_reasons)
    )


def test_ledger_records_each_batch_exactly_once_after_interrupted_run(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_event_line(time):
        return data_line({"meta": {"dt": f"2025-03-09T{time}Z"}})

    arrivals = [("02:59", make_event_line("02:55:00"))] * 2 + [
        ("03:00", make_event_line(time)) for time in ("02:44:59", "02:56:00", "soon")
    ]
    lines = make_df(
        spark,
        FEED_SCHEMA,
        [(line_id, 1, at(time), line) for line_id, (time, line) in enumerate(arrivals)],
    )
    lookup = make_df(spark, LOOKUP_SCHEMA, [])
    settings = dataclasses.replace(BACKFILL, state_partitions=2)
    ledger = ProgressLedger(warehouse, str(tmp_path / "ledger"), settings=settings)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(ledger, "_record", Mock(side_effect=OSError("failed on purpose")))
        ledger.catch_up(lines, lookup)
    ledger.catch_up(lines, lookup)
    ledger.catch_up(
        lines.union(make_df(spark, FEED_SCHEMA, [(9, 1, at("09:30"), b":ok")])), lookup
    )
    assert collect_sorted_rows(ledger.read()) == [
        (at("00:00"), 2, 2, 2, 0, 0, 2, 1, 1, 1),
        (at("03:00"), 3, 3, 5, 1, 1, 1, 1, 1, 1),
        (at("09:00"), 1, 0, 5, 0, 0, 0, 0, 0, 0),
    ]


def test_history_compaction_is_idempotent(spark, awkward_data, tmp_path):
    first_pass = maintenance.compact(
        spark, read_histories(spark, awkward_data), str(tmp_path)
    )
    second_pass = maintenance.compact(
        spark, read_histories(spark, str(tmp_path / "1")), str(tmp_path)
    )
    for series in first_pass:
        assert collect_sorted_rows(
            second_pass[series], *series.columns
        ) == collect_sorted_rows(first_pass[series], *series.columns)


def test_backfill_appends_only_corrections_despite_clock_skew(spark, warehouse):
    existing_rows = [
        (at("10:00"), at("10:05"), wiki, 1, at("10:01")) for wiki in ("right", "short")
    ]
    maintenance.load_histories(warehouse, histories(spark, by_wiki=existing_rows))
    tables = {series: warehouse.table(series) for series in (THROUGHPUT, BY_WIKI)}
    events_df = events(
        spark,
        [
            message(wiki=wiki, bot=wiki == "lost")
            for wiki in ("right", "short", "short", "lost")
        ],
    )
    skewed_now = at("00:00").replace(tzinfo=timezone.utc)

    corrections = maintenance.backfill(tables, events_df, now=skewed_now)
    assert collect_sorted_rows(
        corrections[BY_WIKI], "wiki", "stored_count", "edit_count"
    ) == [("lost", 0, 1), ("short", 1, 2)]
    assert all(df.isEmpty() for df in maintenance.backfill(tables, events_df).values())

    history = tables[BY_WIKI].read()
    assert collect_sorted_rows(
        current_rows(history, BY_WIKI), "wiki", "edit_count"
    ) == [("lost", 1), ("right", 1), ("short", 2)]
    assert set(existing_rows) < set(collect_sorted_rows(history))
    assert history.count() == 4
    assert collect_sorted_rows(
        tables[THROUGHPUT].read(), "edit_count", "bot_edit_count"
    ) == [(4, 1)]


def test_pipeline_preserves_names_and_counts_only_new_lines_on_rerun(
    spark, warehouse, tmp_path
):
    wiki, family = ' a,"b"\n ', "Maps, Charts"
    lookup = make_df(spark, LOOKUP_SCHEMA, [(wiki, family, None, None)])
    line = data_line({"meta": {"domain": wiki, "dt": "2025-03-09T10:00:00Z"}})
    (tmp_path / "feed").mkdir()

    def run_and_collect_summary():
        feed = FeedCapture(str(tmp_path / "feed"), "text")
        report = run_feed_to_dashboard(feed, lookup, warehouse, str(tmp_path / "out"))
        return collect_sorted_rows(
            report.select("summary.*"),
            "latest_edit_count",
            "top_wiki",
            "top_project_family",
        )

    (tmp_path / "feed" / "first.sse").write_bytes(line)
    assert run_and_collect_summary() == run_and_collect_summary() == [(1, wiki, family)]
    (tmp_path / "feed" / "second.sse").write_bytes(line)
    assert run_and_collect_summary() == [(2, wiki, family)]
