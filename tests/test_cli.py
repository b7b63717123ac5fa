"""Tests for the CLI, run against the edge-case tables."""

from __future__ import annotations

import signal
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

from changefeed.cli import build_parser, options
from changefeed.cli.commands import COMMANDS
from changefeed.cli.stopping import run_until_interrupted
from changefeed.model import BY_FAMILY, BY_WIKI
from changefeed.sources.message_log import FolderLog, KafkaLog
from changefeed.sources.tables import read_histories, table_path
from changefeed.streaming.counting import ConsolePreview
from changefeed.streaming.runner import StreamSettings
from tests.building import read_folder_files
from tests.comparing import collect_sorted_rows, run_reference_sql


@pytest.fixture
def run(spark, awkward_data, tmp_path, capsys):
    """Provide a runner that expands {location} placeholders, runs a command in the test session and returns stdout."""
    placeholders = {
        name: table_path(awkward_data, name)
        for name in ("feed_lines", "message_log", "wiki_lookup")
    }
    placeholders |= {"data": awkward_data, "out": tmp_path}
    placeholders["warehouse"] = (
        f"--database test_{uuid.uuid4().hex} --location {tmp_path}/warehouse"
    )

    def run_command(command_line):
        args = build_parser().parse_args(command_line.format_map(placeholders).split())
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("name", [command.name for command in COMMANDS])
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert f"usage: changefeed {name}" in capsys.readouterr().out


def test_parses_kafka_url_and_applies_stream_defaults():
    args = build_parser().parse_args(
        "count --log kafka://one:9092,two:9092/edits --lookup l --location w".split()
    )
    settings = options.stream(args)
    assert options.log(args) == KafkaLog("one:9092,two:9092", "edits")
    assert [
        duration.seconds
        for duration in (settings.window, settings.lateness, settings.trigger)
    ] == [300, 600, 30]
    assert settings.start == "latest"


def test_reset_requires_confirmation():
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args("reset --location somewhere".split())


def test_warehouse_lifecycle_from_setup_through_reports_to_reset(run, tmp_path):
    assert "bot_edit_count" in run(
        "setup {warehouse} --load {data} --by-wiki-location {out}/wikis"
    )
    assert "by_wiki: merged" in run("merge-files {warehouse} --file-bytes 1000000")
    assert "export 1" in run(
        "export {warehouse} --output {out}/exports --throughput-rows 2"
    )
    assert (
        len(read_folder_files(tmp_path)["exports/1/throughput_latest.csv"].splitlines())
        == 3
    )
    run("report --exports {out}/exports --output {out}/report")
    run("dump {warehouse} --series project_family --output {out}/dump")
    run("merge --data-dir {data} --output {out}/current")
    run("restate --data-dir {data} --lookup {wiki_lookup} --output {out}/restated")
    for output_dir in ("wikis", "report", "dump", "current", "restated"):
        assert any((tmp_path / output_dir / "1").rglob("part-*"))
    assert "hot.example" in run("status {warehouse}")
    run("reset {warehouse} --yes")
    assert "hot.example" not in run("status {warehouse}")


def test_backfill_recovers_events_skipped_by_starting_at_latest_offset(
    spark, run, awkward_data, tmp_path
):
    run("publish-lookup --lookup {wiki_lookup} --output {out}/lookup")
    run(
        "count --log {message_log} --lookup {out}/lookup {warehouse} --once --state-partitions 2"
    )
    assert "hot.example" not in run("status {warehouse}")
    run("backfill --log {message_log} --lookup {out}/lookup {warehouse}")
    run("compact {warehouse} --output {out}/compact")
    compacted = read_histories(spark, str(tmp_path / "compact" / "1"))
    for series, query_name in (
        (BY_WIKI, "window_count_by_wiki"),
        (BY_FAMILY, "window_count_by_family"),
    ):
        assert collect_sorted_rows(
            compacted[series], *series.columns[:-1]
        ) == collect_sorted_rows(run_reference_sql(query_name, awkward_data))


def test_validate_replay_and_streaming_commands_run_on_sample_log(run, tmp_path):
    run(
        "ingest --feed {feed_lines} --log {out}/log --progress {out}/progress --limit 40"
    )
    stream_args = "--log {out}/log --start earliest --once --state-partitions 2"
    assert "valid" in run("validate --log {out}/log --output {out}/validated")
    run("setup {warehouse}")
    assert "0 raised counts" in run(
        "replay --archive {out}/validated --accept 2.0 --lookup {wiki_lookup} {warehouse}"
    )
    assert "by_wiki, batch 0" in run(
        f"preview {stream_args} --progress {{out}}/preview"
    )
    run(f"stream daily-totals {stream_args} --output {{out}}/daily")
    run(f"sliding {stream_args} --lookup {{wiki_lookup}} --output {{out}}/sliding")
    for output_dir in ("daily", "sliding"):
        assert any((tmp_path / output_dir / "output").rglob("part-*"))


def test_sigint_stops_stream_gracefully(spark, awkward_data, tmp_path):
    log = FolderLog(table_path(awkward_data, "message_log"))
    settings = StreamSettings(start="earliest", state_partitions=2)
    original_handler = signal.getsignal(signal.SIGINT)
    job = ConsolePreview(
        spark,
        log,
        str(tmp_path),
        lambda _: signal.raise_signal(signal.SIGINT),
        settings=settings,
    )
    run_until_interrupted(job)
    assert spark.streams.active == []
    assert signal.getsignal(signal.SIGINT) is original_handler


def test_run_all_succeeds_in_subprocess(awkward_data, tmp_path):
    args = (
        f"--master local[4] --conf spark.sql.shuffle.partitions=2 --conf spark.sql.warehouse.dir={tmp_path}/catalog "
        f"run-all --feed {awkward_data}/feed_lines.parquet --lookup {awkward_data}/wiki_lookup.parquet "
        f"--output {tmp_path}/out"
    )
    command = [sys.executable, "-m", "changefeed", *args.split()]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr
    assert "top_project_family" in result.stdout
    assert "First rows of by_wiki, batch 0" in result.stderr
