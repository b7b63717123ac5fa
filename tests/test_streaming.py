"""Multi-batch streaming job tests. Each ``run`` restarts from the checkpoint, using paths that contain a space."""

from __future__ import annotations

import dataclasses
import itertools
import uuid
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from changefeed.functions.times import MINUTE, utc_now
from changefeed.model import (
    BY_FAMILY,
    BY_WIKI,
    FEED_SCHEMA,
    LOG_SCHEMA,
    LOOKUP_SCHEMA,
    THROUGHPUT,
)
from changefeed.plans.activity.counts import window_counts
from changefeed.plans.feed.lines import extract_feed_events
from changefeed.plans.history.current import all_current_rows
from changefeed.plans.messages.codec import decode
from changefeed.sources.batch_table import BatchTable
from changefeed.sources.feed import FeedCapture
from changefeed.sources.message_log import FolderLog
from changefeed.streaming.archiving import DailyTotals, EventArchive
from changefeed.streaming.counting import (
    ClosedWindows,
    ConsolePreview,
    DistinctChanges,
    SeriesCounts,
    WarehouseCounts,
)
from changefeed.streaming.ingest import FeedIngest, take_first_event_lines
from changefeed.streaming.patterns import NewPageFollowups, PageBursts, WikiSilences
from changefeed.streaming.runner import BACKFILL, StreamSettings
from tests.building import (
    AppendableLog,
    arrow_table,
    at,
    data_line,
    events,
    feed_rows,
    make_df,
    log_rows,
    message,
)
from tests.comparing import collect_sorted_rows

SETTINGS = dataclasses.replace(BACKFILL, state_partitions=2)


@pytest.fixture
def growing(tmp_path):
    return AppendableLog(tmp_path / "a log")


@pytest.fixture
def new_job(spark, growing, tmp_path):
    def build(job_type, settings=SETTINGS, **job_kwargs):
        return job_type(
            spark, growing.log, str(tmp_path / "a job"), settings=settings, **job_kwargs
        )

    return build


@pytest.fixture
def deliver(growing):
    """Append messages to the log and run a job until it has processed them."""

    def run(job, *payloads):
        growing.add(*payloads)
        job.run()

    return run


def drop_last_checkpoint_commit(job):
    """Delete each query's last checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(job.progress).glob("*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture
def saved_state(spark, tmp_path):
    """Read a query's state store through a symlink, since Spark's state reader can't handle spaces in paths."""

    def read(job, query_name, **options):
        symlink = tmp_path / f"state-{uuid.uuid4().hex}"
        symlink.symlink_to(f"{job.progress}/{query_name}")
        return spark.read.format("statestore").load(str(symlink), **options)

    return read


def test_updated_keys_are_appended_until_window_closes(new_job, deliver):
    ticks = (
        at("20:00").replace(tzinfo=timezone.utc) + timedelta(seconds=tick)
        for tick in itertools.count()
    )
    job = new_job(
        SeriesCounts,
        dataclasses.replace(SETTINGS, clock=lambda: next(ticks)),
        series=THROUGHPUT,
    )
    deliver(
        job,
        message("00:01"),
        message("00:04:59.999"),
        message("09:00", schema_version="2.0"),
    )
    deliver(job, message("00:05"), message("00:02"), message("00:23"))
    deliver(job, message("00:03"), message("00:09:59.999"), message("00:10"))

    stored_rows = collect_sorted_rows(
        job.table.read(), "batch_written_at", "window_start", "edit_count"
    )
    assert [
        [row[1:] for row in rows]
        for _, rows in itertools.groupby(stored_rows, key=lambda row: row[0])
    ] == [
        [(at("00:00"), 2)],
        [(at("00:00"), 3), (at("00:05"), 1), (at("00:20"), 1)],
        [(at("00:10"), 1)],
    ]
    assert len(job.table.parts()) == 3


def test_closed_windows_are_evicted_from_state(saved_state, new_job, deliver):
    job = new_job(SeriesCounts, series=BY_WIKI)
    deliver(job, *(message(f"{hour:02}:00") for hour in range(10)))
    assert saved_state(job, "by_wiki").count() == 1


@pytest.mark.parametrize(
    ("job_type", "details"),
    [(SeriesCounts, {"series": BY_WIKI}), (DistinctChanges, {})],
)
def test_batch_replayed_after_crash_is_written_once(
    new_job, deliver, monkeypatch, job_type, details
):
    job = new_job(job_type, **details)
    original_append = BatchTable.append

    def append_and_crash(table, df, batch, **kwargs):
        original_append(table, df, batch, **kwargs)
        raise OSError("crashed on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed on purpose"
    ):
        patch.setattr(BatchTable, "append", append_and_crash)
        deliver(job, message("10:00"), message("10:01"))
    deliver(job, message("10:02"))
    assert job.table.read().count() == 2
    assert collect_sorted_rows(job.read(), "edit_count") == [(3,)]


def test_batch_recovers_from_lost_cache_and_shuffle_files(spark, new_job, deliver):
    def drop_executor_data():
        """Drop shuffle and cached data. Injected as the clock to run between computing and writing a batch."""
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return utc_now()

    job = new_job(
        SeriesCounts,
        dataclasses.replace(SETTINGS, clock=drop_executor_data),
        series=BY_WIKI,
    )
    deliver(job, message(), message())
    deliver(job, message())
    assert collect_sorted_rows(job.table.read(), "edit_count") == [(2,), (3,)]


def test_checkpoint_overrides_start_position(new_job, deliver):
    deliver(
        new_job(
            SeriesCounts,
            dataclasses.replace(SETTINGS, start="latest"),
            series=THROUGHPUT,
        ),
        message("23:00"),
    )
    restarted_job = new_job(SeriesCounts, series=THROUGHPUT)
    deliver(restarted_job, message("01:00", bot=True))
    assert collect_sorted_rows(restarted_job.read()) == [
        (at("01:00"), at("01:05"), 1, 1)
    ]


def test_start_from_latest_counts_new_records_regardless_of_timestamp(
    new_job, growing, deliver
):
    job = new_job(
        SeriesCounts, dataclasses.replace(SETTINGS, start="latest"), series=THROUGHPUT
    )
    deliver(job, message(), message())
    timestamps = [at("11:59:59"), at("12:00"), at("12:00:01")]
    rows = [
        row
        for index, ts in enumerate(timestamps)
        for row in log_rows([message(bot=True)], -index, ts)
    ]
    pyarrow.parquet.write_table(
        arrow_table(LOG_SCHEMA, rows), f"{growing.log.path}/0.parquet"
    )
    job.run()
    assert collect_sorted_rows(job.read()) == [(at("10:00"), at("10:05"), 3, 3)]


def test_start_from_latest_skips_already_published_files(spark, tmp_path, capsys):
    (tmp_path / "feed").mkdir()
    log = FolderLog(str(tmp_path / "a log"))
    feed = FeedCapture(str(tmp_path / "feed"), "text")
    ingest_job = FeedIngest(
        spark, log, feed, str(tmp_path / "progress"), published=498, settings=SETTINGS
    )
    settings = dataclasses.replace(SETTINGS, start="latest")
    count_job = SeriesCounts(
        spark, log, str(tmp_path / "job"), BY_WIKI, settings=settings
    )
    for wiki in ("before", "after"):
        (tmp_path / "feed" / wiki).write_bytes(data_line({"meta": {"domain": wiki}}))
        ingest_job.run()
        count_job.run()
    assert collect_sorted_rows(count_job.read(), "wiki") == [("after",)]
    stdout = capsys.readouterr().out
    assert stdout.count("read 1 records") == 1
    assert ("Published 499 messages" in stdout, "Published 500 messages" in stdout) == (
        False,
        True,
    )


@pytest.mark.parametrize("start", ["earliest", "latest"])
@pytest.mark.parametrize("trigger", [None, timedelta(seconds=1)])
def test_job_with_watermark_rejects_batch_size_limit(
    spark, growing, tmp_path, start, trigger
):
    log = dataclasses.replace(growing.log, max_batch_bytes=1)
    settings = dataclasses.replace(SETTINGS, start=start, trigger=trigger)
    with pytest.raises(ValueError, match="without the limit"):
        SeriesCounts(
            spark, log, str(tmp_path / "job"), THROUGHPUT, settings=settings
        ).run()


def test_job_without_watermark_allows_batch_size_limit(
    spark, growing, deliver, tmp_path
):
    job = DailyTotals(
        spark,
        dataclasses.replace(growing.log, max_batch_bytes=1),
        str(tmp_path),
        settings=SETTINGS,
    )
    growing.add(message("23:00"))
    deliver(job, message("01:00"))
    assert collect_sorted_rows(job.read(), "edit_count") == [(2,)]


def test_count_query_prints_settings_and_each_batch_by_default(answer, capsys):
    answer(
        "warehouse_stream_job",
        message_log=log_rows(message(wiki=f"w{index:02}") for index in range(12)),
    )
    stdout = capsys.readouterr().out
    assert "lateness=datetime.timedelta(seconds=600)" in stdout
    assert "Appended 12 rows" in stdout
    assert ("w09" in stdout, "w10" in stdout) == (True, False)


def test_history_excludes_events_in_windows_closed_by_earlier_half_day_batch(answer):
    morning_rows = log_rows([message("11:35"), message("11:55")], 1, at("11:59"))
    afternoon_rows = log_rows(
        [message("11:36"), message("11:44:59.999"), message("11:45"), message("11:56")],
        3,
        at("12:00"),
    )
    assert [
        (row[0], *row[3:])
        for row in answer(
            "stream_update_history", message_log=morning_rows + afternoon_rows
        )
    ] == [
        (at("11:35"), 1, at("12:00")),
        (at("11:45"), 1, at("00:00", day=10)),
        (at("11:55"), 1, at("12:00")),
        (at("11:55"), 2, at("00:00", day=10)),
    ]


@pytest.mark.parametrize("start", [datetime.min, datetime(1969, 12, 31, 22)])
def test_pre_epoch_events_follow_same_watermark_rule(new_job, deliver, start):
    job = new_job(SeriesCounts, series=THROUGHPUT)
    deliver(job, message(start), message(start + 15 * MINUTE))
    deliver(job, message(start + 4 * MINUTE), message(start + 5 * MINUTE))
    assert collect_sorted_rows(job.read(), "window_start", "edit_count") == [
        (start + step * MINUTE, 1) for step in (0, 5, 15)
    ]


def test_custom_window_duration_and_slide_match_batch_query(spark, new_job, deliver):
    payloads = [
        message(event_ts)
        for event_ts in (datetime(1, 1, 2), datetime(1969, 12, 31, 23, 59), at("10:00"))
    ]
    job = new_job(
        SeriesCounts,
        dataclasses.replace(SETTINGS, window=17 * MINUTE),
        series=BY_WIKI,
        slide=7 * MINUTE,
    )
    deliver(job, *payloads)
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(
        window_counts(events(spark, payloads), BY_WIKI, 17 * MINUTE, 7 * MINUTE)
    )


@pytest.mark.parametrize(
    ("job_type", "columns", "expected"),
    [
        (ClosedWindows, ["window_start", "edit_count"], [(datetime.min, 5)]),
        (
            DistinctChanges,
            ["window_start", "edit_count"],
            [(datetime.min, 2), (datetime(1969, 7, 1), 2)],
        ),
        (
            PageBursts,
            ["first_event_ts", "edit_count"],
            [(datetime.min, 5), (datetime(1969, 7, 1), 5)],
        ),
        (
            WikiSilences,
            ["silent_from", "resumed_at"],
            [(datetime.min + MINUTE, datetime(1969, 7, 1))],
        ),
        (NewPageFollowups, ["delay_ms"], [(60_000,)] * 8),
    ],
)
def test_streams_handle_events_from_years_1_and_1969(
    new_job, deliver, job_type, columns, expected
):
    job, payloads = new_job(job_type), []
    for event_ts in (datetime.min, datetime(1969, 7, 1)):
        payloads += [
            message(event_ts, event_type="new"),
            *[message(event_ts + MINUTE, user="Bo")] * 4,
        ]
    deliver(job, *payloads)
    assert collect_sorted_rows(job.read(), *columns) == expected


def test_unknown_start_position_is_rejected():
    with pytest.raises(ValueError, match="latest, earliest"):
        StreamSettings(start="newest")


@pytest.mark.parametrize("separate_queries", [False, True])
def test_series_resume_from_checkpoint_and_rebuild_after_reset(
    spark, warehouse, growing, deliver, capsys, separate_queries
):
    lookup_df = make_df(spark, LOOKUP_SCHEMA, [("a.example", "Books", None, None)])
    job = WarehouseCounts(
        spark, growing.log, warehouse, lookup_df, separate_queries, settings=SETTINGS
    )

    def collect_histories():
        return {
            series: set(collect_sorted_rows(history_df))
            for series, history_df in warehouse.histories().items()
        }

    def sum_edit_counts():
        current_dfs = all_current_rows(warehouse.histories())
        return [
            df.groupBy().sum("edit_count").first()[0] for df in current_dfs.values()
        ]

    deliver(job, message("09:00"), message("10:00"))
    first_run = collect_histories()
    deliver(job, message("09:01"), message("10:01", "b.example"))
    second_run = collect_histories()
    job.run()

    assert all(first_run[series] < second_run[series] for series in first_run)
    assert collect_histories() == second_run
    assert sum_edit_counts() == [3, 3, 3]
    assert {row[2] for row in second_run[BY_FAMILY]} == {"Books", "Other"}
    stdout = capsys.readouterr().out
    assert "Appended 2 rows" in stdout
    assert "b.example" in stdout
    assert (
        f"read 2 records and dropped {1 if separate_queries else 3} rows as late"
        in stdout
    )

    warehouse.reset()
    job.run()
    assert sum_edit_counts() == [4, 4, 4]


@pytest.mark.parametrize("separate_queries", [False, True])
def test_job_stops_on_write_failure_and_catches_up_on_restart(
    spark, warehouse, growing, monkeypatch, separate_queries
):
    lookup_df = make_df(spark, LOOKUP_SCHEMA, [])
    job = WarehouseCounts(
        spark, growing.log, warehouse, lookup_df, separate_queries, settings=SETTINGS
    )
    long_running_job = dataclasses.replace(
        job, settings=dataclasses.replace(SETTINGS, trigger=timedelta(seconds=1))
    )
    original_append = BatchTable.append

    def fail_on_wiki_table(table, df, batch, **kwargs):
        if "wiki" in df.columns:
            raise OSError("failed on purpose")
        return original_append(table, df, batch, **kwargs)

    growing.add(message())
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="failed on purpose"
    ):
        patch.setattr(BatchTable, "append", fail_on_wiki_table)
        long_running_job.run()
    assert spark.streams.active == []
    job.run()
    assert [
        collect_sorted_rows(history_df, "edit_count")
        for history_df in warehouse.histories().values()
    ] == [[(1,)]] * 3


def test_existing_output_without_checkpoint_is_rejected(new_job, deliver):
    deliver(new_job(SeriesCounts, series=BY_WIKI), message())
    with pytest.raises(FileNotFoundError, match="progress is missing"):
        new_job(DistinctChanges).run()


def test_previews_show_series_and_batch_and_only_throughput_has_write_time(
    new_job, deliver, tmp_path
):
    previews = []
    deliver(
        new_job(ConsolePreview, show=previews.append),
        *(message(wiki=f"w{index:02}") for index in range(30)),
    )
    texts = {
        preview.series: str(preview) for preview in previews if preview.batch_id == 0
    }
    assert texts[BY_WIKI].startswith("by_wiki, batch 0")
    assert ("w19" in texts[BY_WIKI], "w20" in texts[BY_WIKI]) == (True, False)
    assert (
        "batch_written_at" in texts[THROUGHPUT],
        "batch_written_at" in texts[BY_WIKI],
    ) == (True, False)
    assert not list((tmp_path / "a job").rglob("*.parquet"))


def test_ingest_resumes_without_losing_or_duplicating_messages(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    log = FolderLog(str(tmp_path / "log"))
    job = FeedIngest(
        spark,
        log,
        FeedCapture(str(tmp_path / "feed")),
        str(tmp_path / "progress"),
        settings=SETTINGS,
    )
    for index, titles in enumerate([["A", "A"], ["B"]]):
        rows = feed_rows(
            [b":ok", *(data_line({"title": title}) for title in titles)], index * 10
        )
        pyarrow.parquet.write_table(
            arrow_table(FEED_SCHEMA, rows), tmp_path / "feed" / f"{index}.parquet"
        )
        job.run()
        drop_last_checkpoint_commit(job)
    job.run()
    assert collect_sorted_rows(decode(log.read(spark)), "title", "message_key") == [
        (title, "unknown") for title in "AAB"
    ]
    with pytest.raises(ValueError, match="a stream publishes"):
        job.publish_first(1)


@pytest.mark.parametrize(("limit", "titles"), [(0, ""), (2, "AB"), (9, "ABC")])
def test_publish_first_respects_event_limit(spark, tmp_path, limit, titles):
    (tmp_path / "feed.sse").write_bytes(
        b"\n:ok\n".join(data_line({"title": title}) for title in "ABC")
    )
    log = FolderLog(str(tmp_path / "log"))
    feed = FeedCapture(str(tmp_path / "feed.sse"), "text")
    FeedIngest(spark, log, feed, str(tmp_path / "progress")).publish_first(limit)
    assert collect_sorted_rows(decode(log.read(spark)), "title") == [
        (title,) for title in titles
    ]


def test_take_first_event_lines_skips_non_event_lines_without_full_scan(
    spark, tmp_path, capsys
):
    non_event_rows = [
        (minute, 1, at("00:00") + minute * MINUTE, b"data: [DONE]")
        for minute in range(90)
    ]
    received_at_by_line_id = {
        103: at("02:00"),
        102: at("02:01"),
        101: at("02:01"),
        100: at("00:00", day=20),
    }
    rows = non_event_rows + [
        (line_id, 2, ts, data_line({}))
        for line_id, ts in received_at_by_line_id.items()
    ]
    pyarrow.parquet.write_table(
        arrow_table(FEED_SCHEMA, rows), tmp_path / "feed.parquet"
    )
    lines_df, count = take_first_event_lines(
        FeedCapture(str(tmp_path / "feed.parquet")).read(spark), 2
    )
    assert (
        collect_sorted_rows(extract_feed_events(lines_df).select("line_id")),
        count,
    ) == ([(101,), (103,)], 2)
    lines_df.explain("formatted")
    assert "LessThanOrEqual(received_at,2025-03-0" in capsys.readouterr().out


def test_window_is_written_once_when_it_closes(new_job, deliver):
    job = new_job(ClosedWindows)
    deliver(job, message("10:00"), message("10:14:59.999"))
    assert collect_sorted_rows(job.read()) == []
    deliver(job, message("10:01", bot=True), message("10:15"))
    drop_last_checkpoint_commit(job)
    deliver(job, message("10:02"))
    assert collect_sorted_rows(job.read()) == [
        (at("10:00"), at("10:05"), "a.example", 2, 1)
    ]


def test_events_are_deduplicated_across_restarts(new_job, deliver):
    job = new_job(DistinctChanges)
    deliver(job, message(), message(), message(user=None))
    deliver(
        job,
        message(ingest_time="later", event_time="2025-03-09T10:00:00Z"),
        message(user=None),
        message(user=""),
    )
    assert collect_sorted_rows(job.read()) == [
        (at("10:00"), at("10:05"), "a.example", 3)
    ]


def test_daily_totals_include_late_events_and_ignore_replayed_batch(new_job, deliver):
    job = new_job(DailyTotals)
    deliver(job, message("23:00", bot=True))
    drop_last_checkpoint_commit(job)
    deliver(job, message("00:00"), message(at("10:00", day=1)))
    assert collect_sorted_rows(job.read()) == [
        (date(2025, 3, 1), "a.example", 1, 0, at("10:00", day=1)),
        (date(2025, 3, 9), "a.example", 2, 1, at("23:00")),
    ]


def test_each_record_is_routed_to_one_sink_exactly_once(new_job, deliver):
    job = new_job(EventArchive)
    deliver(job, message(), message(), None)
    drop_last_checkpoint_commit(job)
    deliver(job, message(wiki=""))
    assert collect_sorted_rows(job.read(), "route", "verdict") == [
        ("archive", "valid"),
        ("archive", "valid"),
        ("dead_letters", "malformed"),
        ("dead_letters", "no_wiki"),
    ]


def test_bursts_merge_across_batches_and_are_evicted_from_state_when_closed(
    saved_state, new_job, deliver
):
    job = new_job(PageBursts)
    expected_burst = ("a.example", "Page", at("10:00"), at("10:20"), 5, 1)
    deliver(
        job,
        message("10:00"),
        message("10:00"),
        message("10:20"),
        message("10:20", bot=True),
    )
    assert collect_sorted_rows(job.read()) == []
    deliver(job, message("10:10"))
    assert collect_sorted_rows(job.read()) == [expected_burst]
    deliver(job, message("10:30:00.001"), message("12:00", title="Another"))
    assert collect_sorted_rows(job.read()) == [expected_burst]
    assert saved_state(job, "spells").count() == 1


def test_open_burst_keeps_all_events_when_overlapping_closed_burst(new_job, deliver):
    job = new_job(PageBursts)
    deliver(
        job,
        *[message("10:25", title="Closed")] * 5,
        *(message(f"10:{tens}0", title="Open") for tens in range(6)),
    )
    assert collect_sorted_rows(
        job.spells(), "title", "first_event_ts", "edit_count", "is_closed"
    ) == [
        ("Closed", at("10:25"), 5, True),
        ("Open", at("10:00"), 6, False),
    ]


def test_inactivity_gap_is_reported_before_activity_resumes(new_job, deliver):
    job = new_job(WikiSilences)
    deliver(
        job,
        message("10:00", "quiet"),
        message("10:10", "lively"),
        message("10:40", "lively"),
    )
    assert collect_sorted_rows(job.read()) == []
    deliver(job, message("10:40:00.001", "lively"))
    assert collect_sorted_rows(job.read()) == [("quiet", at("10:00"), None)]
    deliver(job, message("10:45", "quiet"))
    assert collect_sorted_rows(job.read()) == [("quiet", at("10:00"), at("10:45"))]
    deliver(job, message("10:20", "quiet"))
    assert collect_sorted_rows(job.read()) == []


def test_followups_match_across_batches_in_either_order(new_job, deliver):
    job = new_job(NewPageFollowups)
    deliver(job, message("10:35", user="Bo"))
    deliver(
        job,
        message("10:30", event_type="new"),
        message("10:30", user="Bo"),
        message("10:40"),
    )
    drop_last_checkpoint_commit(job)
    deliver(job, message("11:30", user="Bo"), message("11:30:00.001", user="Bo"))
    assert collect_sorted_rows(job.read(), "delay_ms") == [(300_000,), (3_600_000,)]


def test_followups_evict_expired_events_from_join_state(saved_state, new_job, deliver):
    job = new_job(NewPageFollowups)
    deliver(
        job,
        *(
            message(f"{hour:02}:00", event_type=event_type)
            for hour in range(0, 24, 2)
            for event_type in ("new", "edit")
        ),
    )
    state_row_counts = [
        saved_state(job, "followups", joinSide=side).count()
        for side in ("left", "right")
    ]
    assert state_row_counts == [2 * job.salts, 1]
