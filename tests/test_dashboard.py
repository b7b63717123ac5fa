"""Edge case tests for dashboard summary metrics, rankings and snapshot parsing."""

from __future__ import annotations

from changefeed.model import (
    BY_FAMILY,
    BY_WIKI,
    FALLBACK_FILE_SCHEMA,
    SNAPSHOT_FILE_SCHEMA,
)
from changefeed.plans.dashboard import headlines, lists, snapshots
from changefeed.plans.history.current import current_rows
from tests.building import at, make_df, histories
from tests.comparing import collect_sorted_rows

EARLIER, LATER = at("10:05:10"), at("10:05:40")


def test_summary_uses_oldest_window_of_latest_batch(spark):
    throughput = [
        (at("10:05"), None, 4, 4, LATER),
        (at("10:00"), at("10:05"), 42, 3, LATER),
        (at("09:00"), None, 9, 0, EARLIER),
    ]
    by_wiki = [
        (at("10:00"), None, "busy earlier", 500, EARLIER),
        (at("10:00"), None, "quiet", 3, LATER),
    ]
    assert collect_sorted_rows(
        headlines.summary(histories(spark, throughput, by_wiki))
    ) == [(at("10:00"), at("10:05"), LATER, 42, 3, 39, 7.1, "quiet", 3, None, 0)]


def test_summary_write_time_falls_back_to_top_wiki_but_not_family(spark):
    rows = [(at("10:00"), None, "a", 1, EARLIER)]
    assert collect_sorted_rows(
        headlines.summary(histories(spark, by_wiki=rows)), "latest_batch_written_at"
    ) == [(EARLIER,)]
    assert collect_sorted_rows(
        headlines.summary(histories(spark, by_family=rows)), "latest_batch_written_at"
    ) == [(None,)]


def test_ranks_each_name_once_per_window_of_latest_batch(spark):
    rows = [
        (at("10:00"), None, "a", 5, LATER),
        (at("10:05"), None, "a", 5, LATER),
        (at("10:00"), None, "b", 99, EARLIER),
    ]
    ranked = lists.rank_latest_batch(
        make_df(spark, BY_FAMILY.schema, rows), BY_FAMILY, 12
    )
    assert collect_sorted_rows(ranked) == [
        (1, "a", at("10:05"), 5, LATER),
        (2, "a", at("10:00"), 5, LATER),
    ]


def test_current_rows_keeps_latest_version_even_with_lower_count(spark):
    rows = [
        (at("10:00"), at("10:05"), "a", 9, EARLIER),
        (at("10:00"), None, "a", 2, LATER),
        (at("10:00"), at("10:05"), "a", 1, LATER),
    ]
    current = current_rows(make_df(spark, BY_WIKI.schema, rows), BY_WIKI)
    assert (
        collect_sorted_rows(current)
        == collect_sorted_rows(current_rows(current, BY_WIKI))
        == [rows[1]]
    )


def read_snapshots(spark, file_contents, quoted=False):
    export_files = [
        (f"exports/17/{name}", 17, name, LATER, text)
        for name, text in file_contents.items()
    ]
    sample_names = ("throughput_sample.csv", "by_wiki_sample.csv")
    sample_files = [
        (name, f"samples/{name}", EARLIER, "edit_count\n777") for name in sample_names
    ]
    exports_df = make_df(spark, SNAPSHOT_FILE_SCHEMA, export_files)
    samples_df = make_df(spark, FALLBACK_FILE_SCHEMA, sample_files)
    sources = snapshots.resolve_sources(exports_df, samples_df)
    return sources, snapshots.snapshot_rows(
        sources, exports_df, samples_df, quoted=quoted
    )


def test_falls_back_to_sample_only_when_file_is_missing(spark):
    sources, rows = read_snapshots(
        spark, {"throughput_latest.csv": "", "by_wiki_latest.csv.tmp": "edit_count\n1"}
    )
    assert collect_sorted_rows(sources) == [
        (17, "by_wiki", "samples/by_wiki_sample.csv", EARLIER, True),
        (17, "project_family", "exports/17/project_family_latest.csv", None, False),
        (17, "throughput", "exports/17/throughput_latest.csv", LATER, False),
    ]
    assert collect_sorted_rows(rows, "series", "edit_count") == [("by_wiki", 777)]


def test_ragged_csv_is_parsed_by_header(spark):
    text = "\r\n edit_count , project_family,edit_count\r\n\n1, a ,2,extra\r\n  3  \n"
    _, rows = read_snapshots(spark, {"project_family_latest.csv": text})
    actual = collect_sorted_rows(
        rows.filter("series = 'project_family'"),
        "row_no",
        "name",
        "edit_count",
        "window_start",
    )
    assert actual == [(1, " a ", 2, None), (2, "", 0, None)]


def test_csv_quotes_are_parsed_only_when_enabled(spark):
    file_contents = {"by_wiki_latest.csv": 'wiki,edit_count\n"a,""b""\nc",1\n"",2\n'}
    plain, quoted = (
        read_snapshots(spark, file_contents, flag)[1].filter("series = 'by_wiki'")
        for flag in (False, True)
    )
    assert collect_sorted_rows(plain, "row_no", "name") == [
        (1, '"a'),
        (2, 'c"'),
        (3, '""'),
    ]
    assert collect_sorted_rows(quoted, "row_no", "name", "edit_count") == [
        (1, 'a,"b"\nc', 1),
        (2, "", 2),
    ]
