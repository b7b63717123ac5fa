"""Tests for parsing feed lines into messages. All lines are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json

import pytest

from changefeed.model import FEED_SCHEMA, MESSAGE_FIELDS
from changefeed.plans.feed import audits, normalize, queries
from changefeed.plans.feed.lines import extract_feed_events
from changefeed.sources.feed import FeedCapture
from tests.building import (
    HOSTILE_JSON,
    SPELLED_NUMBERS,
    at,
    data_line,
    feed_lines,
    make_df,
)
from tests.comparing import collect_sorted_rows, run_reference_sql

NOW = "2025-03-09T12:00:00.123Z"


def test_extracts_only_data_lines_with_single_json_object(spark):
    valid_lines = [
        b'data: {"a":1}',
        b'data:{"a":1}',
        b'\tdata: {"a":1}\r',
        '　data:\xa0{"a":1} '.encode(),
    ]
    non_data_lines = [b"", b":ok", b"id: 7", b"DATA: {}", b"x data: {}"]
    skipped_lines = [
        *non_data_lines,
        b"data:",
        b"data: [DONE]",
        b"data: {bad",
        b"data: [{}]",
    ]
    lines = feed_lines(
        spark,
        [
            *valid_lines,
            *skipped_lines,
            b"data: null",
            b"data: {}",
            b'data: {"a":"\xff\xe3\x82!"}',
        ],
    )
    expected = ['{"a":"��!"}', *['{"a":1}'] * 4, "{}"]
    assert collect_sorted_rows(extract_feed_events(lines).select("event_json")) == [
        (text,) for text in expected
    ]


def test_event_time_prefers_dt_then_epoch_then_clock(spark):
    cases = [
        ("2024-01-01T10:00:00Z", 5, "2024-01-01T10:00:00Z", "dt"),
        (" 2024-01-01 10:00:00.250\t", 5, "2024-01-01T10:00:00.250Z", "dt"),
        ("2024-01-01T10:00:00+02:00", 5, "2024-01-01T10:00:00Z", "dt"),
        ("2024-01-01T10:00:00-05:00", 5, "2024-01-01T10:00:00-05:00Z", "dt"),
        ("not set", 5, "notTsetZ", "dt"),
        ("2024-01-01", 1704103200, NOW, "clock"),
        ("  ", 1704103200, "2024-01-01T10:00:00.000Z", "epoch"),
        (20240101, "1704103200", "2024-01-01T10:00:00.000Z", "epoch"),
        (None, 1704103200.123, "2024-01-01T10:00:00.123Z", "epoch"),
        (None, -0.0005, "1969-12-31T23:59:59.999Z", "epoch"),
        (None, True, "1970-01-01T00:00:01.000Z", "epoch"),
        (None, -62135596800, "0001-01-01T00:00:00.000Z", "epoch"),
        (None, 253402300799, "9999-12-31T23:59:59.000Z", "epoch"),
        *(
            (None, out_of_range, None, "epoch")
            for out_of_range in (
                253402300800,
                -62135596801,
                1704103200000000,
                1e300,
                "9" * 60,
            )
        ),
        *(
            (None, invalid, NOW, "clock")
            for invalid in ("-5", "1.5", "", "12\n", [1], None)
        ),
    ]
    lines = feed_lines(
        spark,
        [
            data_line({"meta": {"dt": dt}, "timestamp": epoch})
            for dt, epoch, _, _ in cases
        ],
    )
    actual = normalize.with_event_time(extract_feed_events(lines)).select(
        "line_id", "event_time", "time_source"
    )
    assert [row[1:] for row in collect_sorted_rows(actual)] == [
        case[2:] for case in cases
    ]


@pytest.mark.parametrize(
    ("member", "field", "cases"),
    [
        ("meta", "wiki", [({"domain": " "}, " ")]),
        (
            "meta",
            "wiki",
            [(meta, "unknown") for meta in ({"domain": ""}, {"domain": 7}, [])],
        ),
        ("title", "title", [(" A ", " A "), (7, ""), (None, "")]),
        ("Title", "title", [("A", "")]),
        ("type", "event_type", [("", ""), (7, "unknown")]),
        ("namespace", "namespace_id", [("\xa0+14 ", 14), (-3.9, -3), (True, 1)]),
        (
            "namespace",
            "namespace_id",
            [(invalid, 0) for invalid in ("3.9", [], 2**31, 1e30)],
        ),
        (
            "bot",
            "bot",
            [(falsy, False) for falsy in (None, False, 0, -0.0, "", [], {})],
        ),
        (
            "minor",
            "minor",
            [
                (truthy, True)
                for truthy in (1, 1e-30, "false", "0", " ", [0], {"a": None})
            ],
        ),
        ("user", "user", [(None, None), ("null", "null"), (42, "42"), (1.0, "1.0")]),
        ("user", "user", [({"z": 1, "a": []}, '{"z":1,"a":[]}')]),
        (
            "comment",
            "comment",
            [("x" * 2048, "x" * 2048), ("x" * 2049, "x" * 2048 + "…")],
        ),
        ("comment", "comment", [(["x" * 2049], '["' + "x" * 2049 + '"]')]),
    ],
)
def test_json_members_are_coerced_to_message_fields(spark, member, field, cases):
    lines = feed_lines(spark, [data_line({member: value}) for value, _ in cases])
    actual = collect_sorted_rows(
        normalize.to_messages(extract_feed_events(lines)), "line_id", field
    )
    assert [value for _, value in actual] == [expected for _, expected in cases]


def test_numbers_cast_to_string_keep_original_format(spark):
    lines = [
        f'data: {{"user":{number},"meta":{{"uri":[ {number} ]}}}}'.encode()
        for number in SPELLED_NUMBERS
    ]
    actual = collect_sorted_rows(
        normalize.to_messages(extract_feed_events(feed_lines(spark, lines))),
        "line_id",
        "user",
        "meta_uri",
    )
    assert [row[1:] for row in actual] == [
        (number, f"[{number}]") for number in SPELLED_NUMBERS
    ]


@pytest.mark.parametrize(
    "value", HOSTILE_JSON, ids=["deep nesting", "names that collide once decoded"]
)
def test_ingestion_and_profiling_handle_pathological_json(spark, value):
    members = ("title", "namespace", "user", "bot", "timestamp", "meta")
    line = "data: {" + ",".join(f'"{name}":{value}' for name in members) + "}"
    events = extract_feed_events(feed_lines(spark, [line.encode()]))
    assert collect_sorted_rows(
        normalize.to_messages(events), "title", "namespace_id", "bot", "event_time"
    ) == [("", 0, True, NOW)]
    assert collect_sorted_rows(
        audits.profile_fields(events).filter("scope = 'event'"), "json_type"
    ) == [("object",)] * len(members)


def test_messages_are_compact_json_with_every_field_in_order(spark, awkward_data):
    expected = run_reference_sql("feed_messages", awkward_data)
    actual = collect_sorted_rows(queries.encode_messages(spark, awkward_data))
    assert actual == [
        (
            line_id,
            key,
            json.dumps(
                dict(zip(MESSAGE_FIELDS, values)),
                ensure_ascii=False,
                separators=(",", ":"),
            ),
        )
        for line_id, key, *values in collect_sorted_rows(
            expected, "line_id", "message_key", *MESSAGE_FIELDS
        )
    ]


def test_no_outage_gap_for_overlapping_adjacent_or_nested_connections(
    spark, as_if_large
):
    intervals = {
        7: ("10:00", "11:00"),
        1: ("10:10", "10:20"),
        3: ("10:40", "10:40"),
        2: ("11:00", "11:05"),
        5: ("11:06", "11:06"),
    }
    lines = [
        (0, connection_id, at(time), b"")
        for connection_id, interval in intervals.items()
        for time in interval
    ]
    assert collect_sorted_rows(
        audits.find_outage_gaps(make_df(spark, FEED_SCHEMA, lines))
    ) == [(at("11:05"), at("11:06"), 60_000)]


def test_text_capture_numbers_lines_per_file(spark, tmp_path):
    (tmp_path / "first.sse").write_bytes(b':ok\r\ndata: {"n":1}\r\n\ndata: {"n":2}')
    (tmp_path / "second.sse").write_bytes(b'data: {"n":3}\n')
    events = extract_feed_events(FeedCapture(str(tmp_path), "text").read(spark))
    first, second, third = collect_sorted_rows(
        events.select("event_json", "connection_id", "line_id")
    )
    assert first[1] == second[1] != third[1]
    assert second[2] == first[2] + 2
