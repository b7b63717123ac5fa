"""Tests for the feed, log and lookup audits on small synthetic inputs, with hand-computed expected results."""

from __future__ import annotations

from datetime import timedelta

from tests.building import at, log_rows, message


def test_lookup_coverage_assigns_first_matching_status(answer):
    lookup = [
        (wiki, family, None, None)
        for wiki, family in (
            ("a", "Books"),
            ("A ", "Books"),
            ("bare", ""),
            ("é", "Maps"),
        )
    ]
    log = log_rows(message(wiki=wiki) for wiki in ("a", "a", " A", "bare", "É"))
    assert answer("lookup_coverage", message_log=log, wiki_lookup=lookup) == [
        (" A", 1, "near_match", "A "),
        ("A ", 0, "unused", None),
        ("a", 2, "matched", None),
        ("bare", 1, "no_family", None),
        ("É", 1, "unlisted", None),
        ("é", 0, "unused", None),
    ]


def test_duplicates_require_identical_bytes_and_only_valid_messages_overcount(answer):
    log = log_rows(
        [message(), message(), b"{", b"{", b"", b"", None, None, message() + b" "]
    )
    assert answer(
        "duplicate_message_audit",
        message_log=log + log_rows([message()], 50, at("11:00")),
    ) == [
        (3, 2, at("12:00"), at("12:00"), 0),
        (50, 3, at("11:00"), at("12:00"), 2),
    ]


def test_percentile_ranks_round_up_and_ten_minute_future_threshold_is_exclusive(answer):
    lags_ms = [-600_001, -600_000, *range(3, 21)]
    log = log_rows(
        message(at("12:00") - timedelta(milliseconds=lag)) for lag in lags_ms
    )
    assert answer("ingest_lag_by_hour", message_log=log) == [
        (at("12:00"), 20, -600_001, 10, 19, 20, 20, 1)
    ]


def test_event_is_late_once_watermark_from_earlier_batch_reaches_window_end(answer):
    log = [
        *log_rows([message("10:15")], 1, at("12:00")),
        *log_rows([message("08:00")], 2, at("12:00:29.999")),
        *log_rows([message("10:04"), message("10:14")], 3, at("12:00:30")),
    ]
    late_counts_by_limit = {0: 2, 1: 1, 5: 1, 10: 1, 30: 0, 60: 0}
    assert answer("lateness_tradeoff", message_log=log) == [
        (limit, late_count, late_count, late_count / 4)
        for limit, late_count in late_counts_by_limit.items()
    ]


def test_connection_audit_counts_each_line_in_exactly_one_category(answer):
    lines = [
        b"data: {}",
        b" data:{}\r",
        b"data:",
        b"data: [DONE]",
        b"data: [done]",
        b"data: 1",
        b"DATA: {}",
        b"",
        b":ok",
    ]
    feed = [(i, 1, at(f"10:0{i}"), line) for i, line in enumerate(lines)] + [
        (9, 2, at("09:00"), b"")
    ]
    assert answer("feed_connection_audit", feed_lines=feed) == [
        (1, at("10:00"), at("10:08"), 2, 2, 2, 3),
        (2, at("09:00"), at("09:00"), 0, 0, 0, 1),
    ]
