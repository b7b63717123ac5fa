"""Boundary-case tests for the activity queries, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

from tests.building import at, log_rows, message


def test_hourly_activity_is_broken_down_by_each_dimension(answer):
    payloads = [
        message("10:00", "a", bot=True),
        message("10:30", "a"),
        message("10:59:59.999", "b"),
        message("10:10", "A"),
    ]
    lookup = [("a", "Books", "qaa", None), ("b", "Books", "qab", "North")]
    actual = answer(
        "activity_by_dimension",
        message_log=log_rows([*payloads, message("11:00", "b")]),
        wiki_lookup=lookup,
    )
    assert [row[1:] for row in actual if row[0] == at("10:00")] == [
        ("language", "qaa", 2, 1, 0.5),
        ("language", "qab", 1, 0, 0.25),
        ("language", "unknown", 1, 0, 0.25),
        ("project_family", "Books", 3, 1, 0.75),
        ("project_family", "Other", 1, 0, 0.25),
        ("region", "North", 1, 0, 0.25),
        ("region", "unknown", 3, 1, 0.75),
    ]
    assert [row[2:] for row in actual[7:]] == [
        (name, 1, 0, 1.0) for name in ("qab", "Books", "North")
    ]


def test_nulls_coalesce_to_defaults_and_empty_event_type_is_grouped_separately(answer):
    payloads = [
        message(wiki="a", event_type=None, bot=True, minor=True),
        message(wiki="a", event_type="unknown", namespace_id=0, bot=None),
        message(wiki="a", event_type=""),
        message(wiki="a", namespace_id=4, bot=True),
    ]
    assert answer("bot_share_by_event_kind", message_log=log_rows(payloads)) == [
        ("a", "", 0, 1, 0, 0, 0.0, 0.25),
        ("a", "edit", 4, 1, 1, 0, 1.0, 0.25),
        ("a", "unknown", 0, 2, 1, 1, 0.5, 0.5),
    ]


def test_moving_average_includes_event_for_exactly_twelve_windows(answer):
    payloads = [message("10:00", bot=True)] * 3 + [message("10:55")] * 3
    actual = answer("throughput_moving_average", message_log=log_rows(payloads))
    assert [row[0] for row in actual] == [
        at("10:00") + timedelta(minutes=5 * step) for step in range(23)
    ]
    assert [row[1:] for row in actual] == [
        (3, 0.25, 1.0),
        *[(0, 0.25, 1.0)] * 10,
        (3, 0.5, 0.5),
        *[(0, 0.25, 0.0)] * 11,
    ]


def test_spike_requires_ten_events_and_more_than_three_times_prior_mean(answer):
    cases = {
        "level": ("10:00", 40, 10),
        "above": ("10:00", 39, 10),
        "forgotten": ("09:59", 40, 10),
        "few": ("10:00", 0, 9),
    }
    payloads = []
    for wiki, (prior_time, prior_count, current_count) in cases.items():
        payloads += [message(prior_time, wiki)] * prior_count + [
            message("11:00", wiki, bot=wiki == "above")
        ] * current_count
    assert answer("wiki_spike_alerts", message_log=log_rows(payloads)) == [
        (at("09:55"), "forgotten", 40, 0, 0),
        (at("10:00"), "above", 39, 0, 0),
        (at("10:00"), "level", 40, 0, 0),
        (at("11:00"), "above", 10, 10, 39),
        (at("11:00"), "forgotten", 10, 0, 0),
    ]


def test_trend_includes_empty_hours_and_reports_zero_slope_as_flat(answer):
    hours_by_wiki = {
        "flat": [10, 12],
        "down": [10, 10, 10, 11],
        "up": [12, 13],
        "outside": [9],
    }
    payloads = [
        message(f"{hour:02}:30", wiki)
        for wiki, hours in hours_by_wiki.items()
        for hour in hours
    ]
    log = log_rows(payloads, logged_at=at("10:59")) + log_rows([None], 100, at("12:00"))
    assert answer("wiki_activity_trend", message_log=log) == [
        ("down", 4, -1.5, "falling"),
        ("flat", 2, 0.0, "flat"),
        ("up", 1, 0.5, "rising"),
    ]


def test_ties_share_rank_and_previous_rank_is_null_after_missing_day(answer):
    wikis_by_day = {1: "aabbc", 2: "ccd", 4: "c"}
    payloads = [
        message(at("23:59", day), wiki)
        for day, wikis in wikis_by_day.items()
        for wiki in wikis
    ]
    assert answer("wiki_rank_movers", message_log=log_rows(payloads)) == [
        (date(2025, 3, 1), "a", 2, 1, 0, None, None),
        (date(2025, 3, 1), "b", 2, 1, 0, None, None),
        (date(2025, 3, 1), "c", 1, 3, 0, None, None),
        (date(2025, 3, 2), "c", 2, 1, 1, 3, 2),
        (date(2025, 3, 2), "d", 1, 2, 0, None, None),
        (date(2025, 3, 4), "c", 1, 1, 0, None, None),
    ]


def test_top_ten_pages_break_ties_by_title(answer):
    top_page_edits = [
        message(time, title="z", user=user)
        for time, user in (("10:00", "Ann"), ("11:00", "ann"), ("09:00", "Ann"))
    ]
    other_edits = [
        message(title=title, user="") for title in (*"aBCDEFGHIJ", "", "", None)
    ]
    actual = answer(
        "top_pages_per_wiki", message_log=log_rows(top_page_edits + other_edits)
    )
    tied_rows = [
        (rank, title, 1, 0, at("10:00")) for rank, title in enumerate("BCDEFGHIJ", 2)
    ]
    assert [row[2:] for row in actual] == [(1, "z", 3, 2, at("11:00")), *tied_rows]


def test_contested_page_requires_three_editor_returns_ignoring_bots(answer):
    editors = {"Three": "ABABAA", "Two": "ABABB"}
    payloads = [
        message(f"10:0{minute}", title=title, user=user)
        for title in editors
        for minute, user in enumerate(editors[title])
    ]
    payloads += [
        message("10:01:30", title="Three", user="C", bot=True),
        message("10:09", title="Two", event_type="log"),
    ]
    assert answer("contested_pages", message_log=log_rows(payloads)) == [
        ("a.example", "Three", 3, 6, 2, at("10:04"))
    ]
