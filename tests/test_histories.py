"""Edge case tests for history table queries, using small inputs and manually computed expected results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.building import at


def overall(window_start, count, written_at, bots=0):
    return at(window_start), None, count, bots, at(written_at)


def named(window_start, name, count, written_at):
    return at(window_start), None, name, count, at(written_at)


def test_row_counts_include_duplicates_and_report_zero_for_empty_table(answer):
    throughput = [
        overall("10:00", 1, "10:01"),
        overall("10:00", 1, "10:01"),
        overall("10:00", 2, "10:02"),
    ]
    wikis = [named("10:00", "a", 1, "10:03"), named("10:00", "A", 1, "10:03")]
    assert answer(
        "table_row_counts", throughput_history=throughput, wiki_history=wikis
    ) == [
        ("by_wiki", 2, 2, 1, at("10:03")),
        ("project_family", 0, 0, 0, None),
        ("throughput", 3, 1, 2, at("10:02")),
    ]


def test_only_current_counts_are_reconciled(answer):
    actual = answer(
        "history_reconciliation",
        throughput_history=[
            overall("10:00", 9, "10:01"),
            overall("10:00", 3, "10:02"),
            overall("10:05", 2, "10:06"),
        ],
        wiki_history=[
            *[named("10:00", "a", 1, "10:01")] * 2,
            named("10:00", "b", 2, "11:00"),
            named("10:05", "a", 2, "10:06"),
        ],
        family_history=[
            named("10:00", "F", 3, "10:03"),
            named("10:05", "F", 1, "10:06"),
            named("10:10", "F", 0, "10:11"),
        ],
    )
    assert actual == [
        (at("10:00"), 3, 3, 3, "ok"),
        (at("10:05"), 2, 2, 1, "differs"),
        (at("10:10"), None, None, 0, "missing"),
    ]


def test_version_audit_distinguishes_duplicates_replays_and_decreases(answer):
    versions = [(2, "10:01"), (5, "10:01"), (5, "10:02"), (1, "10:03"), (4, "10:04")]
    history = [
        named("10:00", "troubled", count, written_at) for count, written_at in versions
    ]
    history += [
        named("10:00", "sound", 1, "10:01"),
        named("10:00", "sound", 2, "10:02"),
    ]
    assert answer("history_version_audit", wiki_history=history) == [
        ("by_wiki", at("10:00"), "troubled", 4, 1, 1, 1, 5, 4)
    ]


@pytest.mark.parametrize("hot", [False, True], ids=["ordinary keys", "hot keys"])
def test_version_audit_includes_null_keys_and_write_times_but_skips_null_count_deltas(
    request, answer, hot
):
    if hot:
        request.getfixturevalue("as_if_large")
    writes = [
        (3, None),
        (3, None),
        (3, "10:01"),
        (None, "10:02"),
        (None, "10:03"),
        (2, "10:03"),
        (1, "10:04"),
    ]
    keys = [(None, "a"), (at("10:00"), None), (at("10:00"), "a")]
    history = [
        (window, None, name, count, time and at(time))
        for window, name in keys
        for count, time in writes
    ]
    history += [named("10:00", "doubled", 7, "10:01")] * 9 + [
        named("10:00", "single", 1, "10:01")
    ]
    assert answer(
        "history_version_audit",
        wiki_history=history,
        throughput_history=[(None,) * 5] * 2,
    ) == [
        *[("by_wiki", *key, 5, 2, 1, 1, 3, 1) for key in keys],
        ("by_wiki", at("10:00"), "doubled", 1, 8, 0, 0, 7, 7),
        ("throughput", None, "all", 1, 1, 0, 0, None, None),
    ]


def test_writer_stall_requires_gap_over_two_minutes(answer):
    throughput = [
        overall("10:00", 1, written_at)
        for written_at in ("10:00", "10:02", "10:04:00.0019", "10:04:00.0019")
    ]
    actual = answer(
        "writer_stalls",
        throughput_history=throughput,
        wiki_history=[named("10:00", "a", 1, "10:03")],
    )
    assert actual == [("throughput", at("10:02"), at("10:04:00.0019"), 120_001, 2)]


def test_settling_time_uses_first_write_of_current_count(answer):
    replayed = [
        named("10:00", "a", 1, "10:01"),
        named("10:00", "a", 2, "10:05:03"),
        named("10:00", "a", 2, "11:00"),
    ]
    on_time = [named("10:05", "a", 1, "10:10"), named("10:10", "a", 1, "10:11")]
    assert answer("window_settling_time", wiki_history=replayed + on_time) == [
        ("a", 3, 1, 1000.0, 3000)
    ]


def test_share_denominator_includes_wikis_outside_top_15(answer):
    history = [named("10:00", name, 1, "10:02") for name in "abcdefghijklmnop"]
    history += [named("10:00", "p", 99, "10:01"), named("10:05", "idle", 0, "10:06")]
    top_wikis = [
        (at("10:00"), rank, name, 1, 1 / 16)
        for rank, name in enumerate("abcdefghijklmno", 1)
    ]
    assert answer("top_wikis_per_window", wiki_history=history) == [
        *top_wikis,
        (at("10:05"), 1, "idle", 0, None),
    ]


def test_rollup_sums_current_counts_and_breaks_peak_ties_by_earliest_window(answer):
    versions = [
        ("10:00", 9, "10:01"),
        ("10:00", 2, "10:02"),
        ("10:55", 4, "10:56"),
        ("11:00", 4, "11:01"),
    ]
    assert answer(
        "wiki_totals_rollup",
        wiki_history=[named(window, "a", *rest) for window, *rest in versions],
    ) == [
        ("day", at("00:00"), "a", 10, 3, 4, at("10:55")),
        ("hour", at("10:00"), "a", 6, 2, 4, at("10:55")),
        ("hour", at("11:00"), "a", 4, 1, 4, at("11:00")),
    ]


def test_restatement_includes_both_stored_and_recomputed_families(answer):
    actual = answer(
        "family_restatement",
        wiki_history=[
            named("10:00", "a", 1, "10:01"),
            named("10:00", "a", 3, "10:02"),
            named("10:00", "b", 2, "10:01"),
        ],
        family_history=[
            named("10:00", "Books", 3, "10:02"),
            named("10:00", "Other", 2, "10:01"),
        ],
        wiki_lookup=[
            ("a", "Maps", None, None),
            ("a", "Maps", None, None),
            ("b", "", None, None),
        ],
    )
    assert [row[1:] for row in actual] == [
        ("Books", 3, 0, -3),
        ("Maps", 0, 3, 3),
        ("Other", 2, 2, 0),
    ]


def test_as_of_summary_cutoff_is_inclusive(answer):
    actual = answer(
        "activity_summary_as_of",
        throughput_history=[
            overall("10:00", 1, "10:01"),
            overall("10:05", 9, "10:06"),
            overall("10:00", 2, "10:06"),
        ],
        wiki_history=[
            named("10:00", "a", 4, "10:06"),
            named("10:05", "b", 4, "10:06"),
            named("10:05", "c", 8, "10:06:00.001"),
        ],
        family_history=[named("09:00", "Books", 7, "09:01")],
    )
    assert actual == [
        (at("10:01"), at("10:00"), 1, None, 0, "Books", 7),
        (at("10:06"), at("10:00"), 2, "b", 4, "Books", 7),
    ]


def test_latest_window_rows_counts_every_version_toward_limit(answer):
    history = [
        overall("10:05", 1, "10:06", bots=None),
        *[overall("10:05", 1, "10:06")] * 46,
    ]
    history += [overall("10:00", 5, "11:00"), overall("10:00", 9, "10:01")]
    actual = answer("latest_window_rows", throughput_history=history)
    assert actual[45:] == [(46, *history[1]), (47, *history[0]), (48, *history[47])]


def test_throughput_series_returns_latest_100_writes_oldest_window_first(answer):
    window_versions = [
        (at("10:05"), None, 2, None, at("10:06") + timedelta(seconds=second))
        for second in range(100)
    ]
    actual = answer(
        "throughput_series",
        throughput_history=[*window_versions, overall("09:00", 1, "11:00", bots=3)],
    )
    assert len(actual) == 100
    assert actual[:2] == [
        (1, at("09:00"), None, 1, 3, 0, at("11:00")),
        (2, at("10:05"), None, 2, 0, 2, at("10:07:39")),
    ]
    assert actual[-1][-1] == at("10:06:01")
