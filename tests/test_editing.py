"""Tests for editor activity, page renames and graph analytics."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import pytest

from changefeed.plans.editing import editors, networks, pages, queries
from tests import brute_force
from tests.building import at, events, message
from tests.comparing import collect_sorted_rows, run_reference_sql


def test_session_ends_only_when_gap_exceeds_30_minutes(spark):
    payloads = [
        message("10:00"),
        message("10:30", "b.example", bot=True),
        message("11:00:00.001"),
        message(user=""),
    ]
    assert collect_sorted_rows(editors.sessions(events(spark, payloads))) == [
        ("Ann", at("10:00"), at("10:30"), 2, 1, 2),
        ("Ann", at("11:00:00.001"), at("11:00:00.001"), 1, 0, 1),
    ]


def test_edit_rate_window_spans_buckets_and_is_end_exclusive(spark):
    def make_edit_burst(user, last_offset):
        offsets = [0, 0, *range(28, 35), last_offset]
        return [
            message(at("09:59:30") + timedelta(seconds=offset), user=user)
            for offset in offsets
        ]

    actual = editors.find_suspected_bots(
        events(spark, make_edit_burst("Fast", 59.999) + make_edit_burst("Nearly", 60))
    )
    assert collect_sorted_rows(actual) == [("Fast", 10, at("09:59:30"), 10)]


def test_rename_chain_can_revisit_earlier_title(spark):
    renames = [
        ("10:00", "A", "B"),
        ("10:00", "B", "Same time"),
        ("10:01", "B", "A"),
        ("10:02", "A", "C"),
    ]
    payloads = [
        message(time, title=old, event_type="log", comment=f"renamed to [[{new}]]")
        for time, old, new in renames
    ]
    payloads[2] = payloads[2].replace(b"renamed", rb"re\u006Eamed")
    actual = collect_sorted_rows(
        pages.resolve_rename_chains(events(spark, payloads)),
        "message_id",
        "final_title",
        "later_renames",
    )
    assert actual == [(1, "C", 2), (2, "Same time", 0), (3, "C", 1), (4, "C", 0)]


def test_coeditor_groups_match_brute_force(spark, any_data):
    human_events = collect_sorted_rows(
        run_reference_sql("human_events", any_data), "editor", "wiki", "title"
    )
    editors_by_page = brute_force.group_by_label(
        (editor, (wiki, title)) for editor, wiki, title in human_events if title
    )
    groups = brute_force.components(editors_by_page)
    expected = sorted(
        (editor, min(group), len(group)) for group in groups for editor in group
    )
    assert collect_sorted_rows(queries.coeditor_groups(spark, any_data)) == expected


def test_flow_rank_matches_brute_force(spark, any_data):
    visits = collect_sorted_rows(
        run_reference_sql("human_events", any_data),
        "editor",
        "event_ts",
        "message_id",
        "wiki",
    )
    transitions = Counter(
        (prev[3], curr[3])
        for prev, curr in pairwise(visits)
        if prev[0] == curr[0] and prev[3] != curr[3]
    )
    expected = brute_force.page_rank((visit[3] for visit in visits), transitions)
    actual = collect_sorted_rows(queries.wiki_flow_rank(spark, any_data))
    assert {wiki: score for wiki, score, _ in actual} == pytest.approx(
        expected, abs=1e-9
    )
    for wiki, _, inbound_count in actual:
        assert inbound_count == sum(
            count for (_, target), count in transitions.items() if target == wiki
        )


def test_community_detection_ignores_bots_and_missing_users(spark):
    wikis_by_user = {
        "Ann": "ab",
        "Bo": "ab",
        "Cy": "b",
        "Di": "xy",
        "Eve": "xy",
        "Flo": "z",
        "": "axz",
        None: "byz",
    }
    payloads = [
        message(wiki=wiki, user=user)
        for user, wikis in wikis_by_user.items()
        for wiki in wikis
    ]
    payloads += [message(wiki=wiki, user="Sweeper", bot=True) for wiki in "abxyz"]
    actual = networks.detect_wiki_communities(
        events(spark, [*payloads, *payloads[:3], None])
    )
    assert collect_sorted_rows(actual) == [
        ("a", "b", 2, 2),
        ("b", "b", 2, 3),
        ("x", "x", 2, 2),
        ("y", "x", 2, 2),
        ("z", "z", 1, 1),
    ]


def test_many_disconnected_wiki_pairs_form_separate_communities(spark):
    payloads = [
        message(wiki=f"{side}{pair}", user=f"editor{pair}")
        for pair in range(300)
        for side in "ab"
    ]
    actual = networks.detect_wiki_communities(events(spark, payloads))
    assert collect_sorted_rows(actual) == sorted(
        (f"{side}{pair}", f"a{pair}", 2, 1) for pair in range(300) for side in "ab"
    )


def test_community_modularity_exceeds_family_baseline_and_no_merge_improves_it(
    spark, sample_data
):
    memberships = set(
        collect_sorted_rows(
            run_reference_sql("human_events", sample_data), "wiki", "editor"
        )
    )
    edge_weights = brute_force.affinities(memberships)
    families = dict(
        collect_sorted_rows(
            run_reference_sql("enriched_events", sample_data), "wiki", "project_family"
        )
    )
    actual = collect_sorted_rows(queries.wiki_communities(spark, sample_data))
    communities = {wiki: community for wiki, community, _, _ in actual}

    sizes = Counter(communities.values())
    editor_counts = Counter(wiki for wiki, _ in memberships)
    assert [(row[0], *row[2:]) for row in actual] == sorted(
        (wiki, sizes[communities[wiki]], count) for wiki, count in editor_counts.items()
    )
    actual_modularity = brute_force.modularity(edge_weights, communities)
    assert actual_modularity > brute_force.modularity(edge_weights, families) + 0.1
    for target, source in combinations(sizes, 2):
        merged = {
            wiki: target if community == source else community
            for wiki, community in communities.items()
        }
        assert brute_force.modularity(edge_weights, merged) <= actual_modularity + 1e-9
