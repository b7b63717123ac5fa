"""Tests that compare the generic operators with brute-force results on the code paths for large, skewed data."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from changefeed.operators import quantiles, ranking, sequences, skew
from changefeed.operators.chains import find_chain_ends
from changefeed.operators.communities import detect_communities
from changefeed.operators.contraction import connected_components
from changefeed.operators.overlap import compute_set_overlaps
from changefeed.operators.pagerank import page_rank
from changefeed.sources.scratch import materialize
from tests import brute_force
from tests.building import make_df
from tests.comparing import collect_sorted_rows

SKEWED_SCHEMA = "key string, place int, value bigint"


def skewed_rows(count=600):
    """Return sorted rows in which about half share one hot key and a few values are null."""
    rng = Random(3)
    keys = ["hot"] * 30 + ["warm"] * 5 + [f"cold{i}" for i in range(25)]
    rows = [
        (rng.choice(keys), position, rng.choice([None, *range(-9, 20)]))
        for position in range(count)
    ]
    return sorted([*rows, ("lone", count, 1)])


@pytest.mark.parametrize("count", [600, 20])
def test_lags_carry_across_range_partitions(spark, as_if_large, count):
    rows, expected = skewed_rows(count), []
    for _, group in groupby(rows, key=lambda row: row[0]):
        previous_values = [None, None]
        for row in group:
            expected.append((*row, previous_values[-1], previous_values[-2]))
            previous_values.append(row[2])
    df = make_df(spark, SKEWED_SCHEMA, rows)
    hot_keys_df = skew.find_hot_keys(df, ["key"])
    assert ("hot",) in collect_sorted_rows(hot_keys_df, "key")
    result_df = sequences.with_lags(
        df, ["key"], ["place"], "value", ["last", "before"], hot_keys_df
    )
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize(("fold", "python_fold"), [(F.sum, sum), (F.max, max)])
def test_running_aggregates_carry_across_range_partitions(
    spark, as_if_large, fold, python_fold
):
    rows = skewed_rows()

    def compute_running_aggregate(key, position):
        values = [
            row[2]
            for row in rows
            if row[0] == key and row[1] > position and row[2] is not None
        ]
        return python_fold(values) if values else None

    df = make_df(spark, SKEWED_SCHEMA, rows)
    result_df = sequences.with_running_aggregates(
        df, ["key"], [desc("place")], fold, "value"
    )
    assert collect_sorted_rows(result_df) == [
        (
            *row,
            compute_running_aggregate(*row[:2]),
            compute_running_aggregate(row[0], -1),
        )
        for row in rows
    ]


def test_percentiles_are_exact(spark, as_if_large):
    rows = [row for row in skewed_rows() if row[2] is not None]
    percents = (1, 50, 95, 100)
    result_df = (
        quantiles.compute_distribution(
            make_df(spark, SKEWED_SCHEMA, rows), ["key"], "value"
        )
        .groupBy("key")
        .agg(*(quantiles.percentile("value", percent) for percent in percents))
    )
    for key, *values in collect_sorted_rows(result_df):
        sorted_values = sorted(row[2] for row in rows if row[0] == key)
        assert values == [
            sorted_values[-(-percent * len(sorted_values) // 100) - 1]
            for percent in percents
        ]


def test_equal_counts_share_a_rank(spark, as_if_large):
    rows = [row for row in skewed_rows() if row[2] is not None]
    ranked_df = ranking.with_count_rank(
        make_df(spark, SKEWED_SCHEMA, rows), ["key"], "value", "rank"
    )
    expected = [
        (*row, 1 + sum(other[0] == row[0] and other[2] > row[2] for other in rows))
        for row in rows
    ]
    assert collect_sorted_rows(ranked_df, "key", "place", "value", "rank") == expected


def test_sampling_detects_hot_key(spark):
    df = spark.range(300_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    ((key, num_splits),) = collect_sorted_rows(skew.find_hot_keys(df, ["key"]))
    assert key == -1
    assert 4 <= num_splits <= 7
    assert skew.find_hot_keys(df.filter("key >= 0"), ["key"]) is None


def test_all_hot_keys_are_split_regardless_of_cardinality(spark, as_if_large):
    df = spark.range(1500 * 12).select("id", (col("id") % 1500).alias("key"))
    assert collect_sorted_rows(skew.find_hot_keys(df, ["key"])) == [
        (key, 3) for key in range(1500)
    ]
    groups_df = spark.range(1400).select(
        col("id").alias("key"), (-col("id")).alias("negated")
    )
    joined_df = skew.join_shuffled(df, groups_df, ["key"], "left")
    expected = [
        (row_id, -(row_id % 1500) if row_id % 1500 < 1400 else None)
        for row_id in range(1500 * 12)
    ]
    assert collect_sorted_rows(joined_df, "id", "negated") == expected


def test_salted_join_preserves_rows_and_spreads_hot_key_across_partitions(
    spark, as_if_large
):
    rows = skewed_rows()
    groups_df = make_df(
        spark, "key string, name string", {(row[0], row[0].upper()) for row in rows}
    )
    joined_df = skew.join_groups(
        make_df(spark, SKEWED_SCHEMA, rows), groups_df, ["key"]
    )
    actual = collect_sorted_rows(joined_df.withColumn("task", spark_partition_id()))
    assert [row[:-1] for row in actual] == [(*row, row[0].upper()) for row in rows]
    assert max(Counter(row[-1] for row in actual).values()) < len(rows) / 3


def test_chains_resolve_to_terminal_nodes(spark, as_if_large):
    chain = [
        (node, node + 1 if node < 20 else None, f"label{node}") for node in range(21)
    ]
    branches = [(node, 10, "joins") for node in range(100, 130)]
    edges_df = make_df(
        spark,
        "node int, successor int, label string",
        [*chain, *branches, (200, None, "alone")],
    )
    expected = [(node, "label20", 20 - node) for node in range(21)]
    expected += [(node, "label20", 11) for node in range(100, 130)]
    assert collect_sorted_rows(find_chain_ends(edges_df)) == [
        *expected,
        (200, "alone", 0),
    ]


def test_connected_components_on_path_star_and_sparse_graphs(spark):
    rng = Random(5)
    path = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1100)]
    sparse = [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    edges = [*path, *star, *sparse, *sparse[:10]]
    components_df = connected_components(
        make_df(spark, "one int, other int", [*edges, (5000, 5000)])
    )
    assert brute_force.group_by_label(
        collect_sorted_rows(components_df)
    ) == brute_force.components(edges)


def test_connected_components_without_broadcasts(spark, as_if_large):
    edges = [(0, node) for node in range(1, 40)] + [(39, 40), (40, 41), (50, 51)]
    components_df = connected_components(make_df(spark, "one int, other int", edges))
    assert brute_force.group_by_label(
        collect_sorted_rows(components_df)
    ) == brute_force.components(edges)


def test_community_detection_recovers_loosely_linked_cliques(spark):
    cliques = [range(start, start + size) for start, size in ((0, 5), (10, 6), (20, 4))]
    sets_by_member = [
        pair for clique in cliques for pair in combinations(clique, 2)
    ] * 3 + [(0, 10), (11, 20)]
    memberships = [
        (name, member) for member, names in enumerate(sets_by_member) for name in names
    ]
    communities_df = detect_communities(
        make_df(spark, "set_name int, member int", memberships)
    )
    assert brute_force.group_by_label(collect_sorted_rows(communities_df)) == set(
        map(frozenset, cliques)
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_community_detection_recovers_many_disjoint_and_loosely_linked_groups(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    groups = [range(10 * i, 10 * i + 2 + i % 4) for i in range(300)]
    bridges = [(10 * i, 10 * i + 11) for i in range(150)]
    # Moving a single set out of its half of this group doesn't improve modularity, but merging the halves does.
    halves = [(5000, 5001), (5002, 5003)] * 3 + [(5001, 5002)]
    sets_by_member = groups * 12 + bridges + halves + [range(0, 2000, 10)]
    memberships = [
        (name, member) for member, names in enumerate(sets_by_member) for name in names
    ]
    communities_df = detect_communities(
        materialize(make_df(spark, "set_name int, member int", memberships))
    )
    labels = dict(collect_sorted_rows(communities_df))

    assert all(len({labels[name] for name in group}) == 1 for group in groups)
    assert brute_force.group_by_label(labels.items()) >= set(
        map(frozenset, [*groups[200:], range(5000, 5004)])
    )
    edge_weights = brute_force.affinities(memberships)
    community_pair_weights = Counter()
    volumes = Counter()
    for pair, weight in edge_weights.items():
        community_pair_weights[frozenset(labels[name] for name in pair)] += weight
    volumes.update(labels[name] for name, _ in memberships)
    for left, right in combinations(volumes, 2):
        assert (
            community_pair_weights[frozenset((left, right))]
            <= volumes[left] * volumes[right] / len(memberships) + 1e-9
        )
    intra_community_edges = [
        (left, right) for left, right in edge_weights if labels[left] == labels[right]
    ]
    assert brute_force.components(intra_community_edges) == brute_force.group_by_label(
        labels.items()
    )


@pytest.mark.parametrize("tile_size", [3, 256])
def test_overlap_counts_members_of_any_number_of_sets(spark, as_if_large, tile_size):
    rng = Random(7)
    sets_by_member = [
        sorted(rng.sample(range(25), rng.choice([1, 2, 2, 3, 7, 25])))
        for _ in range(80)
    ]
    memberships = [
        (name, member) for member, names in enumerate(sets_by_member) for name in names
    ]
    actual = collect_sorted_rows(
        compute_set_overlaps(
            make_df(spark, "set_name int, member int", memberships), tile_size
        )
    )
    expected = Counter(
        pair for names in sets_by_member for pair in combinations(names, 2)
    )
    assert actual == sorted((*pair, count) for pair, count in expected.items())


@pytest.mark.parametrize(
    "weights",
    [
        pytest.param({}, id="no links"),
        pytest.param(
            {(0, 1): 1, (1, 0): 5, (2, 0): 1, (2, 3): 3}, id="closed pair and dead end"
        ),
        pytest.param(
            {(node, node + 1): 1 for node in range(29)} | {(29, 20): 1},
            id="long tail into a ring",
        ),
    ],
)
def test_page_rank_converges_to_fixed_point(spark, weights):
    nodes_df = make_df(spark, "node int", [(node,) for node in range(31)])
    edges_df = make_df(
        spark,
        "source int, target int, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert dict(collect_sorted_rows(page_rank(nodes_df, edges_df))) == pytest.approx(
        brute_force.page_rank(range(31), weights), abs=1e-9
    )
