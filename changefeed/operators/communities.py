"""Louvain community detection for sets that share members, computed directly on the membership table.

A member of n sets contributes an edge of weight 1 / (n - 1) to each pair of them. These edges are never materialized:
the weight between a set and a label is derived from per-member label counts. An iteration costs one operation per
membership and label of its member. That is n * n per member initially, and decreases as labels merge.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from changefeed.operators.contraction import connected_components, min_hash_node
from changefeed.operators.skew import is_broadcastable, join_groups
from changefeed.sources.scratch import materialize

# Weights are multiples of 1 / _FIXED_POINT_SCALE. Gains are exact, so results are deterministic and moves cannot cycle.
_FIXED_POINT_SCALE = 10**12
_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"

# Move only a fraction of the nodes per iteration; neighbours that always move together would swap labels indefinitely.
_MOVE_FRACTION = 0.75


def detect_communities(
    memberships: DataFrame, max_local_operations: int = 500_000
) -> DataFrame:
    """Assign a ``community``, named after one of its sets, to each ``set_name`` that shares a ``member`` with another.

    ``memberships`` is a materialized table with one row per set and member. Every set starts as a node with its own
    label, and nodes change labels until no move improves modularity. Each connected component of a label is then
    contracted into one node, and the search repeats until convergence. As a result, every community is connected, and
    merging any two would not improve modularity.

    Args:
        max_local_operations: a broadcastable table whose first iteration needs at most this many operations is
            processed on the driver to avoid launching many tiny jobs. Nodes then move sequentially, so the search may
            converge to a different local optimum.
    """
    set_count = col("sets")
    degrees = materialize(
        memberships.groupBy("member")
        .agg(F.count("*").alias("sets"))
        .filter(set_count > 1)
    )
    weight = floor(_FIXED_POINT_SCALE / (set_count - 1)).alias("weight")
    weighted = materialize(
        join_groups(memberships, degrees, ["member"]).select(
            "member", "set_name", weight
        )
    )
    if (
        not is_broadcastable(weighted)
        or (degrees.agg(F.sum(set_count * set_count)).first()[0] or 0)
        > max_local_operations
    ):
        return _search_communities(weighted)
    communities = _search_communities_locally(weighted.collect())
    schema = weighted.select("set_name", col("set_name").alias("community")).schema
    return weighted.sparkSession.createDataFrame(
        pa.table([list(communities), list(communities.values())], schema.names), schema
    )


def _search_communities(memberships: DataFrame) -> DataFrame:
    """Run Louvain level by level. In ``links``, ``times`` counts a member's occurrences in the sets of a ``node``."""
    communities = materialize(
        memberships.select("set_name", col("set_name").alias("node")).distinct()
    )
    while True:
        assigned = join_groups(memberships, communities, ["set_name"])
        links = materialize(
            assigned.groupBy("member", "node", "weight").agg(
                F.count("*").alias("times")
            )
        )
        components = materialize(_split_into_components(links, _optimize_labels(links)))
        if components.isEmpty():
            return communities.withColumnRenamed("node", "community")
        merged = join_groups(communities, components, ["node"], "left")
        communities = materialize(
            merged.select("set_name", coalesce("group", "node").alias("node"))
        )


def _optimize_labels(links: DataFrame) -> DataFrame:
    """Return the ``label`` of each ``node`` once no move improves modularity.

    Individually beneficial moves can reduce modularity when applied together. Such an iteration is retried with half
    as many moves, down to the single best move.
    """
    nodes = materialize(links.groupBy("node").agg(F.sum("times").alias("strength")))
    total_strength = nodes.agg(F.sum("strength")).first()[0] or 0
    moves = _find_best_moves(
        links, nodes.withColumn("label", col("node")), total_strength
    )
    summary = _summarize_moves(moves)
    move_fraction = _MOVE_FRACTION
    seeds = count()
    while summary.keenest is not None:
        sample_hash = pmod(xxhash64(lit(next(seeds)), "node"), lit(_FIXED_POINT_SCALE))
        should_move = (sample_hash < int(move_fraction * _FIXED_POINT_SCALE)) | (
            col("node") == summary.keenest
        )
        label = when(should_move, col("to")).otherwise(col("label")).alias("label")
        trial_moves = _find_best_moves(
            links, moves.select("node", "strength", label), total_strength
        )
        if (
            trial_summary := _summarize_moves(trial_moves)
        ).modularity > summary.modularity:
            moves = trial_moves
            summary = trial_summary
            move_fraction = min(2 * move_fraction, _MOVE_FRACTION)
        else:
            move_fraction /= 2
    return moves.select("node", "label")


def _find_best_moves(
    links: DataFrame, labelled_nodes: DataFrame, total_strength: int
) -> DataFrame:
    """Compute each node's current label score (``worth``), target label (``to``) and modularity ``gain``."""
    members = join_groups(links, labelled_nodes, ["node"])
    label_counts = members.groupBy("member", col("label").alias("to")).agg(
        F.sum("times").alias("met")
    )
    volumes = labelled_nodes.groupBy(col("label").alias("to")).agg(
        F.sum("strength").alias("volume"), (F.count("*") == 1).alias("is_lone")
    )
    occurrences = col("times")
    strength = col("strength")
    is_current = col("to") == col("label")
    edge_weight = (
        col("weight").cast(_INTEGER_DECIMAL_TYPE)
        * occurrences
        * (col("met") - occurrences * is_current.cast("int"))
    )
    score = col("pull") * total_strength - strength.cast(
        _INTEGER_DECIMAL_TYPE
    ) * _FIXED_POINT_SCALE * (col("volume") - strength * is_current.cast("int"))
    candidate = struct(
        score.alias("worth"), is_current, xxhash64("to").alias("lot"), "to", "is_lone"
    )
    current, best = col("own"), col("best")
    # Break symmetry by hash: only one of two singletons may join the other, or they would just swap labels.
    skip_move = current["is_lone"] & best["is_lone"] & (current["lot"] > best["lot"])
    target_label = when(skip_move, col("label")).otherwise(best["to"]).alias("to")
    return materialize(
        members.join(label_counts, "member")
        .groupBy("node", "strength", "label", "to")
        .agg(F.sum(edge_weight).alias("pull"))
        .join(volumes, "to")
        .groupBy("node", "strength", "label")
        .agg(
            F.max(when(is_current, candidate)).alias("own"),
            F.max(candidate).alias("best"),
        )
        .select(
            "node",
            "strength",
            "label",
            target_label,
            "own.worth",
            (best["worth"] - current["worth"]).alias("gain"),
        )
    )


def _summarize_moves(moves: DataFrame) -> Row:
    """Return ``modularity`` (up to a fixed scale and offset) and ``keenest``, the top-gain node to move, if any."""
    max_gain_node = F.max(when(col("to") != col("label"), struct("gain", "node")))[
        "node"
    ]
    return moves.agg(
        F.sum("worth").alias("modularity"), max_gain_node.alias("keenest")
    ).first()


def _split_into_components(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the component (``group``) of each ``node`` that shares a member with another node of the same label."""
    members = materialize(join_groups(links, labels, ["node"]))
    hubs = materialize(
        members.groupBy("member", "label").agg(min_hash_node("node").alias("other"))
    )
    edges = join_groups(members, hubs, ["member", "label"]).select(
        col("node").alias("one"), "other"
    )
    return connected_components(edges)


def _search_communities_locally(memberships: Sequence[Row]) -> dict:
    """Run the in-memory equivalent of :func:`_search_communities` on the driver."""
    weights = {member: weight for member, _, weight in memberships}
    communities = {set_name: set_name for _, set_name, _ in memberships}
    while True:
        links = {node: Counter() for node in sorted(communities.values())}
        for member, set_name, _ in memberships:
            links[communities[set_name]][member] += 1
        components = _split_into_components_locally(
            links, _optimize_labels_locally(links, weights)
        )
        if all(node == component for node, component in components.items()):
            return communities
        communities = {
            set_name: components[node] for set_name, node in communities.items()
        }


def _optimize_labels_locally(links: Mapping, weights: Mapping) -> dict:
    """Move each node to its best label sequentially until the labels converge."""
    labels = {}
    volumes = Counter()
    label_counts = defaultdict(Counter)
    for node, members in links.items():
        labels[node], volumes[node] = node, members.total()
        for member, occurrences in members.items():
            label_counts[member][node] = occurrences
    total_strength = volumes.total()
    previous_labels = None
    while labels != previous_labels:
        previous_labels = dict(labels)
        for node, members in links.items():
            current, strength, edge_weights = labels[node], members.total(), Counter()
            volumes[current] -= strength
            for member, occurrences in members.items():
                label_counts[member] -= {current: occurrences}
                for label, other_occurrences in label_counts[member].items():
                    edge_weights[label] += (
                        weights[member] * occurrences * other_occurrences
                    )
            *_, best = max(
                (
                    edge_weights[target] * total_strength
                    - strength * _FIXED_POINT_SCALE * volumes[target],
                    target == current,
                    target,
                )
                for target in (current, *edge_weights)
            )
            labels[node] = best
            volumes[best] += strength
            for member, occurrences in members.items():
                label_counts[member][best] += occurrences
    return labels


def _split_into_components_locally(links: Mapping, labels: Mapping) -> dict:
    """Map each node to the first node of its connected component within its label."""
    neighbours, components = defaultdict(list), {}
    for node, members in links.items():
        for member in members:
            neighbours[member, labels[node]].append(node)
    for root in links:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += [
                    neighbour
                    for member in links[node]
                    for neighbour in neighbours.pop((member, labels[node]), ())
                ]
    return components
