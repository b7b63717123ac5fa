"""Brute-force reference implementations for verifying the distributed graph algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping
from itertools import combinations

import numpy as np


def group_by_label(labels: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs into sets of members that share a label."""
    groups = defaultdict(set)
    for member, label in labels:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def components(node_sets: Iterable[Collection]) -> set[frozenset]:
    """Find connected components by merging all collections that share a node."""
    groups: set[frozenset] = set()
    for nodes in node_sets:
        overlapping = {group for group in groups if not group.isdisjoint(nodes)}
        groups = groups - overlapping | {frozenset(nodes).union(*overlapping)}
    return groups


def page_rank(
    nodes: Iterable, weights: Mapping[tuple, float], damping: float = 0.85
) -> dict:
    """Compute PageRank by solving for the stationary distribution of the dense transition matrix."""
    index = {node: i for i, node in enumerate(sorted(set(nodes)))}
    size = len(index)
    links = np.zeros((size, size))
    for (source, target), weight in weights.items():
        links[index[source], index[target]] = weight
    links[links.sum(axis=1) == 0] = 1
    links /= links.sum(axis=1, keepdims=True)
    return dict(
        zip(
            index,
            np.linalg.solve(
                np.eye(size) - damping * links.T, np.full(size, (1 - damping) / size)
            ),
        )
    )


def affinities(memberships: Iterable[tuple]) -> Counter:
    """Compute pairwise set affinities from (set, member) pairs. A member of n sets adds 1 / (n - 1) to each pair."""
    sets_by_member = defaultdict(set)
    for name, member in memberships:
        sets_by_member[member].add(name)
    weights = Counter()
    for names in sets_by_member.values():
        for pair in combinations(sorted(names), 2):
            weights[pair] += 1 / (len(names) - 1)
    return weights


def modularity(weights: Mapping[tuple, float], labels: Mapping) -> float:
    """Compute modularity: the fraction of edge weight within communities minus the fraction expected by chance."""
    total_weight = sum(weights.values())
    internal_weight = 0.0
    strengths = Counter()
    for (source, target), weight in weights.items():
        internal_weight += weight * (labels[source] == labels[target])
        strengths[labels[source]] += weight
        strengths[labels[target]] += weight
    return internal_weight / total_weight - sum(
        (strength / (2 * total_weight)) ** 2 for strength in strengths.values()
    )
