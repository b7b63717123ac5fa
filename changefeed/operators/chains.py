"""Resolve successor chains to their terminal nodes using pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changefeed.operators.skew import join_groups
from changefeed.operators.stacking import union_by_name
from changefeed.sources.scratch import materialize

# Each pass doubles the distance covered, so only a cycle can exceed this limit.
_MAX_PASSES = 62


def find_chain_ends(links: DataFrame) -> DataFrame:
    """Return each node with the ``label`` of its chain's terminal node and the number of ``steps`` to reach it.

    ``links`` has one row per ``node``, with its ``label`` and its ``successor``: another node, or null at the end of a
    chain. Each pass replaces a node's successor with the successor's successor (pointer jumping), so a chain of n nodes
    takes log2(n) passes. Resolved nodes are not materialized again.
    """
    has_successor = col("successor").isNotNull()
    current = materialize(
        links.select(
            "node", "successor", "label", has_successor.cast("bigint").alias("steps")
        )
    )
    resolved: list[DataFrame] = []
    for _ in range(_MAX_PASSES):
        all_nodes = union_by_name([*resolved, current])
        if current.filter(has_successor).isEmpty():
            return all_nodes.select("node", "label", "steps")
        resolved.append(current.filter(~has_successor))
        successors = all_nodes.select(
            col("node").alias("successor"),
            col("successor").alias("beyond"),
            "label",
            col("steps").alias("further_steps"),
        )
        joined = join_groups(
            current.filter(has_successor).drop("label"), successors, ["successor"]
        )
        steps = col("steps") + col("further_steps")
        current = materialize(
            joined.select(
                "node", col("beyond").alias("successor"), "label", steps.alias("steps")
            )
        )
    raise ValueError("the links hold a cycle")
