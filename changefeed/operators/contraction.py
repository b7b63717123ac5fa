"""Connected components of an undirected graph by iterative contraction.

Edges have the columns ``one`` and ``other``. Each pass materializes the contracted graph to a scratch table, and no
step collects a whole component or a node's neighbours in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from changefeed.operators.skew import join_groups
from changefeed.sources.scratch import materialize

# Reusing a hash seed lets merged nodes keep absorbing their neighbours, so dense subgraphs converge faster.
_PASSES_PER_HASH = 4


def min_hash_node(column: str) -> Column:
    """Aggregate to the minimum-hash node: the best hub, since :func:`connected_components` merges into it first."""
    return F.min(_hash_sort_key(column, seed=0))["node"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` with an edge to another node its component (``group``), named after one of its nodes.

    In each pass, every node points to its minimum-hash neighbour and merges into that neighbour's target. With a new
    hash seed, the graph shrinks by a constant factor regardless of topology, so even a long path takes O(log n) passes
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """

    def normalize_edges(graph: DataFrame) -> DataFrame:
        return materialize(
            graph.filter(col("one") != col("other"))
            .select(*_sorted_endpoints())
            .distinct()
        )

    remaining_edges = normalize_edges(edges)
    mappings: list[DataFrame] = []
    while not remaining_edges.isEmpty():
        targets = materialize(
            _min_hash_neighbours(
                remaining_edges, seed=len(mappings) // _PASSES_PER_HASH
            )
        )
        mappings.append(materialize(_replaced(targets, "target", targets)))
        remaining_edges = normalize_edges(
            _contract_edges(remaining_edges, mappings[-1])
        )
    return _resolve_components(edges, mappings)


def _hash_sort_key(column: str, seed: int) -> Column:
    return struct(xxhash64(lit(seed), column).alias("hash"), col(column).alias("node"))


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map every ``node`` to the ``target`` with the minimum hash among itself and its neighbours."""
    min_endpoint = least(_hash_sort_key("one", seed), _hash_sort_key("other", seed))
    candidates = edges.select(
        explode(array("one", "other")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _sorted_endpoints() -> list[Column]:
    return [least("one", "other").alias("one"), greatest("one", "other").alias("other")]


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return _replaced(_replaced(edges, "one", mapping), "other", mapping)


def _replaced(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their targets from ``mapping``."""
    joined = join_groups(df, mapping.toDF(column, "replacement"), [column])
    return joined.withColumn(column, col("replacement")).select(*df.columns)


def _resolve_components(edges: DataFrame, mappings: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node through all mappings. Reverse order joins the small tables first and the full one only once."""
    components = edges.select(
        col("one").alias("node"), col("other").alias("group")
    ).limit(0)
    for mapping in reversed(mappings):
        resolved = join_groups(
            mapping, components.withColumnRenamed("node", "target"), ["target"], "left"
        )
        components = resolved.select("node", coalesce("group", "target").alias("group"))
    return components
