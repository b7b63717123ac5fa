"""Weighted PageRank using iterative joins, accelerated by extrapolation.

Restarts and the scores of dangling nodes are both distributed uniformly. Scores are therefore proportional to the
solution of ``score = 1 + damping * inflow``, and each iteration is a join and a sum with no global aggregation.

Plain power iteration converges slowly when a few nodes link only to each other. After each pass of several steps,
the iterates are therefore combined using the weights that minimize the residual (reduced rank
extrapolation; Sidi, "Vector extrapolation methods with applications to solution of large systems of equations and to
PageRank computations", 2008). Only the small Gram matrix of the score deltas is collected to the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    broadcast,
    col,
    element_at,
    greatest,
    lit,
    posexplode,
    transform,
    when,
)

from changefeed.operators.skew import is_broadcastable
from changefeed.operators.stacking import union_by_name
from changefeed.sources.scratch import materialize

_STEPS_PER_PASS = 8
_MAX_PASSES = 100


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Scores sum to 1, with a total error below ``tolerance``.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``.
    """
    transitions = materialize(_build_transitions(nodes, edges))
    if is_broadcastable(transitions):
        transitions = broadcast(transitions)
    scores = nodes.withColumn("score", lit(1.0))
    for _ in range(_MAX_PASSES):
        iterates = materialize(_run_power_iterations(scores, transitions, damping))
        weights, residual = _solve_extrapolation_weights(iterates)
        extrapolated = sum(
            col("trail")[step] * float(weight) for step, weight in enumerate(weights, 1)
        )
        # Exact unnormalized scores are at least 1, so clamping an extrapolated score can only reduce its error.
        scores = iterates.select(
            "node", greatest(extrapolated, lit(1.0)).alias("score")
        )
        if 2 * residual / (1 - damping) < tolerance:
            return scores.withColumn(
                "score", col("score") / scores.select(F.sum("score")).scalar()
            )
    raise RuntimeError(
        f"PageRank didn't come within {tolerance} in {_MAX_PASSES * _STEPS_PER_PASS} steps"
    )


def _build_transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``node`` to ``target`` transition probabilities (``share``). Zero-weight self-loops retain all nodes."""
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    probability = col("weight") / col("total")
    transitions = edges.join(totals, "source").select(
        col("source").alias("node"), "target", probability.alias("share")
    )
    return union_by_name(
        [
            transitions,
            nodes.select("node", col("node").alias("target"), lit(0.0).alias("share")),
        ]
    )


def _run_power_iterations(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Run one pass of power iterations. ``trail`` holds a node's initial score and its score after each iteration."""
    history, target = col("trail"), col("target")
    target_history = any_value(when(col("share") == 0, history), ignoreNulls=True)
    updated_history = array_append(
        target_history, 1 + damping * F.sum(element_at(history, -1) * col("share"))
    )
    iterates = scores.select("node", array("score").alias("trail"))
    for _ in range(_STEPS_PER_PASS):
        iterates = (
            iterates.join(transitions, "node")
            .groupBy(target)
            .agg(updated_history)
            .toDF("node", "trail")
        )
    return iterates


def _solve_extrapolation_weights(iterates: DataFrame) -> tuple[np.ndarray, float]:
    """Return the weights, summing to 1, that minimize the combined score deltas, along with the residual.

    Deltas are normalized by their node's score. The residual bounds the sum of all deltas relative to the total score.
    """
    history = col("trail")
    score = element_at("trail", -1)
    deltas = transform(
        F.slice(history, 2, _STEPS_PER_PASS),
        lambda next_score, step: next_score - history[step],
    )
    gram_entries = (
        iterates.select(score.alias("score"), deltas.alias("changes"))
        .select("*", posexplode("changes").alias("row", "one"))
        .select("*", posexplode("changes").alias("column", "other"))
        .groupBy("row", "column")
        .agg(F.sum(col("one") * col("other") / col("score")) / F.sum("score"))
    )
    gram = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
    for row, column, inner_product in gram_entries.collect():
        gram[row, column] = inner_product

    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return np.eye(_STEPS_PER_PASS)[-1], float(norms[-1])
    # Later deltas are nearly collinear, so scale and slightly regularize the matrix before solving.
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + 1e-13 * np.eye(_STEPS_PER_PASS), 1 / norms
        )
        / norms
    )
    return weights / weights.sum(), math.sqrt(1 / weights.sum())
