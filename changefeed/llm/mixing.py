"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled for every pass. A document's virtual finish time is its source's
cumulative word count up to and including that document, divided by the source's target. Sorting by finish time
interleaves the sources so that every prefix of the mix has the target proportions, and the mix ends when the budget is
exhausted (Demers, Keshav and Shenker, "Analysis and simulation of a fair queueing algorithm", 1989).

Both running sums are computed over range partitions of narrow rows, so a source that dominates the corpus is spread
across all tasks. Only built-in functions are used, and neither documents nor sources are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from changefeed.llm.expressions import words
from changefeed.llm.rows import fetch_rows, row_key
from changefeed.operators.sequences import with_running_aggregates
from changefeed.operators.skew import join_lookup
from changefeed.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, defaulting to ``others``. The key None matches the null source."""
    if min([others, *weights.values()]) < 0:
        raise ValueError("weights can't be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(others))))

    return assign_weights


def repeating_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with the null source last."""
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative one")

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_aggregates(
            sources.withColumn("turn", lit(1)),
            [],
            [asc_nulls_last("source")],
            F.sum,
            "turn",
        )
        weight = get(
            lit([float(weight) for weight in weights]),
            (_before("turn") % len(weights)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weigh: function that assigns a weight to each source.
        budget: size of the mix, as a multiple of the corpus word count.
        max_passes: maximum number of times a document can be selected. A source's target is capped at this multiple of
            its size, and the excess is redistributed to the other sources by weight.
        seed: random seed for the document order.
    """

    weigh: WeightFunction
    budget: float = 1.0
    max_passes: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_passes < 1:
            raise ValueError(
                "the budget can't be negative, and there must be at least one pass"
            )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the selected rows in mix order, with all their columns. A document appears once per selection.

    Null is treated as a separate source. Documents without words, including null texts, are never selected. Each row
    is a separate document, even if its id is null or duplicated. Ties are broken by a row hash, so the result is
    deterministic. Empty input produces an empty mix.
    """
    selected = (
        build_schedule(docs, config).filter("is_taken").select("key", "mix_start")
    )
    return fetch_rows(docs, selected).orderBy("mix_start").select("row.*")


def summarize_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's ``size``, its source's size and ``target``, and the words ``taken`` by :func:`mix`."""
    doc_columns = ["doc_id", "size", "source_size", "target"]
    times_taken = count_if("is_taken").alias("times_taken")
    first_start = F.min(when(col("is_taken"), col("mix_start"))).alias("first_start")
    words_taken = (col("size") * col("times_taken")).alias("taken")
    return (
        build_schedule(docs, config)
        .withColumn("doc_id", col("key.doc_id"))
        .groupBy("serial", "source", *doc_columns)
        .agg(times_taken, first_start)
        .select(*doc_columns, words_taken, "source", "times_taken", "first_start")
    )


def build_schedule(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document and pass, with its ``finish_time``, word offset ``mix_start`` and ``is_taken``."""
    word_count = size(words(col("text"))).cast("long").alias("size")
    # Wrapping the source in a struct makes the join key null-safe. The materialized id distinguishes duplicate rows.
    queue_key = struct("source").alias("queue")
    doc_sizes = materialize(
        docs.select(
            row_key(),
            queue_key,
            word_count,
            monotonically_increasing_id().alias("serial"),
        )
    )
    targets = materialize(_allocate_budget(doc_sizes, config))

    passes = doc_sizes.withColumn(
        "pass", explode(sequence(lit(1), lit(config.max_passes)))
    )
    shuffled = passes.withColumn(
        "lot", xxhash64(lit(config.seed), "pass", "key.doc_id")
    )
    queue_order = ["pass", "lot", "key", "serial"]
    queued = join_lookup(
        with_running_aggregates(shuffled, ["queue"], queue_order, F.sum, "size"),
        targets,
        ["queue"],
    )
    finish_time = try_divide(_before("size") + col("size"), "target").alias(
        "finish_time"
    )
    with_finish_time = queued.select(
        *shuffled.columns, "source_size", "target", "budget", finish_time
    )

    interleaved = with_running_aggregates(
        with_finish_time,
        [],
        [asc_nulls_last("finish_time"), *queue_order],
        F.sum,
        "size",
    )
    is_taken = (
        (col("size") > 0)
        & (col("target") > 0)
        & (_before("size") + col("size") <= col("budget"))
    )
    output_columns = [
        "key",
        "serial",
        "queue.source",
        "pass",
        "size",
        "source_size",
        "target",
        "finish_time",
    ]
    return interleaved.select(
        *output_columns, _before("size").alias("mix_start"), is_taken.alias("is_taken")
    )


def _allocate_budget(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget in proportion to weight, capping each source at its limit.

    Sources saturate in ascending order of limit / weight. For each source, assume that exactly the preceding sources
    are saturated and compute the remaining words per unit of weight. The actual allocation rate is the maximum of these.
    """
    sources = (
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("queue.source"))
    )
    limit = when(col("weight") > 0, col("source_size") * config.max_passes).otherwise(0)
    saturation_order = [try_divide("limit", "weight"), "queue"]
    weighted = config.weigh(sources).withColumn("limit", limit)
    running_totals = materialize(
        with_running_aggregates(
            weighted, [], saturation_order, F.sum, "limit", "weight", "source_size"
        )
    )
    budget = col("source_size_overall") * float(config.budget)
    words_per_weight = try_divide(
        budget - _before("limit"), col("weight_overall") - _before("weight")
    )
    target = least(
        col("limit").cast("double"),
        col("weight") * running_totals.select(F.max(words_per_weight)).scalar(),
    )
    return running_totals.select(
        "queue", "source_size", target.alias("target"), budget.alias("budget")
    )


def _before(name: str) -> Column:
    return coalesce(f"{name}_before", lit(0))
