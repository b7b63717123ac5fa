"""Classify document quality by perplexity under a model of trusted text, with per-language quantile thresholds.

Scoring joins each document's n-grams to the model's sharded counts. To avoid skew, the join is split by frequency. The
most frequent n-grams would be hot keys, so the costs of a bounded number of them are computed once and sent to the
tasks. All other n-grams are counted per document and shuffle-joined to their costs. The split doesn't affect results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    exp,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    sqrt,
    struct,
    try_divide,
)

from changefeed.llm.expressions import sanitize_text
from changefeed.llm.kneser_ney import KneserNey, ngrams
from changefeed.llm.workers import lengths_to_offsets, prepare_workers, slice_texts
from changefeed.operators.quantiles import compute_distribution, percentile
from changefeed.operators.skew import join_lookup, join_shuffled
from changefeed.sources.scratch import materialize

HOT_GRAMS = 2**17

# Costs are negative log probabilities in millionths. Integers make their sum independent of summation order.
_COST_UNITS = 1_000_000
_BYTES_AT_ONCE = 2**19
_NGRAM_STATS_SCHEMA = (
    "n_grams long, hot_cost long, rare array<struct<gram long, copies long>>"
)


def compute_perplexities(
    docs: DataFrame, model: KneserNey, max_hot_grams: int = HOT_GRAMS
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_grams`` and the per-byte ``perplexity`` of each document's full text.

    A null or empty text has a null perplexity. Rows with null or duplicate ids are scored separately.
    """
    prepare_workers(docs.sparkSession)
    order = model.order
    hot_grams = model.counts.orderBy(desc("count"), "gram").limit(max_hot_grams)
    hot_costs = (
        _compute_ngram_costs(model, hot_grams)
        .toArrow()
        .to_pandas()
        .set_index("gram")["cost"]
    )

    @arrow_udf(_NGRAM_STATS_SCHEMA)
    def compute_stats(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_ngram_stats(texts[chunk], order, hot_costs)
                for chunk in slice_texts(texts, _BYTES_AT_ONCE)
            ]
        )

    row_id = monotonically_increasing_id().alias("serial")
    doc_stats = materialize(
        docs.select(
            "doc_id", "lang", compute_stats(sanitize_text()).alias("tally")
        ).select(row_id, "*")
    )
    rare_grams = doc_stats.select("serial", inline("tally.rare"))
    rare_costs = _compute_ngram_costs(model, rare_grams.select("gram").distinct())
    rare_cost_sum = F.sum(col("cost") * col("copies")).alias("rare_cost")
    rare_totals = (
        join_shuffled(rare_grams, rare_costs, ["gram"])
        .groupBy("serial")
        .agg(rare_cost_sum)
    )
    total_cost = col("tally.hot_cost") + coalesce("rare_cost", lit(0))
    perplexity = exp(try_divide(total_cost, "tally.n_grams") / _COST_UNITS).alias(
        "perplexity"
    )
    return doc_stats.join(rare_totals, "serial", "left").select(
        "doc_id", "lang", "tally.n_grams", perplexity
    )


def classify(
    scores: DataFrame,
    keep_percent: int = 75,
    median_ratio: float = 1.25,
    leeway: float = 4.0,
) -> DataFrame:
    """Add a per-language ``threshold`` and a ``kept`` flag to the output of :func:`compute_perplexities`.

    The threshold is the greater of the language's ``keep_percent`` percentile and ``median_ratio`` times its median.
    Only the upper tail of a language can be rejected, and nothing is if the tail is close to the median. Quantiles are
    exact and computed over all documents.

    Log perplexity is a mean of n costs, so its standard error scales with 1 / sqrt(n). It may therefore exceed the log
    threshold by ``leeway`` / sqrt(n), which tolerates noise in short texts without admitting long low-quality ones.
    Set ``median_ratio`` and ``leeway`` to 0 for a plain quantile cutoff.

    The threshold is inclusive. Documents with a null perplexity are rejected. Null languages form their own group.
    """
    materialized_scores = materialize(
        scores.select(
            "doc_id", struct("lang").alias("language"), "n_grams", "perplexity"
        )
    )
    quantile = percentile("perplexity", keep_percent)
    median = percentile("perplexity", 50)
    distribution = compute_distribution(
        materialized_scores.dropna(subset="perplexity"), ["language"], "perplexity"
    )
    thresholds = distribution.groupBy("language").agg(
        greatest(quantile, median * median_ratio).alias("threshold")
    )
    max_perplexity = col("threshold") * exp(try_divide(lit(leeway), sqrt("n_grams")))
    is_kept = coalesce(col("perplexity") <= max_perplexity, lit(False)).alias("kept")
    with_thresholds = join_lookup(
        materialized_scores, materialize(thresholds), ["language"], "left"
    )
    return with_thresholds.select(
        "doc_id", "language.lang", "n_grams", "perplexity", "threshold", is_kept
    )


def _compute_ngram_costs(model: KneserNey, grams: DataFrame) -> DataFrame:
    cost = F.round(-log("probability") * _COST_UNITS).cast("long")
    return model.probabilities(grams).select("gram", cost.alias("cost"))


def _compute_ngram_stats(
    texts: pa.Array, order: int, hot_costs: pd.Series
) -> pa.StructArray:
    """Return each text's n-gram count, the total cost of its hot n-grams, and its other n-grams with their counts."""
    gram_counts = pc.binary_length(texts).to_numpy().astype(np.int64)
    gram_counts += gram_counts > 0
    offsets = lengths_to_offsets(gram_counts)
    grams = ngrams(texts, order)
    hot_indices = hot_costs.index.get_indexer(grams)
    cumulative_costs = lengths_to_offsets(
        np.append(hot_costs.to_numpy(), 0)[hot_indices]
    )

    rare_positions = np.flatnonzero(hot_indices < 0)
    codes, unique_grams = pd.factorize(grams[rare_positions])
    packed_keys, counts = np.unique(
        (np.searchsorted(offsets, rare_positions, "right") - 1) << 32 | codes,
        return_counts=True,
    )
    entries = pa.StructArray.from_arrays(
        [unique_grams[packed_keys & 0xFFFFFFFF], counts], ["gram", "copies"]
    )
    rare_grams = pa.ListArray.from_arrays(
        np.searchsorted(packed_keys >> 32, np.arange(len(offsets))).astype(np.int32),
        entries,
    )
    return pa.StructArray.from_arrays(
        [gram_counts, np.diff(cumulative_costs[offsets]), rare_grams],
        ["n_grams", "hot_cost", "rare"],
    )
