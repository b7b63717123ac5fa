"""Quality rules: two fixed checks, followed by a decision list that is learned from labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from changefeed.llm.decision_list import DecisionList, learn_decision_list
from changefeed.llm.labels import aggregate_quality_labels
from changefeed.llm.rows import with_struct_fields
from changefeed.llm.text_counts import text_counts
from changefeed.llm.workers import prepare_workers

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rejection rules from up to ``max_examples`` labelled documents, sampled by a hash of their ids.

    Documents below the minimum length are excluded, since they are rejected anyway and their ratios are mostly noise.
    No rules are learned unless both classes are present.
    """
    prepare_workers(docs.sparkSession)
    id_hash = xxhash64("doc_id")
    sampled_labels = broadcast(
        aggregate_quality_labels(labels).orderBy(id_hash).limit(max_examples)
    )
    counts = col("counts")
    features = _build_features(counts)
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(id_hash.alias("lot"), "is_good", text_counts().alias("counts"))
        .select(
            "lot", "is_good", *(value.alias(name) for name, value in features.items())
        )
        .orderBy("lot", *features)
        .limit(max_examples)
        .toArrow()
        .to_pandas()
    )
    training_set = examples[examples["n_words"] >= MIN_WORDS]
    return learn_decision_list(
        {name: training_set[name].to_numpy() for name in features},
        ~training_set["is_good"].to_numpy(bool),
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add or replace the ``REPORTED_COUNTS``, ``base_failed``, ``kept`` and ``failed_rule`` columns.

    A text fails the fixed checks if it has fewer than 20 words (including null or empty text), or if over 30 percent
    of its words are in repeated windows. A document is kept if it passes both checks and no rule rejects it. Each row
    is evaluated independently on its full text.
    """
    prepare_workers(docs.sparkSession)
    return with_struct_fields(docs, _build_quality_result(rules))


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with their columns unchanged."""
    prepare_workers(docs.sparkSession)
    return docs.where(_build_quality_result(rules)["kept"])


def _build_quality_result(rules: DecisionList) -> Column:
    counts = text_counts()
    word_count = counts["n_words"]
    base_failed = (word_count < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * word_count
    )
    failed_rule = rules.first_match(_build_features(counts))
    return struct(
        *(counts[name].alias(name) for name in REPORTED_COUNTS),
        base_failed.alias("base_failed"),
        (~base_failed & failed_rule.isNull()).alias("kept"),
        failed_rule.alias("failed_rule"),
    )


def _build_features(counts: Column) -> dict[str, Column]:
    """Build the rule features. The ratios are nearly length-independent, so rules generalise to very long texts."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    word_count = counts["n_words"]
    char_count = counts["word_chars"]
    return {
        "n_words": word_count.cast("double"),
        "mean_word_length": safe_divide(char_count, word_count),
        "symbols_per_word": safe_divide(counts["n_symbols"], word_count),
        "stops_per_word": safe_divide(counts["n_stops"], word_count),
        "capital_share": safe_divide(counts["n_capitals"], char_count),
        "digit_share": safe_divide(counts["n_digits"], char_count),
        "echo_share": safe_divide(counts["n_echoes"], word_count),
        "dup_line_share": safe_divide(counts["n_dup_lines"], counts["n_lines"]),
    }
