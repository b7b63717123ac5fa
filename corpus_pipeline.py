"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. The two learned filters are
trained on that directory's tables, so whether a document passes doesn't depend on the other input rows. Every stage
except the last returns complete input rows, preserving any extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.llm import language, mixing, packing, quality_rules, simhash
from changefeed.llm.queries import (
    MIX,
    PACKED_END_ID,
    SEQUENCE_TOKENS,
    load_word_encoder,
)
from changefeed.llm.tables import read_corpus_table
from changefeed.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters (including null text) or in which no corpus language has a majority."""
    return language.filter_by_language(
        docs,
        language.train_language_model(read_corpus_table(spark, sf_dir, "documents")),
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or match a rule learned from the quality labels."""
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality_rules.filter_by_quality(
        docs, quality_rules.learn_quality_rules(*training_tables)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the row with the lowest ID in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, so each appears zero, one or two times."""
    return mixing.mix(docs, MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token IDs and packed position. A document sampled twice is packed twice."""
    return packing.pack_pieces(
        packing.tokenize_into_pieces(
            docs, load_word_encoder(PACKED_END_ID), SEQUENCE_TOKENS
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
