"""Queries that run the corpus operators with production settings on the full tables of a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, lit

from changefeed.llm import (
    language,
    mixing,
    packing,
    perplexity,
    quality_rules,
    sharding,
    simhash,
)
from changefeed.llm.kneser_ney import train_kneser_ney
from changefeed.llm.labels import get_good_texts
from changefeed.llm.pages.extraction import extract_main_text, train_extractor
from changefeed.llm.pages.labelling import generate_labelled_pages
from changefeed.llm.tables import read_corpus_table
from changefeed.llm.token_store import TokenStore
from changefeed.llm.tokens import Encoder, checksums
from changefeed.sources.scratch import scratch_path

MIX = mixing.MixConfig(mixing.repeating_weights([3, 1, 2]), budget=1.5, max_passes=2)
SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
PACKED_END_ID = 1
STORED_END_ID = 2
LANGUAGE_FOLDS = 5


def load_word_encoder(end_id: int, tokenizer_dir: str | None = None) -> Encoder:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return Encoder.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        end_id,
        by_word=True,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    return mixing.summarize_mix(read_corpus_table(spark, data_dir, "documents"), MIX)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, clustered by language, source and length.

    The shards are written to the shared scratch directory; ``size`` and ``text_crc32`` come from the texts read back.
    ``grown_shard`` is null: changing the shard count repartitions the curve, so an id alone can't determine the shard.
    """
    balance = "bytes"
    docs = read_corpus_table(spark, data_dir, "documents")
    path = scratch_path(spark, "shards")
    plan = sharding.plan_shards(docs, SHARD_DIMENSIONS, SHARDS, balance)
    sharding.write_shards(docs, plan, path, keep_index=True)
    sharded_docs = spark.read.schema(
        f"{docs.schema.toDDL()}, slot long, curve_index long, shard int"
    ).parquet(path)
    return sharded_docs.withMetadata(
        "curve_index", plan.schema["curve_index"].metadata
    ).select(
        "doc_id",
        *sharding.text_metrics(),
        lit(balance).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return the position of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, load_word_encoder(PACKED_END_ID), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, using a model trained on a weakly labelled sample of the pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, train_extractor(generate_labelled_pages(pages))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, using a model trained on all documents labelled good."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_kneser_ney(
        get_good_texts(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return perplexity.classify(perplexity.compute_perplexities(docs, model))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read back each one's position, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store = TokenStore(spark, scratch_path(spark, "tokens"))
    store.write(docs, load_word_encoder(STORED_END_ID), ["lang", "source"])
    checksum = arrow_udf(checksums, "long")("token_ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and the results of the fixed checks and learned quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_quality_rules(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return quality_rules.evaluate_quality(docs, rules).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text. ``held_out`` marks the fifth excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS).eqNullSafe(0)
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = language.train_language_model(docs.filter(~col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


ALL_QUERIES = (
    source_mix,
    simhash_groups,
    hilbert_shards,
    packed_pieces,
    main_texts,
    perplexity_quality,
    stored_tokens,
    rule_quality,
    predicted_languages,
)
