"""Enrich rows with their wiki's project family, language and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, struct, when

from changefeed.functions.text import normalize_domain, is_non_empty
from changefeed.model import DIMENSION_DEFAULTS
from changefeed.operators.skew import join_lookup


def deduplicate_lookup(lookup: DataFrame) -> DataFrame:
    """Deduplicate the manually maintained lookup by exact wiki name, recording the input row count in ``source_rows``.

    Empty strings are treated as null. The row that sorts first is kept intact, so file order doesn't affect the result.
    """
    attributes = struct(
        *(nullif(col(name), lit("")).alias(name) for name in DIMENSION_DEFAULTS)
    )
    return (
        lookup.filter(is_non_empty("wiki"))
        .groupBy("wiki")
        .agg(F.min(attributes).alias("attributes"), count("*").alias("source_rows"))
        .select("wiki", "attributes.*", "source_rows")
    )


def enrich(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join the lookup attributes on ``wiki`` without dropping or duplicating rows. Also supports streaming."""
    attributes = deduplicate_lookup(lookup).drop("source_rows")
    return join_lookup(df, attributes, ["wiki"], "left").fillna(DIMENSION_DEFAULTS)


def audit_lookup_coverage(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Report the match status of every wiki in the events or the lookup, suggesting an entry for near matches."""
    deduped = deduplicate_lookup(lookup)
    candidates = deduped.groupBy(normalize_domain(col("wiki")).alias("folded")).agg(
        F.min("wiki").alias("similar_wiki")
    )
    status = (
        when(col("edit_count").isNull(), "unused")
        .when(col("project_family").isNotNull(), "matched")
        .when(col("source_rows").isNotNull(), "no_family")
        .when(col("similar_wiki").isNotNull(), "near_match")
        .otherwise("unlisted")
    )
    return (
        events.groupBy("wiki")
        .agg(count("*").alias("edit_count"))
        .join(deduped, "wiki", "full")
        .withColumn("folded", normalize_domain(col("wiki")))
        .join(candidates, "folded", "left")
        .select(
            "wiki",
            coalesce("edit_count", lit(0)).alias("edit_count"),
            status.alias("status"),
            when(status == "near_match", col("similar_wiki")).alias("suggested_wiki"),
        )
    )
