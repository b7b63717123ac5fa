"""Named queries over a data directory's message log and wiki lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.model import DIMENSION_DEFAULTS, MESSAGE_FIELDS
from changefeed.plans.messages import audits, codec, delays, enrichment, routing
from changefeed.plans.messages.stored import read_valid_events
from changefeed.sources.lookup import publish_lookup
from changefeed.sources.scratch import scratch_path
from changefeed.sources.tables import read_table


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every logged message into typed fields on a best-effort basis."""
    return codec.decode(read_table(spark, data_dir, "message_log")).select(
        "message_id", *MESSAGE_FIELDS
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route log records to the event archive or dead-letter output and return each record's validation verdict."""
    output_dir = scratch_path(spark, "validated")
    routing.write_routed(read_table(spark, data_dir, "message_log"), output_dir)
    return routing.read_routed(spark, output_dir).select(
        "message_id", "verdict", "event_ts", "wiki"
    )


def lookup_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lookup table as CSV, read it back and deduplicate it by wiki."""
    published_df = publish_lookup(
        read_table(spark, data_dir, "wiki_lookup"), scratch_path(spark, "lookup")
    )
    return enrichment.deduplicate_lookup(published_df)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every valid event with its wiki's project family, language and region."""
    events_df = read_valid_events(spark, data_dir, "event_type", "bot")
    enriched_df = enrichment.enrich(
        events_df, read_table(spark, data_dir, "wiki_lookup")
    )
    return enriched_df.select(
        "message_id", "event_ts", "wiki", "event_type", "bot", *DIMENSION_DEFAULTS
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing wikis and unused entries in the lookup table to guide corrections."""
    return enrichment.audit_lookup_coverage(
        read_valid_events(spark, data_dir), read_table(spark, data_dir, "wiki_lookup")
    )


def message_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, nulls and type mismatches per message field, including those that pass validation."""
    return audits.audit_field_conformance(read_table(spark, data_dir, "message_log"))


def duplicate_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payloads logged by retries."""
    return audits.find_duplicate_payloads(read_table(spark, data_dir, "message_log"))


def log_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load, missing offsets and hottest key of each log partition."""
    return audits.audit_partitions(read_table(spark, data_dir, "message_log"))


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ingestion lag percentiles and the number of future-dated events per hour."""
    return delays.compute_hourly_lag(read_valid_events(spark, data_dir))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events the streaming aggregation would drop under each of six watermark delays."""
    return delays.count_drops_by_watermark_delay(read_valid_events(spark, data_dir))
