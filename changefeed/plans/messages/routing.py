"""Route log records to an event archive or a dead-letter output so that nothing is dropped silently.

Both outputs are partitions of one table (``route=archive/day=...`` and ``route=dead_letters/day=...``), so the log is
read once and a single commit covers both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from changefeed.functions.times import utc_day
from changefeed.model import LOG_SCHEMA, MESSAGE_FIELDS, build_schema_ddl
from changefeed.plans.messages.validation import VALID, with_verdict

ARCHIVE = "archive"
DEAD_LETTERS = "dead_letters"
PARTITION_COLUMNS = ("route", "day")

_LOG_METADATA_COLUMNS = (
    "message_id",
    "log_partition",
    "log_offset",
    "logged_at",
    "message_key",
)
_ROUTED_SCHEMA = (
    f"{LOG_SCHEMA}, verdict string, event_ts timestamp, {build_schema_ddl(MESSAGE_FIELDS, MESSAGE_FIELDS)}, "
    "route string, day date"
)


def route(records_df: DataFrame) -> DataFrame:
    """Assign each record a route and a partition date.

    Valid events keep their typed fields and use the event date. Invalid records keep their raw payload and use the
    ingestion date.
    """
    is_valid = col("verdict") == VALID
    return with_verdict(records_df, *MESSAGE_FIELDS).select(
        *_LOG_METADATA_COLUMNS,
        when(~is_valid, col("payload")).alias("payload"),
        "verdict",
        *(
            when(is_valid, col(name)).alias(name)
            for name in ("event_ts", *MESSAGE_FIELDS)
        ),
        when(is_valid, ARCHIVE).otherwise(DEAD_LETTERS).alias("route"),
        utc_day(when(is_valid, col("event_ts")).otherwise(col("logged_at"))).alias(
            "day"
        ),
    )


def write_routed(records_df: DataFrame, path: str) -> None:
    """Route a batch of records and write it as partitioned Parquet to ``path``, which must not already exist."""
    route(records_df).write.partitionBy(*PARTITION_COLUMNS).parquet(path)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Read both outputs. Filtering on ``route`` or ``day`` enables partition pruning."""
    return spark.read.schema(_ROUTED_SCHEMA).parquet(path)
