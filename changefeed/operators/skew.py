"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from changefeed.sources.scratch import materialize

# Session settings: the row count threshold for splitting a key across tasks, and the maximum on-disk size in bytes of a
# broadcast table.
HOT_KEY_ROWS_SETTING = "spark.changefeed.hotKeyRows"
BROADCAST_BYTES_SETTING = "spark.changefeed.broadcastBytes"
_DEFAULTS = {HOT_KEY_ROWS_SETTING: 20_000, BROADCAST_BYTES_SETTING: 10 * 2**20}

# Maximum number of hot keys to collect to the driver and broadcast. Larger results are materialized as a table.
_MAX_COLLECTED_KEYS = 1000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS = 100

_LOOKUP_SALTS = 32


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys and the number of ``parts`` to split each into, or None if there are no hot keys.

    Hot keys are detected by sampling, which only affects performance. The result is computed once and has a broadcast
    hint if it is small enough. Joining to a larger result requires a shuffle, and Spark splits the skewed partitions.
    """
    threshold = _get_setting(df, HOT_KEY_ROWS_SETTING)
    fraction = min(_SAMPLED_ROWS / threshold, 1.0)
    num_splits = ceil(count("*") / (fraction * threshold)).alias("parts")
    splits_per_key = (
        df.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(num_splits)
    )
    hot_keys = splits_per_key.filter(col("parts") > 1)
    collected = hot_keys.limit(_MAX_COLLECTED_KEYS + 1).toArrow()
    if collected.num_rows > _MAX_COLLECTED_KEYS:
        materialized = materialize(hot_keys)
        return (
            broadcast(materialized) if is_broadcastable(materialized) else materialized
        )
    return (
        broadcast(df.sparkSession.createDataFrame(collected))
        if collected.num_rows
        else None
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a table's underlying files fit within the broadcast threshold; False if the size is unknown."""
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_in_bytes <= _get_setting(df, BROADCAST_BYTES_SETTING)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a batch or stream to a much smaller materialized lookup table, scanning ``df`` only once.

    If the lookup is too large to broadcast, every key is salted and the lookup is replicated for each salt.
    """
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return _salted_join(df, lookup, keys, lit(_LOOKUP_SALTS), how)


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group values back to their rows, where there may be nearly as many groups as rows.

    ``groups`` is a materialized table with one row per key. It is broadcast if it is small enough.
    """
    if is_broadcastable(groups):
        return df.join(broadcast(groups), list(keys), how)
    return join_shuffled(df, groups, keys, how)


def join_shuffled(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with one row per key, salting only the hot keys. A large ``df`` is scanned twice."""
    hot_keys = None if is_broadcastable(df) else find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(groups, list(keys), how)
    sides = (side.join(hot_keys, list(keys), "left") for side in (df, groups))
    return _salted_join(*sides, keys, coalesce("parts", lit(1)), how).drop("parts")


def _salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_salts: Column, how: str
) -> DataFrame:
    """Join on salted keys. Salts are hashed from row contents, so they are deterministic across task retries."""
    salted = left.withColumn("_salt", pmod(xxhash64(*left.columns), num_salts))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _get_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))
