"""A Parquet table with one row per key, where upserts rewrite only the affected day partitions."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from changefeed.sources import storage
from changefeed.sources.versions import VersionedFolder

_INDEX_FILE = "_index.json"


@dataclass(frozen=True)
class _Index:
    """Maps each day partition to the version that stores it, and records the last merged batch ID."""

    days: dict[str, int] = field(default_factory=dict)
    last_batch: int = -1


class KeyedTable:
    """A copy-on-write table. Each merge publishes a version with the changed partitions and a full partition index.

    Args:
        schema: the DDL schema of the stored rows.
        day: the partition date expression; it must be derived from the row's key.
        combine: reduces rows of that schema to one per key.
        grace_merges: the number of merges for which superseded files are retained. After that, files written by this
            instance are deleted, so that a streaming query doesn't accumulate versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        day: Column,
        combine: Callable[[DataFrame], DataFrame],
        grace_merges: int = 120,
    ) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, root)
        self._schema = schema
        self._day = day.cast("string").alias("day")
        self._combine = combine
        self._own_versions: dict[int, storage.ManagedFolder] = {}
        self._recent_indexes: deque[_Index] = deque(maxlen=grace_merges + 1)

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        index = self._index(self._versions.newest_number())
        return self._read_days(index.days, index)

    def merge(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Atomically upsert ``updates``, combining them with existing rows that have the same key.

        Streaming queries pass their monotonically increasing ``batch_id``. Already merged batches are skipped, which
        keeps replays idempotent even with an additive ``combine``.
        """
        next_version = self._versions.newest_number() + 1
        previous_index = self._index(next_version - 1)
        if batch_id is not None and batch_id <= previous_index.last_batch:
            return
        updates = self._combine(updates).persist()
        try:
            days = [row.day for row in updates.select(self._day).distinct().collect()]
            if days:
                merged = self._combine(
                    self._read_days(days, previous_index).unionByName(updates)
                )
                last_batch_id = (
                    previous_index.last_batch if batch_id is None else batch_id
                )
                self._publish(
                    next_version,
                    merged,
                    _Index(
                        previous_index.days | dict.fromkeys(days, next_version),
                        last_batch_id,
                    ),
                )
        finally:
            updates.unpersist()

    def _publish(
        self, version: int, updated_partitions: DataFrame, index: _Index
    ) -> None:
        with storage.staged(
            self._spark, self._versions.root, str(version)
        ) as version_dir:
            updated_partitions.select("*", self._day).write.mode("append").partitionBy(
                "day"
            ).parquet(version_dir.path)
            storage.write_json_file(
                self._spark, f"{version_dir.path}/{_INDEX_FILE}", asdict(index)
            )
        self._own_versions[version] = version_dir
        self._recent_indexes.append(index)
        retained_versions = {
            v
            for recent_index in self._recent_indexes
            for v in recent_index.days.values()
        }
        for expired_version in self._own_versions.keys() - retained_versions:
            self._own_versions.pop(expired_version).remove()

    def _index(self, version: int) -> _Index:
        if not version:
            return _Index()
        return _Index(
            **storage.read_json_file(
                self._spark, f"{self._versions.path(version)}/{_INDEX_FILE}"
            )
        )

    def _read_days(self, days: Iterable[str], index: _Index) -> DataFrame:
        paths = [
            f"{self._versions.path(index.days[day])}/day={day}"
            for day in days
            if day in index.days
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)
