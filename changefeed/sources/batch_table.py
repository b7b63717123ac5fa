"""An append-only Parquet table with idempotent batch writes, partitioned by write day."""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterable, Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros

from changefeed.functions.times import DAY, EPOCH, MICROSECOND, period_index
from changefeed.session import session_settings
from changefeed.sources import storage

PARTITION_SCHEMA = {"write_day": "date", "batch": "string"}
WRITE_TIME_COLUMN = "batch_written_at"
COMPACTED_FILE_BYTES = 256 * 2**20

_COMPACTED_PREFIX = "merged-"
_PARTITION_FOLDER_PATTERN = re.compile(r"batch=([a-z0-9-]+)_(-?\d+)_(-?\d+)_(\d+)")

# Up to this many directories, listing on the driver is faster than launching a partition discovery job.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128"
}


class BatchPartition(NamedTuple):
    """A partition holding rows from one batch and day.

    Its directory name encodes the minimum and maximum write times (in epoch microseconds) and the row count.
    """

    batch: str
    first: int
    last: int
    rows: int

    @property
    def folder(self) -> str:
        """The partition path relative to the table root."""
        day = (EPOCH + self.first * MICROSECOND).date()
        return (
            f"write_day={day}/batch={self.batch}_{self.first}_{self.last}_{self.rows}"
        )


class BatchTable:
    """A table with a ``batch_written_at`` column, stored as one :class:`BatchPartition` per batch and day.

    A batch is first staged in ``_batches/NAME``, which then serves as its commit marker, and its partitions are renamed
    into their day directories. If the writer crashes in between, retrying the batch completes the renames. If
    ``catalog_name`` is set, the partitions are also registered with that catalog table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        catalog_name: str | None = None,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._catalog_name = catalog_name
        self.path = path

    def __str__(self) -> str:
        return (
            f"{self._catalog_name} in {self.path}" if self._catalog_name else self.path
        )

    def append(
        self,
        rows: DataFrame,
        batch: str,
        *,
        stamp: tuple[datetime, int] | None = None,
        period: timedelta = DAY,
    ) -> bool:
        """Append rows under the name ``batch``. Return False without changing any rows if it is already committed.

        Args:
            stamp: the write time shared by all rows and the row count, if known. Avoids reading the rows back.
            period: the maximum write time range of one partition. Must divide a day evenly.
        """
        if (
            not re.fullmatch("[a-z0-9-]+", batch)
            or batch.startswith(_COMPACTED_PREFIX)
            or DAY % period
        ):
            raise ValueError(
                f"can't store a batch named {batch!r} in parts of {period}"
            )
        marker_path = f"{self.path}/_batches/{batch}"
        is_new = not storage.exists(self._spark, marker_path)
        if is_new:
            with storage.staged(
                self._spark, f"{self.path}/_batches", batch
            ) as staging_dir:
                manifest = self._write_parts(
                    rows, f"{staging_dir.path}/rows", stamp, period
                )
                storage.write_json_file(
                    self._spark, f"{staging_dir.path}/parts.json", manifest
                )
        partitions = []
        for period_id, *stats in storage.read_json_file(
            self._spark, f"{marker_path}/parts.json"
        ):
            partitions.append(BatchPartition(batch, *stats))
            self._move(
                f"_batches/{batch}/rows/period={period_id}", partitions[-1].folder
            )
        if is_new:
            self._alter(
                "ADD IF NOT EXISTS", " ", [partition.folder for partition in partitions]
            )
        else:
            self.register()
        return is_new

    def holds(self, prefix: str) -> bool:
        """Return whether any committed batch name starts with ``prefix``."""
        return any(
            name.startswith(prefix)
            for name in storage.list_names(self._spark, f"{self.path}/_batches")
        )

    def days(self) -> list[date]:
        """List the table's UTC write days in ascending order."""
        names = storage.list_names(self._spark, self.path)
        return [
            date.fromisoformat(name.removeprefix("write_day="))
            for name in names
            if name.startswith("write_day=")
        ]

    def parts(self, since: date = date.min) -> list[BatchPartition]:
        """List the active partitions with a write day on or after ``since``."""
        return [
            partition
            for day in self.days()
            if day >= since
            for partition in self._parts_of(day)[0]
        ]

    def read(self, since: date | None = None) -> DataFrame:
        """Read the whole table (through the catalog, if configured), or only the rows written on or after ``since``."""
        if since or not self._catalog_name:
            return self._scan(self.parts(since or date.min))
        self.register()
        self._spark.catalog.refreshTable(self._catalog_name)
        return self._spark.table(self._catalog_name).drop(*PARTITION_SCHEMA)

    def read_newest(self, rows: int) -> DataFrame:
        """Read only the partitions needed to cover the ``rows`` most recently written rows, including ties."""
        selected: list[BatchPartition] = []
        for day in reversed(self.days()):
            partitions = sorted(
                self._parts_of(day)[0], key=lambda partition: -partition.first
            )
            for partition in partitions:
                rows -= partition.rows
                if rows <= 0:
                    return self._scan(
                        [
                            *selected,
                            *(
                                other
                                for other in partitions
                                if other.last >= partition.first
                            ),
                        ]
                    )
            selected += partitions
        return self._scan(selected)

    def merge_finished_days(self, file_bytes: int = COMPACTED_FILE_BYTES) -> list[date]:
        """Compact every day except the latest into files of about ``file_bytes`` and return the days rewritten.

        The compacted partition is committed atomically with a manifest of the partitions it replaces, so a failure
        never loses or duplicates rows. Replaced partitions are moved to ``_replaced`` and are no longer read.
        """
        compacted_days = []
        for day in self.days()[:-1]:
            active, replaced = self._parts_of(day)
            if any(
                not partition.batch.startswith(_COMPACTED_PREFIX)
                for partition in active
            ):
                self._merge(active, replaced, file_bytes)
                compacted_days.append(day)
        self.register()
        for day in self.days():
            for partition in self._parts_of(day)[1]:
                self._move(partition.folder, f"_replaced/{partition.folder}")
        return compacted_days

    def register(self) -> None:
        """Sync the catalog's partitions with storage, where another process may have appended or compacted data."""
        if self._catalog_name:
            registered = {
                row.partition
                for row in self._spark.sql(
                    f"SHOW PARTITIONS {self._catalog_name}"
                ).collect()
            }
            active = {partition.folder for partition in self.parts()}
            self._alter("ADD IF NOT EXISTS", " ", active - registered)
            self._alter("DROP IF EXISTS", ", ", registered - active)

    def _write_parts(
        self,
        rows: DataFrame,
        output_dir: str,
        stamp: tuple[datetime, int] | None,
        period: timedelta,
    ) -> list[tuple[int, int, int, int]]:
        """Write one subdirectory per period and return each one's index, min and max write times, and row count."""
        if stamp:
            write_micros = (stamp[0] - EPOCH) // MICROSECOND
            rows.write.parquet(f"{output_dir}/period=0")
            return [(0, write_micros, write_micros, stamp[1])]
        rows.withColumn(
            "period", period_index(WRITE_TIME_COLUMN, period)
        ).write.partitionBy("period").parquet(output_dir)
        written_df = self._spark.read.schema(
            f"{WRITE_TIME_COLUMN} timestamp, period bigint"
        ).parquet(output_dir)
        write_micros = unix_micros(WRITE_TIME_COLUMN)
        return (
            written_df.groupBy("period")
            .agg(F.min(write_micros), F.max(write_micros), count("*"))
            .collect()
        )

    def _parts_of(self, day: date) -> tuple[list[BatchPartition], list[BatchPartition]]:
        """Return a day's active partitions and those replaced by compaction but not yet moved to ``_replaced``."""
        matches = map(
            _PARTITION_FOLDER_PATTERN.fullmatch,
            storage.list_names(self._spark, f"{self.path}/write_day={day}"),
        )
        partitions = [
            BatchPartition(match[1], *map(int, match.groups()[1:]))
            for match in matches
            if match
        ]
        compacted = (p for p in partitions if p.batch.startswith(_COMPACTED_PREFIX))
        manifests = (
            storage.read_json_file(
                self._spark, f"{self.path}/{p.folder}/_replaces.json"
            )
            for p in compacted
        )
        replaced = {
            BatchPartition(*fields) for manifest in manifests for fields in manifest
        }
        return [p for p in partitions if p not in replaced], [
            p for p in partitions if p in replaced
        ]

    def _merge(
        self,
        partitions: Sequence[BatchPartition],
        replaced: Sequence[BatchPartition],
        file_bytes: int,
    ) -> None:
        _, min_times, max_times, row_counts = zip(*partitions)
        compacted = BatchPartition(
            f"{_COMPACTED_PREFIX}{len(partitions)}",
            min(min_times),
            max(max_times),
            sum(row_counts),
        )
        day_dir, partition_name = f"{self.path}/{compacted.folder}".rsplit("/", 1)
        num_files = math.ceil(
            storage.get_folder_size(self._spark, day_dir) / file_bytes
        )
        df = self._scan(partitions)
        sort_columns = [WRITE_TIME_COLUMN, *df.drop(WRITE_TIME_COLUMN).columns]
        sorted_df = df.repartitionByRange(
            num_files, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        with storage.staged(self._spark, day_dir, partition_name) as staging_dir:
            sorted_df.write.mode("append").parquet(staging_dir.path)
            storage.write_json_file(
                self._spark,
                f"{staging_dir.path}/_replaces.json",
                [*partitions, *replaced],
            )

    def _scan(self, partitions: Iterable[BatchPartition]) -> DataFrame:
        with session_settings(self._spark, _DRIVER_LISTING_SETTINGS):
            return self._spark.read.schema(self._schema).parquet(
                *(f"{self.path}/{p.folder}" for p in partitions)
            )

    def _move(self, source: str, target: str) -> None:
        """Rename a directory within the table. No-op if an earlier attempt already moved it."""
        if storage.exists(self._spark, f"{self.path}/{source}"):
            storage.make_folder(self._spark, f"{self.path}/{target}".rpartition("/")[0])
            storage.move(self._spark, f"{self.path}/{source}", f"{self.path}/{target}")

    def _alter(
        self, action: str, separator: str, partition_paths: Collection[str]
    ) -> None:
        if self._catalog_name and partition_paths:
            specs = (
                re.sub("=([^/]*)", r"='\1'", path).replace("/", ", ")
                for path in sorted(partition_paths)
            )
            partition_clauses = separator.join(f"PARTITION ({spec})" for spec in specs)
            self._spark.sql(
                f"ALTER TABLE {self._catalog_name} {action} {partition_clauses}"
            )
