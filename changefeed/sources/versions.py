"""Atomic, versioned publishing, so that readers never see missing or partially written output."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from changefeed.session import run_concurrently
from changefeed.sources import storage
from changefeed.sources.tables import table_path


class VersionedFolder:
    """A directory of numbered versions, where the highest number is the current version.

    A version is committed atomically once all of its files are written. Older versions are retained so that active
    readers are unaffected; expiry is left to the storage retention policy. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.root = root.rstrip("/")

    def newest_number(self) -> int:
        """Return the current version number (starting at 1), or 0 if nothing is published."""
        names = storage.list_names(self._spark, self.root)
        return max((int(name) for name in names if name.isdecimal()), default=0)

    def path(self, version: int) -> str:
        """Return the path of the given version."""
        return f"{self.root}/{version}"

    def current(self) -> str:
        """Return the path of the current version."""
        version = self.newest_number()
        if not version:
            raise FileNotFoundError(f"nothing is published in {self.root}")
        return self.path(version)

    @contextmanager
    def publish(self) -> Iterator[storage.ManagedFolder]:
        """Yield a staging directory that is committed as the next version on success and deleted on failure."""
        with storage.staged(
            self._spark, self.root, str(self.newest_number() + 1)
        ) as staging_dir:
            yield staging_dir


def publish_tables(
    spark: SparkSession, output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically publish Parquet tables as the next version of ``output_dir``, and return DataFrames that read them.

    The version uses the data directory layout, so named queries can run on it.
    """
    versions = VersionedFolder(spark, output_dir)
    with versions.publish() as version_dir:
        run_concurrently(
            spark,
            lambda name: tables[name].write.parquet(table_path(version_dir.path, name)),
            tables,
        )
    return {
        name: spark.read.schema(tables[name].schema).parquet(
            table_path(version_dir.path, name)
        )
        for name in tables
    }
