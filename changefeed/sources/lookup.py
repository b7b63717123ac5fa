"""The manually maintained CSV lookup that maps each wiki to its project family, language and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.model import LOOKUP_COLUMNS
from changefeed.sources.csv_files import read_csv, write_csv
from changefeed.sources.versions import VersionedFolder


def publish_lookup(lookup: DataFrame, output_dir: str) -> DataFrame:
    """Publish the full lookup as the next CSV version in ``output_dir``, and return a DataFrame that reads it."""
    with VersionedFolder(lookup.sparkSession, output_dir).publish() as version_dir:
        write_csv(lookup.select(*LOOKUP_COLUMNS), version_dir.path)
    return read_csv(lookup.sparkSession, version_dir.path, LOOKUP_COLUMNS)


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from a CSV file, or from a directory written by :func:`publish_lookup`."""
    versions = VersionedFolder(spark, path)
    return read_csv(
        spark, versions.current() if versions.newest_number() else path, LOOKUP_COLUMNS
    )
