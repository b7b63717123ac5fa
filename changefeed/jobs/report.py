"""Publish the dashboard's JSON documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from changefeed.plans.dashboard import document, snapshots
from changefeed.sources import storage
from changefeed.sources.versions import VersionedFolder


def publish_reports(
    snapshot_files: DataFrame,
    fallback_files: DataFrame,
    folder: str,
    *,
    exports_folder: str = snapshots.EXPORTS_FOLDER,
    quoted: bool = True,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Publish one JSON document per export as the next version of ``folder``, and return the published documents.

    The ``view=dashboard`` partition holds the full documents, one per line. Each ``view=SERIES`` partition holds only
    that series' list and its source, and ``view=freshness`` holds only the sources. To refresh a single live report,
    pass the result of ``snapshots.get_latest_export_files``.

    Args:
        exports_folder: the location of the snapshot files, as it should appear in the documents.
        quoted: whether CSV fields may be quoted, as they are in this library's exports.
    """
    spark = snapshot_files.sparkSession
    reports = document.documents(
        snapshot_files,
        fallback_files,
        exports_folder=exports_folder,
        quoted=quoted,
        generated_at=generated_at,
    )
    with VersionedFolder(spark, folder).publish() as version:
        storage.make_folder(spark, f"{version.path}/view={document.WHOLE_VIEW}")
        document.build_json_views(reports).write.mode("append").partitionBy(
            "view"
        ).text(version.path)
    return spark.read.schema(reports.schema).json(
        f"{version.path}/view={document.WHOLE_VIEW}", mode="FAILFAST"
    )
