"""Working space for one run, inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from changefeed.session import is_single_machine
from changefeed.sources.storage import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass
class _ScratchSpace:
    folder: ManagedFolder
    cleanups: ExitStack = field(default_factory=ExitStack)


_scratch_spaces: dict[tuple[str, str], _ScratchSpace] = {}
_scratch_spaces_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs on a single machine."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changefeed-"))
    return sc.getCheckpointDir()


def _get_or_create_scratch_space(spark: SparkSession) -> _ScratchSpace:
    with _scratch_spaces_lock:
        shared_dir = get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, shared_dir)
        if key not in _scratch_spaces:
            _scratch_spaces[key] = _ScratchSpace(
                ManagedFolder(spark, shared_dir, "changefeed")
            )
        return _scratch_spaces[key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch space."""
    return f"{_get_or_create_scratch_space(spark).folder.path}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate size
    statistics for broadcast decisions.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def register_cleanup(spark: SparkSession, cleanup: Callable[[], None]) -> None:
    """Register a callback for :func:`release_scratch` to run before it deletes the scratch files."""
    _get_or_create_scratch_space(spark).cleanups.callback(cleanup)


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch space, invalidating any DataFrames that still read from it."""
    with _scratch_spaces_lock:
        spaces = [
            _scratch_spaces.pop(key)
            for key in list(_scratch_spaces)
            if key[0] == spark.sparkContext.applicationId
        ]
    for space in spaces:
        space.cleanups.close()
        space.folder.remove()
