"""Utilities for Python code that runs inside Spark tasks."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import changefeed
from changefeed.sources.scratch import get_shared_folder
from changefeed.sources.storage import qualify_path, write_bytes

# Text batches reach Spark's default limit of 64 MB, and both the JVM and Python hold several off-heap copies.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

_prepared_applications: set[str] = set()
_shipping_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors, and limit the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable in tasks without installing it on the executors.

    The archive is left in the shared directory because replacement executors need to fetch it.
    """
    sc = spark.sparkContext
    package_dir = Path(changefeed.__file__).parent
    with _shipping_lock:
        if sc.applicationId in _prepared_applications or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        path = qualify_path(
            spark, f"{get_shared_folder(spark)}/changefeed-{uuid.uuid4().hex}.zip"
        )
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _prepared_applications.add(sc.applicationId)


def slice_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split a batch into chunks of whole texts, each at most ``chunk_bytes`` bytes excluding its first text.

    Processing one chunk at a time bounds task memory regardless of the session's batch size.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its offset within that run, given the lengths of consecutive runs."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )
