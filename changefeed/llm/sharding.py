"""Shard documents along a Hilbert curve over several metadata columns.

Each column is quantised into cells of roughly equal row count. Cells that are adjacent on the curve are close in every
column. A contiguous curve range therefore covers a narrow range of each column, so a reader that filters on any of them
can skip most files using file statistics.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    crc32,
    first,
    get,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from changefeed.llm.expressions import count_at_most, encode_utf8
from changefeed.llm.rows import row_key
from changefeed.llm.workers import prepare_workers
from changefeed.operators.quantiles import compute_distribution
from changefeed.operators.sequences import with_running_aggregates
from changefeed.operators.skew import find_hot_keys, join_lookup
from changefeed.operators.stacking import union_by_name
from changefeed.session import run_concurrently
from changefeed.sources.scratch import materialize

# Metrics that shards can be balanced by.
BALANCE_MODES = ("bytes", "rows")
CELL_BITS = 8

# Sort key along the curve. Only exact duplicate rows tie.
_POSITION = ("curve_index", "text_crc32", "key")


def plan_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    balance: str = "bytes",
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """Return each document's ``key``, ``size``, ``text_crc32``, ``curve_index``, ``shard`` and ``slot`` in that shard.

    A document's size is its text length in bytes plus one; null text counts as zero bytes. Null values map to the
    lowest cell of their column. Within a cell, identical texts are adjacent and ordered by id. A cell too large for one
    shard is split like any other range. Duplicate rows get separate slots, and small inputs may leave shards empty.
    The ``curve_index`` metadata describes the cell grid, which :func:`write_shards` requires.

    Args:
        dimensions: the columns to cluster by, of any sortable atomic type.
        balance: with ``bytes``, shard sizes deviate from the mean by at most the largest document. With ``rows``, row
            counts differ by at most one.
        cell_bits: each column is quantised into at most 2 ** cell_bits cells.
    """
    if (
        num_shards < 1
        or balance not in BALANCE_MODES
        or not 0 < len(dimensions) * cell_bits < 64
    ):
        raise ValueError(
            f"need at least one shard, a balance out of {BALANCE_MODES}, and 1 to 63 bits for all dimensions"
        )
    spark = docs.sparkSession
    prepare_workers(spark)
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    axis_cols = [col(name).alias(axis) for name, axis in zip(dimensions, axes)]
    row_id = monotonically_increasing_id().alias("serial")
    doc_metadata = materialize(
        docs.select(row_key(), *text_metrics(), *axis_cols, row_id)
    )
    bounds = run_concurrently(
        spark, lambda axis: _cell_bounds(doc_metadata, axis, cell_bits), axes
    )
    index = _curve_index(axes, bounds, cell_bits)
    indexed_docs = materialize(
        doc_metadata.select(
            "key", "size", "text_crc32", "serial", index, lit(1).alias("one")
        )
    )
    running_totals = with_running_aggregates(
        indexed_docs, [], [*_POSITION, "serial"], F.sum, "size", "one"
    )
    doc_cols = ["key", "size", "text_crc32", "curve_index"]
    shard = _bucket_by_midpoint(
        "size" if balance == "bytes" else "one", num_shards
    ).alias("shard")
    assignments = materialize(
        running_totals.select(
            *doc_cols, shard, coalesce("one_before", lit(0)).alias("rank")
        )
    )
    shard_offsets = materialize(
        assignments.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    slot = (col("rank") - col("first_rank")).alias("slot")
    grid = {"dimensions": list(dimensions), "bounds": bounds, "bits": cell_bits}
    return (
        join_lookup(assignments, shard_offsets, ["shard"])
        .select(*doc_cols, "shard", slot)
        .withMetadata("curve_index", grid)
    )


def write_shards(
    docs: DataFrame, plan: DataFrame, path: str, keep_index: bool = False
) -> None:
    """Write the documents in curve order to ``path/shard=N`` partitions, using a plan from :func:`plan_shards`.

    A large shard is written by multiple tasks, and each file covers a contiguous curve range. Rows keep their columns
    and gain ``slot``; existing ``shard`` or ``slot`` columns are replaced. The path must not already exist.
    The plan may have been persisted or filtered, but must retain its columns and their metadata, and be used with the
    session time zone it was created in. Documents missing from the plan are skipped.

    The text is shuffled only once: each document's curve position is recomputed from the plan's grid, and the document
    is matched to its plan rows in the task that writes that range.

    Args:
        keep_index: also add or replace ``curve_index``, so that readers don't have to join the plan to get it.
    """
    prepare_workers(docs.sparkSession)
    index = _curve_index(**plan.schema["curve_index"].metadata)
    indexed_docs = docs.select(
        index, *text_metrics(), row_key(), struct("*").alias("row")
    ).select(*_POSITION, "row")
    combined, partition_cols = _attach_shard_assignments(
        indexed_docs, plan.select(*_POSITION, "shard", "slot")
    )
    # A document row has a null slot, so it sorts before its assignment rows.
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    assigned_docs = combined.repartitionByRange(*partition_cols).withColumn(
        "row", first("row").over(running_window)
    )
    assigned_docs = assigned_docs.filter(
        col("slot").isNotNull() & col("row").isNotNull()
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    if keep_index:
        row = row.withField("curve_index", col("curve_index"))
    sorted_docs = (
        assigned_docs.select(row.alias("row"))
        .select("row.*")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def text_metrics() -> list[Column]:
    """Return the ``size`` and ``text_crc32`` columns for a document's text."""
    text_bytes = encode_utf8(col("text"))
    return [
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    ]


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point in ``cells``, which has one row per dimension.

    Follows Skilling, "Programming the Hilbert curve", 2004: undo the rotations and reflections from the coarsest level
    down, interleave the bits, and decode the result as a Gray code.
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _attach_shard_assignments(
    indexed_docs: DataFrame, assignments: DataFrame
) -> tuple[DataFrame, Sequence[str]]:
    """Return the union of the documents and their shard assignments, and the columns to range-partition it by.

    Assignments for hot keys (heavily duplicated rows) are joined to their row first, so they can spread across tasks.
    """
    combined = union_by_name([indexed_docs, assignments])
    hot_keys = find_hot_keys(assignments, ["key"])
    if hot_keys is None:
        return combined, _POSITION
    hot_docs = materialize(
        indexed_docs.select("key", "row")
        .join(hot_keys, "key", "left_semi")
        .dropDuplicates(["key"])
    )
    hot_assignments = join_lookup(assignments, hot_docs, ["key"]).withColumn(
        "copy", struct("shard", "slot")
    )
    return union_by_name(
        [combined.join(hot_keys, "key", "left_anti"), hot_assignments]
    ), [*_POSITION, "copy"]


def _curve_index(dimensions: Sequence[str], bounds: Sequence[str], bits: int) -> Column:
    """Build the ``curve_index`` column from the :func:`_cell_bounds` of each dimension."""

    @arrow_udf("long")
    def compute_curve_index(*cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack([axis.to_numpy() for axis in cells]), bits)
        )

    return compute_curve_index(*map(_cell, dimensions, bounds)).alias("curve_index")


def _cell_bounds(df: DataFrame, axis: str, bits: int) -> str:
    """Quantise a column by its exact quantiles. Only each cell's id and lower bound are collected to the driver.

    They are returned as a Base64-encoded Arrow stream, since column metadata can't hold dates, decimals or bytes.
    """
    distribution = compute_distribution(df, [], axis).filter(col(axis).isNotNull())
    cells = sorted(
        distribution.groupBy(_bucket_by_midpoint("copies", 2**bits))
        .agg(F.min(axis))
        .collect()
    )
    # Convert to UTC: timestamps are collected in the driver's time zone, and another machine may read the plan.
    lower_bounds = [
        value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        for _, value in cells
    ]
    table = pa.table(
        {"number": [cell_id for cell_id, _ in cells], "least": lower_bounds}
    )
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, table.schema) as writer:
        writer.write_table(table)
    return base64.b64encode(stream.getvalue()).decode()


def _cell(dimension: str, bounds: str) -> Column:
    """Return the id of the cell that contains the column's value."""
    cells = pa.ipc.open_stream(base64.b64decode(bounds)).read_all().to_pydict()
    return get(
        lit([0, *cells["number"]]), count_at_most(cells["least"], col(dimension))
    )


def _bucket_by_midpoint(weight_col: str, num_buckets: int) -> Column:
    """Assign each row to an equal-width bucket by its midpoint in the running sum. Decimals keep this exact."""
    doubled_midpoint = (
        2 * coalesce(f"{weight_col}_before", lit(0)) + col(weight_col)
    ).cast("decimal(20, 0)")
    return call_function(
        "div", doubled_midpoint * num_buckets, 2 * col(f"{weight_col}_overall")
    ).cast("int")
