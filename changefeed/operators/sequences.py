"""Lags and running aggregates over ordered rows with skewed keys.

A plain window sorts all rows of a key in one task. Here the rows are first range-partitioned by key and sort order into
*slices* of roughly equal size, one per shuffle partition. A hot key then spans many slices, which are processed
in parallel, and only a few rows per slice are combined to propagate values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, first, lag, lead, lit, spark_partition_id, when

from changefeed.operators.ranking import Order
from changefeed.operators.stacking import union_by_name
from changefeed.sources.scratch import materialize

_SLICE = "_slice"


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    lag_cols: Sequence[str],
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Add per-key lags of ``value_col``: lag 1 as ``lag_cols[0]``, lag 2 as ``lag_cols[1]``, and so on.

    ``order_by`` must be unique within a key. Only ``hot_keys``, from ``skew.find_hot_keys``, are sliced; other keys
    need a single shuffle. If there are hot keys, the input is scanned more than once, so it should be materialized.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    lags = {
        name: lag(value_col, offset).over(key_window)
        for offset, name in enumerate(lag_cols, 1)
    }
    if hot_keys is None:
        return df.withColumns(lags)
    unskewed = df.join(hot_keys, list(keys), "left_anti").withColumns(lags)
    skewed = _with_lags_across_slices(
        df.join(hot_keys, list(keys), "left_semi"), keys, order_by, value_col, lag_cols
    )
    return union_by_name([unskewed, skewed]).select(*df.columns, *lag_cols)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_func: Callable[[str], Column],
    *value_cols: str,
) -> DataFrame:
    """For each of ``value_cols``, add its aggregate over the key's preceding rows and over all of the key's rows.

    These are named ``VALUE_before``, which is null if no preceding row has a value, and ``VALUE_overall``.

    Args:
        order_by: must be unique within a key.
        agg_func: an aggregate that can be applied to its own partial results: ``F.sum``, ``F.min`` or ``F.max``.
    """
    sliced = materialize(_partition_into_slices(df, keys, order_by))

    # Prepend a row to each slice that holds the aggregates of all preceding slices and the overall aggregates.
    all_slices = Window.partitionBy(*keys)
    preceding_slices = all_slices.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_rows = (
        sliced.groupBy(*keys, _SLICE)
        .agg(*(agg_func(column).alias(column) for column in value_cols))
        .withColumns(
            {
                f"{column}_overall": agg_func(column).over(all_slices)
                for column in value_cols
            }
        )
        .withColumns(
            {column: agg_func(column).over(preceding_slices) for column in value_cols}
        )
    )
    combined = union_by_name(
        [
            sliced.withColumn("_own", lit(True)),
            prefix_rows.withColumn("_own", lit(False)),
        ]
    )
    preceding_rows = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy("_own", *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {
        f"{column}_before": agg_func(column).over(preceding_rows)
        for column in value_cols
    }
    aggregates |= {
        f"{column}_overall": first(f"{column}_overall").over(preceding_rows)
        for column in value_cols
    }
    return (
        combined.withColumns(aggregates).filter("_own").select(*df.columns, *aggregates)
    )


def _partition_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    return df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )


def _with_lags_across_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    lag_cols: Sequence[str],
) -> DataFrame:
    """Compute lags within each slice, then regroup the boundary rows to compute lags that cross slices."""
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    lags = {
        name: lag(value_col, offset).over(slice_window)
        for offset, name in enumerate(lag_cols, 1)
    }
    is_slice_head = lag(_SLICE, len(lag_cols)).over(slice_window).isNull()
    is_slice_tail = lead(_SLICE, len(lag_cols)).over(slice_window).isNull()
    # Reassign boundary rows to a shared slice with a null ID.
    new_slice = when(~is_slice_head & ~is_slice_tail, col(_SLICE))
    regrouped = _partition_into_slices(df, keys, order_by).withColumns(
        {**lags, "_opens_slice": is_slice_head, _SLICE: new_slice}
    )
    return regrouped.withColumns(
        {
            name: when(col("_opens_slice"), lags[name]).otherwise(col(name))
            for name in lag_cols
        }
    )
