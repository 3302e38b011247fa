"""Skew-tolerant running aggregates (prefix scans) over all preceding rows of a key.

Each function adds one column. ``order`` must be non-null and unique within a key. Hot keys are
split into blocks; each block is scanned independently and then combined with the carry-in from
preceding blocks. The input is read more than once, so checkpoint it if it is expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from milepost.operators.blocks import BLOCK_COL
from milepost.operators.hot_keys import split_hot_keys
from milepost.operators.joins import broadcast_if_small
from milepost.sources.scratch import checkpoint_to_shared_folder


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of a non-null ``value``, including the current row."""
    scanned = _scan(df, keys, order, value, F.sum)
    return _finalize_scan(
        scanned, output_col, zeroifnull("_carried") + zeroifnull("_local") + value
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows; null if there is no non-null value."""
    scanned = _scan(df, keys, order, value, F.max)
    return _finalize_scan(scanned, output_col, greatest("_carried", "_local"))


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct of the previous row's ``order`` and ``columns``; null for a key's first row."""
    value = struct(*order, *columns)

    def lag_row(window: WindowSpec) -> Column:
        lagged = [
            lag(column).over(window).alias(column) for column in (*order, *columns)
        ]
        return when(lag(order[0]).over(window).isNotNull(), struct(*lagged))

    scanned = _scan(df, keys, order, value, F.max, lag_row)
    return _finalize_scan(scanned, output_col, coalesce("_local", "_carried"))


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    aggregate: Callable[[Column], Column],
    window_fn: Callable[[WindowSpec], Column] | None = None,
) -> DataFrame:
    """Aggregate the block's preceding rows as ``_local``, and preceding blocks as ``_carried``."""

    def scan_within(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return (
            window_fn(window)
            if window_fn
            else aggregate(value).over(_preceding_frame(window))
        )

    blocked = split_hot_keys(df, keys, order)
    if blocked is None:
        return df.withColumns({"_local": scan_within(*keys), "_carried": lit(None)})

    preceding_blocks = _preceding_frame(Window.partitionBy(*keys).orderBy(BLOCK_COL))
    carry_in = (
        blocked.filter(col(BLOCK_COL).isNotNull())
        .groupBy(*keys, BLOCK_COL)
        .agg(aggregate(value).alias("_carried"))
        .withColumn("_carried", aggregate(col("_carried")).over(preceding_blocks))
    )
    return blocked.withColumn("_local", scan_within(*keys, BLOCK_COL)).join(
        broadcast_if_small(checkpoint_to_shared_folder(carry_in)),
        [*keys, BLOCK_COL],
        "left",
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _finalize_scan(scanned: DataFrame, output_col: str, result: Column) -> DataFrame:
    return scanned.withColumn(output_col, result).drop("_local", "_carried", BLOCK_COL)
