"""Size-aware broadcast joins and binned range joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    octet_length,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from milepost.functions.arithmetic import difference, floor_div, wide
from milepost.session import BROADCAST_BYTES

WORD_BYTES = 8
BINS_PER_RANGE = 64
MAX_RANGE_LENGTH = 2**33


def is_broadcastable(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size is within the session's broadcast limit."""
    return _within_broadcast_limit(df, df.agg(_estimate_total_bytes(df)).first()[0])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within the broadcast limit.

    Larger tables fall back to a shuffle join, in which adaptive execution splits hot keys.
    """
    return broadcast(df) if is_broadcastable(df) else df


def join_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    at: str,
    between: tuple[str, str],
    bin_width: int,
) -> DataFrame:
    """Join each point to the ranges with equal ``keys`` that contain its ``at`` value (inclusive).

    Spark would compare a point with every range of its key. Splitting the ranges into bins turns
    this into an equi-join. Long ranges use coarser bins, so that none is replicated more than about
    ``BINS_PER_RANGE`` times, and each point looks up one bin per width in use.
    """
    low, high = between
    widths = [bin_width]
    while widths[-1] * BINS_PER_RANGE < MAX_RANGE_LENGTH:
        widths.append(widths[-1] * BINS_PER_RANGE)
    length = difference(high, low)
    candidate_widths = (
        when(length < width * BINS_PER_RANGE, wide(width)) for width in widths
    )
    bins = sequence(floor_div(low, "_width"), floor_div(high, "_width"))
    binned = (
        ranges.filter(length >= 0)
        .withColumn("_width", coalesce(*candidate_widths, wide(widths[-1])))
        .withColumn("_bin", explode(bins))
    )
    n_bytes, used_widths = binned.agg(
        _estimate_total_bytes(binned), collect_set("_width")
    ).first()
    lookup = broadcast(binned) if _within_broadcast_limit(binned, n_bytes) else binned
    return (
        points.withColumn(
            "_width", explode(array(*map(wide, sorted(used_widths) or [bin_width])))
        )
        .withColumn("_bin", floor_div(at, "_width"))
        .join(lookup, [*keys, "_width", "_bin"])
        .filter(col(at).between(col(low), col(high)))
        .drop("_width", "_bin")
    )


def _within_broadcast_limit(df: DataFrame, n_bytes: int | None) -> bool:
    return (n_bytes or 0) <= BROADCAST_BYTES.of(df.sparkSession)


def _estimate_total_bytes(df: DataFrame) -> Column:
    return F.sum(_estimate_bytes(struct(*df.columns), df.schema))


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the uncompressed size of a value in bytes."""
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            wide(WORD_BYTES),
        )
    if isinstance(dtype, ArrayType):
        size = aggregate(
            value, wide(0), lambda acc, x: acc + _estimate_bytes(x, dtype.elementType)
        )
    elif isinstance(dtype, StringType | BinaryType):
        size = octet_length(value)
    else:
        return wide(WORD_BYTES)
    return coalesce(size, wide(0)) + WORD_BYTES
