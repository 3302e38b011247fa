"""Attach group-level aggregates to rows without shuffling a hot key's rows to a single task.

A window partitioned by the key would cause that skew. Instead, each group is summarised with an
aggregate, which combines map-side before the shuffle, and joined back on a salted key::

    rows = with_salt(rows, "doc_id")
    sizes = rows.groupBy("key").agg(F.count("*"), salt_bitmask())
    join_back(rows, sizes, ["key"])
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from milepost.llm.corpus import materialize
from milepost.operators.joins import is_broadcastable
from milepost.session import shuffle_partitions

SALT_COL = "_salt"
SALT_MASK_COL = "_salts_used"
# One salt for each bit of a long. Adaptive execution can split the join further.
N_SALTS = 64


def with_salt(rows: DataFrame, *id_cols: str) -> DataFrame:
    return rows.withColumn(SALT_COL, pmod(xxhash64(*id_cols), lit(N_SALTS)).cast("int"))


def salt_bitmask() -> Column:
    """Aggregate the salts of a group's rows into a bitmask."""
    return bit_or(expr(f"shiftleft(1L, {SALT_COL})")).alias(SALT_MASK_COL)


def join_back(
    rows: DataFrame, summaries: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to their group summaries, replicating each only for the salts in use."""
    all_salts = sequence(lit(0), lit(N_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: bit_get(SALT_MASK_COL, salt) == 1)
    replicated = summaries.withColumn(SALT_COL, explode(used_salts)).drop(SALT_MASK_COL)
    return rows.join(replicated, [*keys, SALT_COL], how).drop(SALT_COL)


def join_back_to_wide_rows(
    rows: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner ``join_back``, broadcasting small summaries to avoid shuffling ``rows``."""
    summaries = materialize(summaries)
    if not is_broadcastable(summaries):
        return join_back(rows, summaries, keys)
    return rows.drop(SALT_COL).join(
        broadcast(summaries.drop(SALT_MASK_COL)), list(keys)
    )


def with_shuffled_offsets(
    rows: DataFrame, key: str, id_cols: Sequence[str], size: Column, output_col: str
) -> DataFrame:
    """Add each row's start offset: the exclusive prefix sum of ``size`` per key, in hash order.

    Rows are ordered pseudorandomly by a hash of ``id_cols``. Its leading bits split each key into
    equal ranges, so the result does not depend on the number of ranges. ``rows`` is read twice.
    """
    range_bits = shuffle_partitions(rows.sparkSession).bit_length()
    row_hash = xxhash64(*id_cols)
    bucketed = rows.withColumn("_range", shiftright(row_hash, 64 - range_bits))

    def exclusive_sum(value: Column, window) -> Column:
        return zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    totals = bucketed.groupBy(key, "_range").agg(F.sum(size).alias("_total"))
    range_start = exclusive_sum(
        col("_total"), Window.partitionBy(key).orderBy("_range")
    )
    offset = exclusive_sum(
        size, Window.partitionBy(key, "_range").orderBy(row_hash, *id_cols)
    )
    return (
        bucketed.withColumn(output_col, offset)
        .join(
            totals.select(key, "_range", range_start.alias("_start")), [key, "_range"]
        )
        .select(*rows.columns, (col("_start") + col(output_col)).alias(output_col))
    )
