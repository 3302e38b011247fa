"""Detect keys with too many rows for one task, and split their rows into ordered blocks.

As in a range partitioner, a small sample of rows determines the block boundaries. The sample only
affects load balancing: no rows are dropped, and any boundaries give the same result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from milepost.functions.arithmetic import unit_hash
from milepost.functions.evaluation import evaluate_once
from milepost.operators.blocks import BLOCK_COL
from milepost.operators.joins import broadcast_if_small
from milepost.session import BLOCK_ROWS
from milepost.sources.scratch import checkpoint_to_shared_folder

SAMPLES_PER_BLOCK = 16
# Beyond this count, blocks grow in size instead, keeping the boundary table to a few megabytes.
MAX_BLOCKS = 65_536


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the keys with more than about two blocks of rows, and their ``estimated_rows``.

    ``order`` must uniquely identify the rows within a key.
    """
    block_rows = BLOCK_ROWS.of(df.sparkSession)
    sample, samples_per_block = _probes(df, keys, order, block_rows)
    estimate = (count("*") * block_rows / samples_per_block).alias("estimated_rows")
    return (
        sample.groupBy(*keys)
        .agg(estimate)
        .filter(col("estimated_rows") > 2 * block_rows)
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Assign block numbers to each hot key's rows along ``order``; return None if no key is hot.

    The block is null for the rows of other keys. The ``order`` columns must not be null.
    """
    n_hot_rows = int(
        find_hot_keys(df, keys, order).agg(F.sum("estimated_rows")).first()[0] or 0
    )
    if not n_hot_rows:
        return None
    block_rows = max(BLOCK_ROWS.of(df.sparkSession), n_hot_rows // MAX_BLOCKS)
    boundaries = broadcast_if_small(
        checkpoint_to_shared_folder(_cuts(df, keys, order, block_rows))
    )

    # Binary search for the number of boundaries below each row, unrolled to stay in codegen.
    blocked = df.join(boundaries, list(keys), "left").withColumn(BLOCK_COL, lit(0))
    for bit in reversed(range((2 * n_hot_rows // block_rows).bit_length())):
        mid = col(BLOCK_COL) + 2**bit
        is_above = try_element_at("_cuts", mid) < struct(*order)
        blocked = blocked.withColumn(
            BLOCK_COL, when(is_above, mid).otherwise(col(BLOCK_COL))
        )
    block = when(col("_cuts").isNotNull(), col(BLOCK_COL))
    return blocked.withColumn(BLOCK_COL, evaluate_once(block)).drop("_cuts")


def _probes(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block_rows: int
) -> tuple[DataFrame, int]:
    samples_per_block = min(SAMPLES_PER_BLOCK, block_rows)
    sample = df.select(*keys, *order).filter(
        unit_hash(*keys, *order) <= samples_per_block / block_rows
    )
    return sample, samples_per_block


def _cuts(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block_rows: int
) -> DataFrame:
    sample, samples_per_block = _probes(df, keys, order, block_rows)
    window = Window.partitionBy(*keys)
    return (
        sample.withColumn("_rank", row_number().over(window.orderBy(*order)))
        .withColumn("_probes", count("*").over(window))
        .filter(
            (col("_probes") > 2 * samples_per_block)
            & (col("_rank") % samples_per_block == 0)
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order))).alias("_cuts"))
    )
