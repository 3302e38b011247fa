"""Limit batch sizes to keep the memory usage of Python tasks low."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 2 * 2**20
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}


def configure_small_batches(spark: SparkSession) -> None:
    """Reduce the Parquet reader and Arrow batch sizes, unless the session already sets them.

    The defaults of thousands of rows suit numeric data but would exhaust executor memory on
    book-length documents. Plans are evaluated lazily, so the settings cannot be restored on return.
    """
    for key, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def map_text_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` over small, non-empty batches. ``text`` must be non-null."""
    configure_small_batches(df.sparkSession)

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow's default allocator would retain its own pool of freed memory alongside NumPy's.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from function(
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_slices, schema)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of non-null ``texts``, each at most ``SLICE_BYTES`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )
