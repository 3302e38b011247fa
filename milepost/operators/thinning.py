"""Map-side pre-aggregation for streams.

Spark's built-in streaming aggregations are always stateful. This one is stateless and needs no
shuffle, because it only reduces each key to one row per chunk of input.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from milepost.functions.arithmetic import wide

WEIGHT_COL = "n_rows"
CHUNK_ROWS = 200_000


def thin_locally(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], highest: bool = False
) -> DataFrame:
    """Keep only the lowest (or highest) row per key in each partition chunk, without a shuffle.

    ``n_rows`` counts the input rows that each output row represents, even across repeated calls.
    """
    sort_keys = [(name, "descending" if highest else "ascending") for name in order]
    weighted = (
        rows if WEIGHT_COL in rows.columns else rows.withColumn(WEIGHT_COL, wide(1))
    )
    weight_index = weighted.columns.index(WEIGHT_COL)

    def deduplicate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            ranked = chunk.sort_by(sort_keys)
            groups = (
                ranked.append_column("_rank", pa.array(np.arange(len(ranked))))
                .group_by(list(keys), use_threads=False)
                .aggregate([("_rank", "min"), (WEIGHT_COL, "sum")])
            )
            deduped = ranked.take(groups["_rank_min"])
            yield from deduped.set_column(
                weight_index, WEIGHT_COL, groups[f"{WEIGHT_COL}_sum"]
            ).to_batches()

    return weighted.mapInArrow(deduplicate_chunks, weighted.schema.toNullable())


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
