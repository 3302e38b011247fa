"""Apply a user-defined Python function to the ordered rows of each key and time window."""

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.functions.arithmetic import wide
from milepost.functions.event_time import tumbling_window
from milepost.operators.blocks import BLOCK_COL
from milepost.operators.hot_keys import split_hot_keys

ROW_ORDER = ("time_s", "report_id")
OUTPUT_BATCH_ROWS = 10_000


class KeyedWindow(NamedTuple):
    """The key column values and the window bounds ``[start_s, end_s)``."""

    key: tuple
    start_s: int
    end_s: int


class WindowFunction(ABC):
    """A three-step aggregation over a window's ordered rows: summarise, combine and finish.

    A window may be too large for a single task, so the function receives it in consecutive
    slices. Its result must not depend on the slice boundaries.
    """

    columns: Sequence[str]
    """The input columns that ``summarise`` reads."""

    result_schema: str
    """The DDL schema of the rows returned by ``finish``, such as ``"n bigint, top int"``."""

    @abstractmethod
    def summarise(self, window: KeyedWindow, rows: pa.RecordBatch) -> Any:
        """Aggregate one or more consecutive rows into a partial summary.

        Input values and nulls are passed in unchanged. A summary must consist of built-in types
        and numpy values.
        """

    @abstractmethod
    def combine(self, earlier: Any, later: Any) -> Any:
        """Merge the summaries of two adjacent slices."""

    @abstractmethod
    def finish(self, window: KeyedWindow, summary: Any) -> Iterable[tuple]:
        """Convert the summary of a complete window into zero or more result rows."""


def apply_per_window(
    df: DataFrame,
    keys: Sequence[str],
    window_s: int,
    function: WindowFunction,
    order: Sequence[str] = ROW_ORDER,
) -> DataFrame:
    """Apply ``function`` to each tumbling window and key.

    The output has ``window_start``, the key columns and then the function's result columns.
    The ``order`` columns must be non-null and uniquely identify each row within a window. Skewed
    windows are split across tasks, and only their partial summaries are shuffled and merged.
    """
    group_cols = ["window_start", *keys]
    required_cols = dict.fromkeys([*keys, *order, *function.columns])
    windowed = df.select(
        tumbling_window(df, window_s).alias("window_start"), *required_cols
    )
    output_type = get_result_schema(df, keys, function)
    output_schema = to_arrow_schema(output_type)

    def to_keyed_window(group_key: tuple) -> KeyedWindow:
        return KeyedWindow(
            group_key[1 : len(group_cols)], group_key[0], group_key[0] + window_s
        )

    def summarise(
        batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
    ) -> Iterator[tuple]:
        for group_key, group_slice in _iter_group_slices(
            batches, key_cols, function.columns
        ):
            yield group_key, function.summarise(to_keyed_window(group_key), group_slice)

    def finalise(summaries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            (*group_key, *row)
            for group_key, summary in _combine_adjacent(summaries, function)
            for row in function.finish(to_keyed_window(group_key), summary)
        )
        return _to_batches(output_rows, output_schema)

    split_df = split_hot_keys(windowed, group_cols, order)
    if split_df is None:
        return _repartition_and_sort(windowed, group_cols, order).mapInArrow(
            lambda batches: finalise(summarise(batches, group_cols)), output_type
        )

    block_keys = [*group_cols, BLOCK_COL]
    summary_type = _extend_schema(split_df.select(*block_keys).schema, "summary binary")
    summary_schema = to_arrow_schema(summary_type)

    def summarise_and_serialise(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = _combine_adjacent(summarise(batches, block_keys), function)
        return _to_batches(
            ((*key, pickle.dumps(s)) for key, s in summaries), summary_schema
        )

    def deserialise_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                _iter_tuples(batch, group_cols),
                map(pickle.loads, batch["summary"].to_pylist()),
            )

    summaries = _repartition_and_sort(split_df, block_keys, order).mapInArrow(
        summarise_and_serialise, summary_type
    )
    return _repartition_and_sort(summaries, group_cols, [BLOCK_COL]).mapInArrow(
        lambda batches: finalise(deserialise_summaries(batches)), output_type
    )


def get_result_schema(
    df: DataFrame, keys: Sequence[str], function: WindowFunction
) -> StructType:
    """Return the output schema of ``apply_per_window``."""
    keys_df = df.select(wide(0).alias("window_start"), *keys)
    return _extend_schema(keys_df.schema, function.result_schema)


def _extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(columns_ddl)]).toNullable()


def _repartition_and_sort(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return df.repartition(*group_cols).sortWithinPartitions(*group_cols, *order)


def _iter_group_slices(
    batches: Iterator[pa.RecordBatch], group_cols: Sequence[str], columns: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at group boundaries and yield ``(group_key, rows)`` for each slice."""
    for batch in filter(len, batches):
        codes = [
            pc.dictionary_encode(batch[name], "encode").indices.to_numpy()
            for name in group_cols
        ]
        starts = [0, *(np.flatnonzero(np.diff(codes).any(axis=0)) + 1).tolist()]
        rows = batch.select(columns)
        bounds = pairwise([*starts, len(batch)])
        for group_key, (start, end) in zip(
            _iter_tuples(batch.take(starts), group_cols), bounds
        ):
            yield group_key, rows.slice(start, end - start)


def _combine_adjacent(
    summaries: Iterable[tuple], function: WindowFunction
) -> Iterator[tuple]:
    for key, partials in groupby(summaries, key=itemgetter(0)):
        yield key, reduce(function.combine, map(itemgetter(1), partials))


def _iter_tuples(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in columns))


def _to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, OUTPUT_BATCH_ROWS)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
