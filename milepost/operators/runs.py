"""Collapse consecutive rows into runs (gaps and islands): trips, stops, streaks and episodes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, when

from milepost.functions.arithmetic import difference, floor_div, wide
from milepost.operators.blocks import BLOCK_COL, BlockPartitioning


def collapse_runs(
    df: DataFrame,
    blocks: BlockPartitioning,
    *,
    same: Sequence[str] = (),
    max_gap: int | None = None,
    since: str | None = None,
    min_rows: int = 1,
    ends: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return one row for each maximal run of at least ``min_rows`` consecutive rows of a key.

    A run continues while the ``same`` columns are unchanged and the gap to the previous row is at
    most ``max_gap``. If each row represents an interval that ends at its axis value, ``since``
    names the column holding the interval's start.

    ``df`` must be assigned to ``blocks``, without margins, and be unique on the keys and axis.
    The result has the keys, the ``same`` columns, ``run_start``, ``run_end``, ``n_rows``,
    ``first_x`` and ``last_x`` for ``ends``, and ``sum_x`` for the non-null integers ``sums``.

    Partial runs are first found within each block. Only a block's first and last partial runs can
    extend beyond it, so the second step merges at most two rows per block, even for a hot key.
    """
    firsts = {
        "run_start": col(since or blocks.axis),
        **{f"first_{x}": col(x) for x in ends},
    }
    lasts = {"run_end": col(blocks.axis), **{f"last_{x}": col(x) for x in ends}}
    totals = {"n_rows": wide(1), **{f"sum_{x}": wide(x) for x in sums}}

    window = Window.partitionBy(*blocks.keys, BLOCK_COL).orderBy("run_end")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    previous_end = lag("run_end").over(window)
    next_end = lead("run_end").over(window)
    is_start, is_end = previous_end.isNull(), next_end.isNull()
    at_block_edge = is_start | is_end
    if max_gap is not None:
        is_start |= difference("run_start", previous_end) > max_gap
        is_end |= difference(lead("run_start").over(window), "run_end") > max_gap
    for name in same:
        is_start |= ~col(name).eqNullSafe(lag(name).over(window))
        is_end |= ~col(name).eqNullSafe(lead(name).over(window))

    def at_run_start(value: Column) -> Column:
        return when(col("_opens"), value).otherwise(lag(value).over(window))

    running_totals = {
        f"_{name}": F.sum(name).over(cumulative_window) for name in totals
    }
    run_aggregates = {
        "_at_edge": col("_at_edge") | at_run_start(col("_at_edge")),
        **{name: at_run_start(col(name)) for name in firsts},
        **{x: col(f"_{x}") - at_run_start(col(f"_{x}") - col(x)) for x in totals},
    }
    has_min_rows = col("n_rows") >= min_rows
    is_candidate = col("_at_edge") | has_min_rows

    def merge_segments(
        segments: DataFrame, is_start: Column, is_end: Column
    ) -> DataFrame:
        """Filter to the rows that start or end a run, then merge each pair into one row."""
        return (
            segments.withColumns(
                {
                    "_opens": is_start,
                    "_closes": is_end,
                    "_at_edge": at_block_edge,
                    **running_totals,
                }
            )
            .filter((col("_opens") != col("_closes")) | (col("_opens") & is_candidate))
            .withColumns(run_aggregates)
            .filter(col("_closes") & is_candidate)
        )

    # Partial runs at block edges move to the key's null block to be merged. Two partial runs from
    # the same block are already known to be separate.
    partial_runs = merge_segments(
        df.withColumns(firsts | lasts | totals), is_start, is_end
    )
    source_block = floor_div("run_end", blocks.width)
    runs = merge_segments(
        partial_runs.withColumn(BLOCK_COL, when(~col("_at_edge"), col(BLOCK_COL))),
        is_start | (floor_div(previous_end, blocks.width) == source_block),
        is_end | (floor_div(next_end, blocks.width) == source_block),
    )
    measure_cols = dict.fromkeys(
        ["run_start", "run_end", "n_rows", *firsts, *lasts, *totals]
    )
    return runs.filter(has_min_rows).select(*blocks.keys, *same, *measure_cols)
