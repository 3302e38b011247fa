"""Vehicle tracks: each vehicle's complete reports in time order, deduplicated per second.

Tracks are partitioned into hourly blocks, so an id shared by many vehicles cannot overload a task.
Deduplication, lag/lead comparisons and run detection all share one shuffle and one sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lag, lead

from milepost.functions.aggregates import first_by_arrival
from milepost.functions.arithmetic import difference
from milepost.operators.blocks import BLOCK_COL, BlockPartitioning
from milepost.operators.hot_keys import find_hot_keys
from milepost.operators.joins import broadcast_if_small
from milepost.reports import FIELDS, HOUR_S, all_not_null, is_complete
from milepost.sources.scratch import checkpoint_to_shared_folder

TRACK_BLOCKS = BlockPartitioning(
    keys=("vid",), axis="time_s", width=HOUR_S, ties=("report_id",)
)
POINT_KEYS = ("vid", "time_s")
VALUE_FIELDS = tuple(field for field in FIELDS if field not in POINT_KEYS)

# Vehicles report every 30 seconds; their path across a gap longer than this is unknown.
MAX_GAP_S = 120


def build_track_points(
    reports: DataFrame, look_back_s: int = 0, look_ahead_s: int = 0
) -> DataFrame:
    """Keep the first complete report to arrive per vehicle and second, in ``TRACK_BLOCKS``."""
    is_duplicate = lag("time_s").over(TRACK_BLOCKS.window).eqNullSafe(col("time_s"))
    with_blocks = TRACK_BLOCKS.assign(
        _filter_complete_and_reduce_skew(reports), look_back_s, look_ahead_s
    )
    return (
        with_blocks.withColumn("resent", is_duplicate)
        .filter(~col("resent"))
        .drop("resent")
    )


def build_points_with_neighbours(
    reports: DataFrame, following: bool = False
) -> DataFrame:
    """Return track points with the previous point's fields as ``prev_*`` columns.

    If ``following`` is true, also add the next point's fields as ``next_*``. A neighbour more
    than ``MAX_GAP_S`` away may be missing.
    """
    points = build_track_points(reports, MAX_GAP_S, MAX_GAP_S if following else 0)
    window = TRACK_BLOCKS.window
    fields = ("time_s", *VALUE_FIELDS)
    neighbour_cols = {f"prev_{field}": lag(field).over(window) for field in fields}
    if following:
        neighbour_cols |= {
            f"next_{field}": lead(field).over(window) for field in fields
        }
    return TRACK_BLOCKS.without_margins(points.withColumns(neighbour_cols))


def is_step(from_prefix: str = "prev_", to_prefix: str = "") -> Column:
    """True if the two prefixed points are within ``MAX_GAP_S`` and on the same carriageway."""
    return (
        (difference(f"{to_prefix}time_s", f"{from_prefix}time_s") <= MAX_GAP_S)
        & col(f"{to_prefix}xway").eqNullSafe(col(f"{from_prefix}xway"))
        & col(f"{to_prefix}dir").eqNullSafe(col(f"{from_prefix}dir"))
    )


def build_track_steps(reports: DataFrame) -> DataFrame:
    """Return one row per movement from a point (``prev_*``) to the next on the same carriageway."""
    return build_points_with_neighbours(reports).filter(is_step())


def _filter_complete_and_reduce_skew(reports: DataFrame) -> DataFrame:
    """Keep complete reports and deduplicate hot blocks per second; other rows skip that shuffle."""
    block_keys = ["vid", BLOCK_COL]
    with_blocks = TRACK_BLOCKS.assign(
        reports.filter(all_not_null(*POINT_KEYS)).select("report_id", *FIELDS)
    )
    complete_reports = with_blocks.filter(is_complete())
    hot_blocks = checkpoint_to_shared_folder(
        find_hot_keys(with_blocks, block_keys, ["report_id"])
    )
    if hot_blocks.isEmpty():
        return complete_reports.drop(BLOCK_COL)
    hot_blocks = broadcast_if_small(hot_blocks)
    first_values = (
        first_by_arrival(name).alias(name) for name in ("report_id", *VALUE_FIELDS)
    )
    deduplicated = (
        complete_reports.join(hot_blocks, block_keys, "left_semi")
        .groupBy(*POINT_KEYS)
        .agg(*first_values)
    )
    return (
        complete_reports.join(hot_blocks, block_keys, "left_anti")
        .drop(BLOCK_COL)
        .unionByName(deduplicated)
    )
