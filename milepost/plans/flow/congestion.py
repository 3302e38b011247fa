"""Detect per-segment congestion episodes and jams that span adjacent segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
)

from milepost.functions.arithmetic import wide
from milepost.operators.blocks import BlockPartitioning
from milepost.operators.components import connected_components
from milepost.operators.joins import broadcast_if_small
from milepost.operators.runs import collapse_runs
from milepost.plans.cells import (
    CELL_KEYS,
    CONGESTED_BELOW_MPH,
    FIVE_MINUTES_S,
    slot_start,
    find_slow_cells,
)
from milepost.reports import DAY_S, SEGMENT_KEYS, is_through_traffic
from milepost.sources.scratch import checkpoint_to_shared_folder
from milepost.sources.tables import load_reports

# (segment, slot) offsets to four of a cell's eight neighbours; symmetry covers the other four.
FORWARD_NEIGHBOUR_OFFSETS = ((1, 0), (-1, 1), (0, 1), (1, 1))


def find_congestion_episodes(
    reports: DataFrame,
    slot_s: int = FIVE_MINUTES_S,
    threshold_mph: int = CONGESTED_BELOW_MPH,
    min_slots: int = 2,
) -> DataFrame:
    """Return one row per run of consecutive slow time slots on a segment.

    Distinct vehicles are counted in a second scan, filtered to the reports within an episode,
    which is far cheaper than carrying every vehicle id through episode detection.
    """
    day_blocks = BlockPartitioning(keys=SEGMENT_KEYS, axis="slot_start", width=DAY_S)
    slow_cells = checkpoint_to_shared_folder(
        find_slow_cells(reports, slot_s, threshold_mph).select(*CELL_KEYS, "speed")
    )
    episode_slots = (
        collapse_runs(
            day_blocks.assign(slow_cells),
            day_blocks,
            max_gap=slot_s,
            min_rows=min_slots,
        )
        .select(
            *SEGMENT_KEYS,
            explode(sequence("run_start", "run_end", wide(slot_s))).alias("slot_start"),
            col("run_start").alias("start_s"),
            (col("run_end") + slot_s).alias("end_s"),
        )
        .join(slow_cells, list(CELL_KEYS))
    )
    return (
        reports.filter(is_through_traffic())
        .select(*SEGMENT_KEYS, slot_start(slot_s), "vid")
        .join(
            broadcast_if_small(checkpoint_to_shared_folder(episode_slots)),
            list(CELL_KEYS),
        )
        .groupBy(*SEGMENT_KEYS, "start_s", "end_s")
        .agg(
            count("*").alias("n_reports"),
            count_distinct("vid").alias("n_vehicles"),
            F.min("speed").alias("lowest_speed"),
        )
    )


def find_jams(
    reports: DataFrame,
    slot_s: int = FIVE_MINUTES_S,
    threshold_mph: int = CONGESTED_BELOW_MPH,
) -> DataFrame:
    """Return one row per connected component of slow cells on a carriageway.

    Cells are connected if they are adjacent in space, in time or diagonally.
    """
    # The generated ids are nondeterministic; checkpoint so that all downstream uses agree on them.
    cells = checkpoint_to_shared_folder(
        find_slow_cells(reports, slot_s, threshold_mph).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    neighbours = [
        struct(
            (wide("seg") + seg_offset).alias("seg"),
            (col("slot_start") + slot_offset * slot_s).alias("slot_start"),
        )
        for seg_offset, slot_offset in FORWARD_NEIGHBOUR_OFFSETS
    ]
    candidate_edges = cells.select(
        col("node").alias("a"), "xway", "dir", inline(array(*neighbours))
    )
    edges = candidate_edges.join(
        cells.select(col("node").alias("b"), *CELL_KEYS), list(CELL_KEYS)
    )
    return (
        cells.join(connected_components(edges), "node", "left")
        .groupBy("xway", "dir", coalesce("component", "node").alias("jam"))
        .agg(
            F.min("slot_start").alias("start_s"),
            min_by("seg", struct("slot_start", "seg")).alias("first_seg"),
            (F.max("slot_start") + slot_s).alias("end_s"),
            F.min("seg").alias("min_seg"),
            F.max("seg").alias("max_seg"),
            count("*").alias("n_cells"),
            (F.sum("sum_spd") / F.sum("n_reports")).alias("mean_speed"),
        )
        .drop("jam")
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when and for how long each segment was congested."""
    return find_congestion_episodes(load_reports(spark, data_dir))


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent slow segments and time slots into jams, with their space and time extent."""
    return find_jams(load_reports(spark, data_dir))
