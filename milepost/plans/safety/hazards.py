"""Detect wrong-way driving and tailgating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from milepost.functions.arithmetic import difference
from milepost.operators.blocks import BlockPartitioning
from milepost.operators.runs import collapse_runs
from milepost.plans.journeys.trajectories import resample_tracks
from milepost.plans.tracks import TRACK_BLOCKS, build_track_steps
from milepost.reports import FEET_PER_MILE, TRAVEL_LANES, all_not_null, direction_sign
from milepost.sources.tables import load_reports


def find_wrong_way_runs(reports: DataFrame, min_steps: int = 3) -> DataFrame:
    """Return runs of consecutive steps against the direction of the carriageway."""
    wrong_way_steps = build_track_steps(reports).filter(
        difference("pos", "prev_pos") * direction_sign() < 0
    )
    runs = collapse_runs(
        wrong_way_steps.withColumn("step_ft", F.abs(difference("pos", "prev_pos"))),
        TRACK_BLOCKS,
        same=["xway", "dir"],
        since="prev_time_s",
        max_gap=0,
        min_rows=min_steps,
        sums=["step_ft"],
    )
    return runs.select(
        "vid",
        col("run_start").alias("start_s"),
        col("run_end").alias("end_s"),
        "xway",
        "dir",
        col("n_rows").alias("n_steps"),
        col("sum_step_ft").alias("distance_ft"),
    )


def find_tailgaters(
    reports: DataFrame, gap_threshold_ft: int = 200, min_mph: int = 40
) -> DataFrame:
    """Return fast vehicles that are too close to the vehicle ahead, per resampled timestamp.

    Each lane is partitioned into one-mile blocks, and each vehicle is compared only with the
    one directly ahead of it.
    """
    lane_keys = ("tick_s", "xway", "dir", "lane")
    mile_blocks = BlockPartitioning(
        keys=lane_keys, axis="along_ft", width=FEET_PER_MILE, ties=("vid",)
    )
    positions = (
        resample_tracks(reports)
        .withColumn("along_ft", col("pos_ft") * direction_sign())
        .filter(all_not_null("along_ft") & col("lane").isin(*TRAVEL_LANES))
    )
    with_gaps = mile_blocks.assign(positions, look_ahead=gap_threshold_ft).withColumns(
        {
            "ahead_vid": lead("vid").over(mile_blocks.window),
            "gap_ft": lead("along_ft").over(mile_blocks.window) - col("along_ft"),
        }
    )
    return (
        mile_blocks.without_margins(with_gaps)
        .filter((col("spd") >= min_mph) & (col("gap_ft") < gap_threshold_ft))
        .select("tick_s", "vid", "xway", "dir", "lane", "ahead_vid", "gap_ft")
    )


def wrong_way_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that keep moving against the direction of their carriageway."""
    return find_wrong_way_runs(load_reports(spark, data_dir))


def close_following(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tailgating: moving vehicles less than 200 feet behind the next in their lane."""
    return find_tailgaters(load_reports(spark, data_dir))
