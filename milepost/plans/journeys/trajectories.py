"""Resample vehicle trajectories onto a common time grid so that positions can be compared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, when

from milepost.functions.arithmetic import difference, floor_div, floor_to, wide
from milepost.plans.tracks import build_track_steps
from milepost.sources.tables import load_reports


def resample_tracks(reports: DataFrame, interval_s: int = 30) -> DataFrame:
    """Return each vehicle's state at every multiple of ``interval_s`` within one of its track steps.

    Position is linearly interpolated with integer arithmetic and rounded down; lane and speed are
    forward-filled from the previous report. Nothing is extrapolated, and long gaps are not filled.
    """
    first_tick = floor_to(wide("prev_time_s") + (interval_s - 1), interval_s)
    last_second = wide("time_s") - 1
    ticks = when(
        first_tick <= last_second, sequence(first_tick, last_second, wide(interval_s))
    )
    displacement_ft = floor_div(
        difference("pos", "prev_pos") * difference("tick_s", "prev_time_s"),
        difference("time_s", "prev_time_s"),
    )
    return (
        build_track_steps(reports)
        .withColumn("tick_s", explode(ticks))
        .select(
            "vid",
            "tick_s",
            "xway",
            "dir",
            col("prev_lane").alias("lane"),
            (wide("prev_pos") + displacement_ft).alias("pos_ft"),
            col("prev_spd").alias("spd"),
        )
    )


def trajectory_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all vehicles onto a common 30-second grid by interpolating their positions."""
    return resample_tracks(load_reports(spark, data_dir)).drop("spd")
