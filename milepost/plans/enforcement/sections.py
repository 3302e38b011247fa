"""Section control: derive speed from distance and time, since reported speeds can be wrong."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, nullifzero

from milepost.functions.arithmetic import difference, truncated_div
from milepost.operators.runs import collapse_runs
from milepost.plans.core.speeding import DEFAULT_RULE, SpeedingRule
from milepost.plans.tracks import MAX_GAP_S, TRACK_BLOCKS, build_track_points
from milepost.reports import FEET_PER_MILE, HOUR_S
from milepost.sources.tables import load_reports


def find_section_speeders(reports: DataFrame, rule: SpeedingRule) -> DataFrame:
    """Find continuous traversals from the rule's first to last segment that exceed its limit."""
    points = build_track_points(reports.filter(rule.applies()))
    traversals = collapse_runs(
        points, TRACK_BLOCKS, same=["xway"], max_gap=MAX_GAP_S, ends=["seg", "pos"]
    )
    distance_ft = difference("last_pos", "first_pos")
    duration_s = nullifzero(difference("run_end", "run_start"))
    return (
        traversals.filter(
            (col("first_seg") == rule.start_seg) & (col("last_seg") == rule.end_seg)
        )
        .select(
            "vid",
            col("run_start").alias("start_s"),
            col("run_end").alias("end_s"),
            "xway",
            distance_ft.alias("distance_ft"),
            truncated_div(distance_ft * HOUR_S, duration_s * FEET_PER_MILE).alias(
                "section_speed"
            ),
        )
        .filter(rule.is_broken_by("section_speed"))
    )


def section_speed_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eastbound vehicles whose speed (distance / time) over a full stretch exceeds the limit."""
    return find_section_speeders(load_reports(spark, data_dir), DEFAULT_RULE)
