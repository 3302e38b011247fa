"""Top speeding offenders: repeat speeders, fastest vehicles and fleet scorecards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from milepost.functions.aggregates import argmax_id, truncated_mean
from milepost.functions.event_time import WINDOW
from milepost.operators.blocks import BlockPartitioning
from milepost.operators.joins import broadcast_if_small
from milepost.operators.runs import collapse_runs
from milepost.plans.cells import FIVE_MINUTES_S, slot_start
from milepost.plans.core.averages import average_per_vehicle
from milepost.reports import DAY_S, HOUR_S, SEGMENT_KEYS, all_not_null, is_plausible
from milepost.sources.tables import load, load_reports


def find_repeat_speeders(
    reports: DataFrame,
    speed_limit: int = 60,
    window_s: int = FIVE_MINUTES_S,
    min_windows: int = 3,
) -> DataFrame:
    """Find vehicles that average above the limit in at least ``min_windows`` windows.

    Includes each vehicle's longest streak of speeding windows, with ties broken by earliest
    start. A window without reports ends a streak.
    """
    vehicle_windows = (
        reports.filter(all_not_null("time_s", "vid", "spd"))
        .groupBy("vid", slot_start(window_s))
        .agg((truncated_mean("spd") > speed_limit).alias("speeding"))
    )
    daily_blocks = BlockPartitioning(keys=("vid",), axis="slot_start", width=DAY_S)
    runs = collapse_runs(
        daily_blocks.assign(vehicle_windows),
        daily_blocks,
        same=["speeding"],
        max_gap=window_s,
    )
    return (
        runs.withColumn("streak", when(col("speeding"), col("n_rows")))
        .groupBy("vid")
        .agg(
            F.sum("n_rows").alias("n_windows"),
            F.sum("streak").alias("n_speeding"),
            F.max("streak").alias("longest_streak"),
            argmax_id("run_start", "streak").alias("streak_start"),
        )
        .filter(col("n_speeding") >= min_windows)
    )


def rank_fastest(reports: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` fastest vehicles per hour, segment and expressway.

    Ties are broken by lowest vehicle id. Spark pushes the top-N limit into each task, before the
    shuffle for the ranking window.
    """
    rank_window = Window.partitionBy("hour_start", "seg", "xway").orderBy(
        desc("avg_speed"), "vid"
    )
    return (
        average_per_vehicle(reports.filter(all_not_null("seg")), HOUR_S, "seg")
        .withColumnRenamed(WINDOW, "hour_start")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("hour_start", "seg", "xway", "place", "vid", "avg_speed")
    )


def score_fleets(
    reports: DataFrame, vehicles: DataFrame, segments: DataFrame
) -> DataFrame:
    """Count each fleet's reports above the posted limit and find its vehicle with the most."""
    posted_limits = segments.filter(all_not_null("posted_limit")).select(
        *SEGMENT_KEYS, "posted_limit"
    )
    is_over_limit = col("spd") > col("posted_limit")
    per_vehicle = (
        reports.filter(is_plausible())
        .join(broadcast_if_small(posted_limits), list(SEGMENT_KEYS))
        .groupBy("vid")
        .agg(count("*").alias("checked"), count_if(is_over_limit).alias("over"))
    )
    offender_sort_key = when(col("over") > 0, struct(-col("over"), "vid"))
    return (
        vehicles.filter(all_not_null("fleet_id"))
        .join(per_vehicle, "vid", "left")
        .groupBy("fleet_id")
        .agg(
            count("*").alias("n_vehicles"),
            zeroifnull(F.sum("checked")).alias("n_checked"),
            zeroifnull(F.sum("over")).alias("n_over"),
            try_divide(F.sum("over"), F.sum("checked")).alias("over_share"),
            F.min(offender_sort_key)["vid"].alias("worst_vid"),
        )
    )


def repeat_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat speeders and their longest streak of consecutive speeding windows."""
    return find_repeat_speeders(load_reports(spark, data_dir))


def fastest_vehicles_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three fastest vehicles per hour, expressway and segment."""
    return rank_fastest(load_reports(spark, data_dir))


def fleet_speeding_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fleet by how often its vehicles exceed posted limits."""
    return score_fleets(
        load_reports(spark, data_dir),
        load(spark, data_dir, "vehicles"),
        load(spark, data_dir, "road_segments"),
    )
