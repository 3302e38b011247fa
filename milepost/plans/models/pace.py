"""Estimate each vehicle's speed adjusted for the traffic conditions it drove in."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from milepost.operators.joins import is_broadcastable
from milepost.plans.cells import CELL_KEYS, QUARTER_HOUR_S, hour_start, slot_start
from milepost.reports import SEGMENT_KEYS, is_through_traffic
from milepost.session import choose_partition_count
from milepost.sources.scratch import checkpoint_to_shared_folder
from milepost.sources.tables import load_reports

VEHICLE_HOUR_KEYS = ["vid", "hour_start"]
PASSES_PER_CHECKPOINT = 3


def adjust_speeds(
    reports: DataFrame, passes: int = 10, prior_reports: int = 5
) -> DataFrame:
    """Return each vehicle's raw mean speed and its estimated speed in average traffic.

    Speed is modelled as a per-cell level plus a per-vehicle offset, fitted by alternating least
    squares. ``prior_reports`` shrinks the offset of a vehicle with few reports toward 0.

    Each pass works on one row per vehicle and cell. These rows are repartitioned once by vehicle
    and hour, which also reduces skew from a hot vehicle id. As long as the cell levels are small
    enough to broadcast, the rows are not shuffled again.
    """
    if passes < 1:
        raise ValueError(f"passes must be at least 1, not {passes}")
    visits = (
        reports.filter(is_through_traffic())
        .groupBy("vid", hour_start(), *SEGMENT_KEYS, slot_start(QUARTER_HOUR_S))
        .agg(count("*").alias("n"), F.sum("spd").alias("total"))
        .repartition(
            choose_partition_count(reports.sparkSession, reports.count()),
            *VEHICLE_HOUR_KEYS,
        )
        .sortWithinPartitions(*VEHICLE_HOUR_KEYS)
        .persist()
    )
    try:
        return checkpoint_to_shared_folder(
            _fit_alternating_least_squares(visits, passes, prior_reports)
        )
    finally:
        visits.unpersist()


def traffic_adjusted_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each vehicle's mean speed for surrounding traffic, so that vehicles are comparable."""
    return adjust_speeds(load_reports(spark, data_dir))


def _fit_alternating_least_squares(
    visits: DataFrame, passes: int, prior_reports: int
) -> DataFrame:
    n = col("n")
    speed_sum = col("total")
    vehicle_window = Window.partitionBy("vid")
    level = (F.sum(speed_sum - n * col("offset")) / F.sum(n)).alias("level")
    hourly_sums = [
        F.sum(n).alias("n"),
        F.sum(speed_sum).alias("total"),
        F.sum(speed_sum - n * col("level")).alias("excess"),
    ]
    offset = F.sum("excess").over(vehicle_window) / (
        F.sum(n).over(vehicle_window) + prior_reports
    )

    levels = checkpoint_to_shared_folder(
        visits.withColumn("offset", lit(0.0)).groupBy(*CELL_KEYS).agg(level)
    )
    join_hint = "broadcast" if is_broadcastable(levels) else "merge"
    for pass_no in range(1, passes + 1):
        vehicle_hours = (
            visits.join(levels.hint(join_hint), list(CELL_KEYS))
            .groupBy(*VEHICLE_HOUR_KEYS)
            .agg(*hourly_sums)
            .withColumn("offset", offset)
        )
        offsets = vehicle_hours.select(*VEHICLE_HOUR_KEYS, "offset").hint("merge")
        levels = visits.join(offsets, VEHICLE_HOUR_KEYS).groupBy(*CELL_KEYS).agg(level)
        if pass_no % PASSES_PER_CHECKPOINT == 0 and pass_no < passes:
            levels = checkpoint_to_shared_folder(levels)

    global_mean_speed = visits.agg(F.sum(speed_sum) / F.sum(n)).first()[0]
    return vehicle_hours.groupBy("vid").agg(
        F.sum(n).alias("n_reports"),
        (F.sum(speed_sum) / F.sum(n)).alias("mean_speed"),
        (F.max("offset") + lit(global_mean_speed)).alias("adjusted_speed"),
    )
