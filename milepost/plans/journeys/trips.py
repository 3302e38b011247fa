"""Sessionize reports into trips and aggregate them into an origin-destination matrix."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from milepost.functions.arithmetic import difference, truncated_div, wide
from milepost.operators.preceding import with_running_total
from milepost.operators.runs import collapse_runs
from milepost.plans.tracks import MAX_GAP_S, TRACK_BLOCKS, build_track_points
from milepost.reports import ENTRY_LANE, EXIT_LANE
from milepost.sources.scratch import checkpoint_to_shared_folder
from milepost.sources.tables import load_reports


def sessionize_trips(reports: DataFrame) -> DataFrame:
    """Return one row per trip, splitting tracks on a carriageway change or a gap over ``MAX_GAP_S``.

    A trip is ``complete`` if it runs from an entry ramp to an exit ramp.
    """
    runs = collapse_runs(
        build_track_points(reports),
        TRACK_BLOCKS,
        same=["xway", "dir"],
        max_gap=MAX_GAP_S,
        ends=["seg", "pos", "lane"],
        sums=["spd"],
    )
    is_complete_trip = (col("first_lane") == ENTRY_LANE) & (
        col("last_lane") == EXIT_LANE
    )
    return runs.select(
        "vid",
        "xway",
        "dir",
        col("run_start").alias("start_s"),
        col("run_end").alias("end_s"),
        col("first_seg").alias("start_seg"),
        col("last_seg").alias("end_seg"),
        col("n_rows").alias("n_reports"),
        F.abs(difference("last_pos", "first_pos")).alias("distance_ft"),
        truncated_div("sum_spd", "n_rows").cast("int").alias("avg_speed"),
        is_complete_trip.alias("complete"),
    )


def add_trip_numbers(trips: DataFrame) -> DataFrame:
    """Add ``trip_no``, which numbers each vehicle's trips from 1 in order of start time."""
    numbered_trips = with_running_total(
        checkpoint_to_shared_folder(trips), ["vid"], ["start_s"], wide(1), "trip_no"
    )
    return numbered_trips.select("vid", "trip_no", *trips.drop("vid").columns)


def build_origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Aggregate complete trips by carriageway, origin segment and exit segment.

    Each row has the trip count, the mean duration and its share of all trips from that origin.
    """
    origin_window = Window.partitionBy("xway", "dir", "origin_seg")
    return (
        trips.filter("complete")
        .withColumnsRenamed({"start_seg": "origin_seg", "end_seg": "exit_seg"})
        .groupBy("xway", "dir", "origin_seg", "exit_seg")
        .agg(
            count("*").alias("n_trips"),
            avg(difference("end_s", "start_s")).alias("mean_duration_s"),
        )
        .withColumn(
            "origin_share", col("n_trips") / F.sum("n_trips").over(origin_window)
        )
    )


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's reports into trips, with endpoints, distance and average speed."""
    return add_trip_numbers(sessionize_trips(load_reports(spark, data_dir)))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete trips between entry and exit segments, with their mean duration."""
    return build_origin_destination_matrix(
        sessionize_trips(load_reports(spark, data_dir))
    )
