"""Estimate the share of vehicles that send reports, using loop detector counts as ground truth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    min_by,
    try_divide,
    zeroifnull,
)

from milepost.functions.arithmetic import floor_to
from milepost.operators.histograms import build_histogram, histogram_percentile
from milepost.operators.joins import broadcast_if_small
from milepost.plans.cells import CELL_KEYS, FIVE_MINUTES_S, hour_start, slot_start
from milepost.reports import (
    HOUR_S,
    SEGMENT_KEYS,
    all_not_null,
    is_complete,
    on_exit_lane,
)
from milepost.sources.tables import load, load_reports

# A failed detector reports zero, and counts above the maximum exceed five-minute road capacity.
VALID_COUNT_RANGE = (1, 1000)


def aggregate_detector_counts(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute ``n_counted``, the lower median detector count, per segment and five-minute slot.

    Readings are deduplicated by keeping the first valid one per detector and ``start_s``.
    """
    segment_lookup = broadcast_if_small(segments.select("segment_id", *SEGMENT_KEYS))
    first_value_aggs = (
        min_by(name, "reading_id").alias(name) for name in (*SEGMENT_KEYS, "n_vehicles")
    )
    deduped_readings = (
        readings.filter(
            all_not_null("start_s") & col("n_vehicles").between(*VALID_COUNT_RANGE)
        )
        .join(segment_lookup, "segment_id")
        .groupBy("detector_id", "start_s")
        .agg(*first_value_aggs)
        .withColumn("slot_start", floor_to("start_s", FIVE_MINUTES_S))
    )
    median = histogram_percentile("n_vehicles", 50).alias("n_counted")
    return (
        build_histogram(deduped_readings, CELL_KEYS, "n_vehicles")
        .groupBy(*CELL_KEYS)
        .agg(median)
    )


def measure_coverage(
    reports: DataFrame, readings: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute ``reporting_share`` and estimated exits per hour and expressway with detector data.

    The share is the ratio of distinct reporting vehicles to detector counts, over the cells that
    have a count. It is not capped at 1, and the exit estimate is null when it is 0.
    """
    complete_reports = reports.filter(is_complete())
    vehicle_count = count_distinct("vid")
    reporting_counts = complete_reports.groupBy(
        *SEGMENT_KEYS, slot_start(FIVE_MINUTES_S)
    ).agg(vehicle_count.alias("n_seen"))
    grouped_exits = complete_reports.filter(on_exit_lane()).groupBy(
        hour_start(), "xway"
    )
    return (
        aggregate_detector_counts(readings, segments)
        .join(reporting_counts, list(CELL_KEYS), "left")
        .groupBy(floor_to("slot_start", HOUR_S).alias("hour_start"), "xway")
        .agg(
            count("*").alias("n_cells"),
            F.sum("n_counted").alias("n_counted"),
            F.sum(zeroifnull("n_seen")).alias("n_seen"),
        )
        .withColumn("reporting_share", col("n_seen") / col("n_counted"))
        .join(
            grouped_exits.agg(vehicle_count.alias("n_exiting")),
            ["hour_start", "xway"],
            "left",
        )
        .fillna({"n_exiting": 0})
        .withColumn("est_exiting", try_divide("n_exiting", "reporting_share"))
    )


def transponder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of vehicles that report, and extrapolate hourly exits to all vehicles."""
    readings, segments = (
        load(spark, data_dir, table) for table in ("detector_counts", "road_segments")
    )
    return measure_coverage(load_reports(spark, data_dir), readings, segments)
