"""Traffic volumes: ramp counts, peak exit windows and network-wide rollups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from milepost.functions.arithmetic import wide
from milepost.plans.cells import FIVE_MINUTES_S, hour_start, slot_start
from milepost.plans.core.exit_lane import is_exit_report
from milepost.reports import (
    HOUR_S,
    SEGMENT_KEYS,
    is_complete,
    is_plausible,
    on_exit_lane,
    on_ramp,
)
from milepost.sources.tables import load_reports

# Each level drops one more of the grouping columns hour_start, xway, dir and seg, from the right.
ROLLUP_LEVELS = ("segment", "direction", "expressway", "hour", "total")


def count_ramp_vehicles(reports: DataFrame) -> DataFrame:
    """Count distinct vehicles entering and exiting per hour and segment.

    ``exit_share`` is the segment's share of its expressway's exits in that hour.
    """
    expressway_exits = F.sum("n_exiting").over(Window.partitionBy("hour_start", "xway"))
    return (
        reports.filter(is_complete() & on_ramp())
        .select(hour_start(), *SEGMENT_KEYS, "vid", "lane")
        .distinct()
        .groupBy("hour_start", *SEGMENT_KEYS)
        .agg(
            count_if(~on_exit_lane()).alias("n_entering"),
            count_if(on_exit_lane()).alias("n_exiting"),
        )
        .withColumn("exit_share", try_divide("n_exiting", expressway_exits))
    )


def find_peak_exits(
    reports: DataFrame, span_s: int = HOUR_S, step_s: int = FIVE_MINUTES_S
) -> DataFrame:
    """Find each expressway's sliding window with the most exit reports; ties go to the earliest.

    Windows are ``span_s`` long and start at every multiple of ``step_s``. Reports are
    pre-aggregated per step, so only the counts are exploded into the windows that contain them.
    """
    n_steps, remainder = divmod(span_s, step_s)
    if remainder or n_steps < 1:
        raise ValueError(
            f"span_s must be a multiple of step_s, not {span_s} and {step_s}"
        )
    span_starts = sequence(
        col("slot_start") - (span_s - step_s), "slot_start", wide(step_s)
    )
    peak_sort_key = struct(-col("in_span"), "span_start")
    first_step_count = when(col("span_start") == col("slot_start"), col("count"))
    return (
        reports.filter(is_exit_report())
        .groupBy("xway", slot_start(step_s))
        .count()
        .withColumn("span_start", explode(span_starts))
        .groupBy("xway", "span_start")
        .agg(
            F.sum("count").alias("in_span"),
            F.sum(first_step_count).alias("in_first_step"),
        )
        .groupBy("xway")
        .agg(
            F.min(peak_sort_key)["span_start"].alias("peak_start"),
            F.max("in_span").alias("n_reports"),
            F.sum("in_first_step").alias("n_total"),
        )
        .withColumn("peak_share", col("n_reports") / col("n_total"))
    )


def roll_up_traffic(reports: DataFrame) -> DataFrame:
    """Aggregate reports, distinct vehicles, exits and mean speed at each of ``ROLLUP_LEVELS``.

    Spark includes the vehicle id in the shuffle key for the distinct count, so the grand total
    is not a bottleneck.
    """
    rollup_level = lit(list(ROLLUP_LEVELS))[bit_count(grouping_id())]
    totals = (
        reports.filter(is_plausible())
        .select(hour_start(), *SEGMENT_KEYS, "vid", "lane", "spd")
        .rollup("hour_start", *SEGMENT_KEYS)
        .agg(
            rollup_level.alias("grain"),
            count("*").alias("n_reports"),
            count_distinct("vid").alias("n_vehicles"),
            count_if(on_exit_lane()).alias("n_exit_reports"),
            (F.sum("spd") / count("*")).alias("mean_speed"),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def ramp_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vehicles entering and exiting at each ramp per hour."""
    return count_ramp_vehicles(load_reports(spark, data_dir))


def peak_exit_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each expressway's busiest 60-minute window of exit traffic."""
    return find_peak_exits(load_reports(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volumes, vehicles, exits and speeds from segment level to the whole network."""
    return roll_up_traffic(load_reports(spark, data_dir))
