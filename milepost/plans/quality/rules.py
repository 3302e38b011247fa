"""Count violations of data quality rules that the core jobs do not check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from milepost.functions.arithmetic import floor_div
from milepost.operators.joins import broadcast_if_small
from milepost.reports import (
    ENTRY_LANE,
    EXIT_LANE,
    FEET_PER_MILE,
    SEGMENT_KEYS,
    MAX_PLAUSIBLE_SPEED_MPH,
    all_not_null,
    is_complete,
)
from milepost.sources.tables import load, load_reports


def profile_quality(
    reports: DataFrame, segments: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return total and failed report counts per delivery and rule.

    A null value fails only the "incomplete" rule.
    """
    rules = {
        "incomplete": ~is_complete(),
        "speed_range": ~col("spd").between(0, MAX_PLAUSIBLE_SPEED_MPH),
        "lane_range": ~col("lane").between(ENTRY_LANE, EXIT_LANE),
        "position_mismatch": col("seg") != floor_div("pos", FEET_PER_MILE),
        "unknown_segment": all_not_null(*SEGMENT_KEYS) & col("on_map").isNull(),
    }
    known_segments = segments.select(*SEGMENT_KEYS).withColumn("on_map", lit(True))
    # The registry grows with traffic, so aggregate reports per vehicle before joining to it.
    per_vehicle = (
        reports.join(broadcast_if_small(known_segments), list(SEGMENT_KEYS), "left")
        .groupBy("delivery", "vid")
        .agg(
            count("*").alias("n"),
            *(count_if(rule).alias(name) for name, rule in rules.items()),
        )
        .join(vehicles.select("vid", lit(True).alias("registered")), "vid", "left")
    )
    unregistered_count = when(
        all_not_null("vid") & col("registered").isNull(), col("n")
    ).otherwise(0)
    return (
        per_vehicle.groupBy("delivery")
        .agg(
            F.sum("n").alias("n_reports"),
            F.sum(unregistered_count).alias("unregistered"),
            *(F.sum(name).alias(name) for name in rules),
        )
        .unpivot(
            ["delivery", "n_reports"], [*rules, "unregistered"], "rule_name", "n_failed"
        )
        .select("delivery", "rule_name", "n_reports", "n_failed")
    )


def report_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports that fail each data quality rule, per delivery."""
    return profile_quality(
        load_reports(spark, data_dir),
        load(spark, data_dir, "road_segments"),
        load(spark, data_dir, "vehicles"),
    )
