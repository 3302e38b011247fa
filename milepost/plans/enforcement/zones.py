"""Speeding reports for all configured zones, computed in a single pass over the input."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from milepost.functions.arithmetic import floor_to
from milepost.functions.event_time import WINDOW
from milepost.operators.joins import join_ranges
from milepost.plans.core.averages import has_speed_fields, speed_aggregates
from milepost.plans.core.speeding import format_speeder_lists
from milepost.reports import all_not_null, is_eastbound
from milepost.sources.csv_files import write_csv
from milepost.sources.files import make_folder, validate_output_paths
from milepost.sources.scratch import resolve_output_folder
from milepost.sources.tables import load, load_reports

logger = logging.getLogger(__name__)


def zone_validation_error() -> Column:
    """Return the zone's validation error message, or null if it is valid."""
    return (
        when(
            ~all_not_null("speed_limit", "window_s", "start_seg", "end_seg"),
            "missing parameter",
        )
        .when(col("window_s") < 1, "window below 1 second")
        .when(col("start_seg") > col("end_seg"), "start beyond end")
    )


def unusable_zones(zones: DataFrame) -> DataFrame:
    return zones.withColumn("problem", zone_validation_error()).filter(
        all_not_null("problem")
    )


def build_zone_reports(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the speeding report per ``zone_id``. Overlapping zones are evaluated independently."""
    reports_with_zones = join_ranges(
        reports.filter(is_eastbound() & has_speed_fields()),
        zones.filter(zone_validation_error().isNull()),
        keys=[],
        at="seg",
        between=("start_seg", "end_seg"),
        bin_width=1,
    )
    window = floor_to("time_s", "window_s").alias(WINDOW)
    speeders = (
        reports_with_zones.groupBy("zone_id", "speed_limit", window, "xway", "vid")
        .agg(*speed_aggregates())
        .filter(col("avg_speed") > col("speed_limit"))
    )
    return format_speeder_lists(speeders, "zone_id")


def publish_zone_reports(
    reports: DataFrame, zones: DataFrame, output_path: str, problems_path: str
) -> DataFrame:
    """Write one CSV partition per valid zone, and a CSV of invalid zones with their errors."""
    spark = reports.sparkSession
    validate_output_paths(spark, output_path, problems_path)
    invalid_zones = unusable_zones(zones)
    invalid_zones.write.csv(problems_path, header=True)
    if not invalid_zones.isEmpty():
        logger.warning("some zones are unusable; see %s", problems_path)
    findings = build_zone_reports(reports, zones).hint("rebalance", "zone_id")
    written_df = write_csv(findings, output_path, "zone_id")
    # An empty partition directory distinguishes a zone with no speeders from one that was not run.
    # collect() is safe: zones are manually maintained configuration and do not grow with traffic.
    for zone in (
        zones.filter(zone_validation_error().isNull()).select("zone_id").collect()
    ):
        make_folder(spark, f"{output_path}/zone_id={zone.zone_id}")
    return written_df


def zone_speeding_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the speeding job for every zone, each with its own limit, segment range and window."""
    output_folder = resolve_output_folder(spark, output_dir)
    return publish_zone_reports(
        load_reports(spark, data_dir),
        load(spark, data_dir, "speed_zones"),
        output_path=f"{output_folder}/zones",
        problems_path=f"{output_folder}/unusable_zones",
    )
