"""Individual stages of the core jobs, run on the typed reports table with default parameters.

Use them to debug why a vehicle is or is not in a report. Each stage reuses the jobs' own
functions and exposes the window column that the final outputs omit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from milepost.functions.aggregates import truncated_mean
from milepost.functions.event_time import WINDOW
from milepost.plans.core import segment_speeds, speeding
from milepost.plans.core.averages import average_per_vehicle, count_per_window
from milepost.plans.core.segment_speeds import DEFAULT_SEGMENT
from milepost.plans.core.speeding import DEFAULT_RULE
from milepost.reports import FIELDS, HOUR_S, all_not_null, on_exit_lane
from milepost.sources.csv_files import write_csv
from milepost.sources.scratch import resolve_output_folder
from milepost.sources.tables import load_reports


def exit_lane_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports from exit lanes."""
    return _load_filtered_reports(spark, data_dir, on_exit_lane())


def stretch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports in the speeding rule's segment range, in any direction."""
    return _load_filtered_reports(spark, data_dir, DEFAULT_RULE.on_stretch())


def eastbound_stretch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eastbound reports in the speeding rule's segment range."""
    return _load_filtered_reports(spark, data_dir, DEFAULT_RULE.applies())


def segment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports from the segment job's default segment."""
    return _load_filtered_reports(
        spark, data_dir, segment_speeds.in_segment(DEFAULT_SEGMENT)
    )


def vehicle_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per hour, vehicle and expressway."""
    return _rename_window_column(
        count_per_window(load_reports(spark, data_dir), HOUR_S, "vid", "xway")
    )


def lane_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per hour, expressway and lane, including non-exit lanes."""
    return _rename_window_column(
        count_per_window(load_reports(spark, data_dir), HOUR_S, "xway", "lane")
    )


def overall_vehicle_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's truncated average speed, with the underlying sum and count."""
    return (
        load_reports(spark, data_dir)
        .filter(all_not_null("vid", "spd"))
        .groupBy("vid")
        .agg(
            F.sum("spd").alias("sum_spd"),
            count("*").alias("n_reports"),
            truncated_mean("spd").alias("avg_speed"),
        )
    )


def stretch_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speeding job's average speeds before filtering on the limit."""
    return _rename_window_column(
        speeding.average_on_stretch(load_reports(spark, data_dir), DEFAULT_RULE)
    )


def speeding_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average speeds that exceed the limit."""
    return _rename_window_column(_load_speeders(spark, data_dir))


def speeder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speeder count and earliest report time per window and expressway."""
    return speeder_lists(spark, data_dir).drop("vids")


def speeder_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the speeders per window and expressway into an array of ids."""
    return _rename_window_column(
        speeding.aggregate_speeders(_load_speeders(spark, data_dir))
    )


def printed_speeder_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the speeding report from the reports table, with id lists formatted as strings."""
    return speeding.format_speeder_lists(_load_speeders(spark, data_dir))


def exported_speeder_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the speeding report for the reports table as CSV, and return the written rows."""
    path = f"{resolve_output_folder(spark, output_dir)}/speeders"
    return write_csv(printed_speeder_lists(spark, data_dir), path)


def hourly_vehicle_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's hourly average over all segments, attributed to its first expressway."""
    return _rename_window_column(_load_hourly_averages(spark, data_dir))


def hourly_vehicle_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly averages over all segments in the segment job's output schema (no hour)."""
    return segment_speeds.speeds_output(_load_hourly_averages(spark, data_dir))


def hourly_fastest_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest vehicle per hour and expressway over all segments."""
    return _rename_window_column(
        segment_speeds.fastest_per_expressway(_load_hourly_averages(spark, data_dir))
    )


def segment_vehicle_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment job's speeds output from the reports table."""
    return segment_speeds.speeds_output(_load_segment_averages(spark, data_dir))


def fastest_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment job's fastest-vehicle output from the reports table."""
    return segment_speeds.fastest_output(_load_segment_averages(spark, data_dir))


def exported_segment_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both segment outputs for the reports table as CSV, and return the written rows."""
    output_folder = resolve_output_folder(spark, output_dir)
    averages = _load_segment_averages(spark, data_dir)
    outputs = segment_speeds.write_outputs(
        averages, f"{output_folder}/speeds", f"{output_folder}/fastest"
    )
    return segment_speeds.union_outputs(*outputs)


def _load_filtered_reports(
    spark: SparkSession, data_dir: str, wanted: Column
) -> DataFrame:
    return load_reports(spark, data_dir).filter(wanted).select("report_id", *FIELDS)


def _load_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    return speeding.find_speeders(load_reports(spark, data_dir), DEFAULT_RULE)


def _load_hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_per_vehicle(load_reports(spark, data_dir), HOUR_S)


def _load_segment_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_speeds.average_in_segment(
        load_reports(spark, data_dir), DEFAULT_SEGMENT
    )


def _rename_window_column(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(WINDOW, "window_start")
