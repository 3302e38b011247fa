"""Hourly exit-lane traffic counts per expressway."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.plans.core.averages import count_per_window
from milepost.reports import EXIT_LANE, HOUR_S, all_not_null, on_exit_lane
from milepost.sources.csv_files import write_csv
from milepost.sources.files import validate_output_paths
from milepost.sources.lines import read_reports, restore_text_files
from milepost.sources.scratch import resolve_output_folder

NEEDED_FIELDS = ("time_s", "xway", "lane")


def is_exit_report() -> Column:
    return on_exit_lane() & all_not_null(*NEEDED_FIELDS)


def count_exits(reports: DataFrame) -> DataFrame:
    """Count exit-lane reports per hour and expressway as ``time_s, xway, lane, n_reports``.

    ``time_s`` is the time of the hour's first exit-lane report. Counts reports, not distinct
    vehicles.
    """
    counts = count_per_window(reports.filter(is_exit_report()), HOUR_S, "xway")
    return counts.select("time_s", "xway", lit(EXIT_LANE).alias("lane"), "n_reports")


def run_exit_lane_job(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Count exits in the text files at ``input_path``, and write CSV if ``output_path`` is given.

    By default, any malformed line fails the job. If ``quarantine_path`` is set, malformed lines
    are written there instead. Fails if an output path already exists.
    """
    validate_output_paths(spark, output_path, quarantine_path)
    reports = read_reports(
        spark, input_path, NEEDED_FIELDS, is_exit_report(), quarantine_path
    )
    return write_csv(count_exits(reports), output_path)


def exit_lane_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count exit-lane reports per expressway and hour, reading text files and writing CSV."""
    output_folder = resolve_output_folder(spark, output_dir)
    input_path = restore_text_files(spark, data_dir)
    return run_exit_lane_job(
        spark, input_path, f"{output_folder}/counts", f"{output_folder}/quarantine"
    )
