"""Hourly average vehicle speeds in one segment, and the fastest vehicle per expressway."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from milepost.functions.aggregates import argmax_id
from milepost.functions.event_time import WINDOW
from milepost.parameters import require_integers
from milepost.plans.core.averages import average_per_vehicle
from milepost.reports import HOUR_S
from milepost.sources.csv_files import write_csv_branches
from milepost.sources.files import validate_output_paths
from milepost.sources.lines import read_reports, restore_text_files
from milepost.sources.scratch import resolve_output_folder

NEEDED_FIELDS = ("time_s", "vid", "spd", "xway", "seg")
OUTPUT_COLUMNS = ("vid", "xway", "avg_speed")
DEFAULT_SEGMENT = 5


def in_segment(segment: int) -> Column:
    require_integers(segment=segment)
    return col("seg") == segment


def average_in_segment(reports: DataFrame, segment: int) -> DataFrame:
    """Compute each vehicle's average speed per hourly ``window`` in a segment.

    All lanes and directions are included. A vehicle that reports from two expressways in an hour
    gets one combined average, attributed to the first expressway.
    """
    return average_per_vehicle(reports.filter(in_segment(segment)), HOUR_S)


def fastest_per_expressway(averages: DataFrame) -> DataFrame:
    """Return the fastest vehicle and its average speed per window and expressway.

    Ties are broken by lowest vehicle id.
    """
    return averages.groupBy(WINDOW, "xway").agg(
        argmax_id("vid", "avg_speed").alias("vid"),
        F.max("avg_speed").alias("avg_speed"),
    )


def speeds_output(averages: DataFrame) -> DataFrame:
    """Build the speeds output. It omits the hour, so different hours can give duplicate rows."""
    return averages.select(*OUTPUT_COLUMNS)


def fastest_output(averages: DataFrame) -> DataFrame:
    """Build the fastest-vehicle output: the top row of the speeds output per hour and expressway."""
    return fastest_per_expressway(averages).select(*OUTPUT_COLUMNS)


def write_outputs(
    averages: DataFrame, speeds_path: str | None, fastest_path: str | None
) -> tuple[DataFrame, DataFrame]:
    branches = [(speeds_output, speeds_path), (fastest_output, fastest_path)]
    speeds, fastest = write_csv_branches(averages, branches)
    return speeds, fastest


def union_outputs(speeds: DataFrame, fastest: DataFrame) -> DataFrame:
    """Union both outputs, tagging each row's source with ``output_no``."""
    return speeds.select(lit(1).alias("output_no"), "*").unionByName(
        fastest.select(lit(2).alias("output_no"), "*")
    )


def run_segment_job(
    spark: SparkSession,
    input_path: str,
    segment: int,
    speeds_path: str | None = None,
    fastest_path: str | None = None,
    quarantine_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Compute both outputs from the text files at ``input_path``; write each if its path is given.

    By default, any malformed line fails the job. If ``quarantine_path`` is set, malformed lines
    are written there instead. Fails if an output path already exists.
    """
    validate_output_paths(spark, speeds_path, fastest_path, quarantine_path)
    reports = read_reports(
        spark, input_path, NEEDED_FIELDS, in_segment(segment), quarantine_path
    )
    return write_outputs(
        average_in_segment(reports, segment), speeds_path, fastest_path
    )


def segment_speeds_and_fastest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly vehicle speeds in one segment and the fastest vehicle per expressway.

    Reads text files and writes CSV.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    outputs = run_segment_job(
        spark,
        restore_text_files(spark, data_dir),
        DEFAULT_SEGMENT,
        speeds_path=f"{output_folder}/speeds",
        fastest_path=f"{output_folder}/fastest",
        quarantine_path=f"{output_folder}/quarantine",
    )
    return union_outputs(*outputs)
