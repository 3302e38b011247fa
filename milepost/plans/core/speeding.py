"""Detect eastbound vehicles whose average speed exceeds a limit on a stretch of road."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from milepost.functions.aggregates import format_id_list, collect_sorted_ids
from milepost.functions.event_time import WINDOW
from milepost.parameters import require_integers
from milepost.plans.core.averages import average_per_expressway
from milepost.reports import is_eastbound
from milepost.sources.csv_files import write_csv
from milepost.sources.files import validate_output_paths
from milepost.sources.lines import read_reports, restore_text_files
from milepost.sources.scratch import resolve_output_folder

NEEDED_FIELDS = ("time_s", "vid", "spd", "xway", "dir", "seg")


@dataclass(frozen=True)
class SpeedingRule:
    """A per-window average speed limit for eastbound vehicles from ``start_seg`` to ``end_seg``."""

    speed_limit: int
    window_s: int
    start_seg: int
    end_seg: int

    def __post_init__(self) -> None:
        require_integers(**asdict(self))
        if self.window_s < 1:
            raise ValueError(f"window_s must be at least 1 second, not {self.window_s}")

    def on_stretch(self) -> Column:
        """Match the inclusive segment range, which is empty if ``start_seg > end_seg``."""
        return col("seg").between(self.start_seg, self.end_seg)

    def applies(self) -> Column:
        return is_eastbound() & self.on_stretch()

    def is_broken_by(self, speed_col: str = "avg_speed") -> Column:
        """Check whether ``speed_col`` exceeds the limit.

        Averages are already truncated to integers, so 60.5 does not violate a limit of 60.
        """
        return col(speed_col) > self.speed_limit


DEFAULT_RULE = SpeedingRule(speed_limit=60, window_s=1800, start_seg=2, end_seg=7)


def average_on_stretch(reports: DataFrame, rule: SpeedingRule) -> DataFrame:
    """Compute each vehicle's average speed on the rule's stretch per window and expressway.

    A single report on the stretch is enough for a vehicle to be included.
    """
    return average_per_expressway(reports.filter(rule.applies()), rule.window_s)


def find_speeders(reports: DataFrame, rule: SpeedingRule) -> DataFrame:
    """Return one row per window, expressway and vehicle whose average speed exceeds the limit."""
    return average_on_stretch(reports, rule).filter(rule.is_broken_by())


def aggregate_speeders(speeders: DataFrame, *keys: str) -> DataFrame:
    """Return the speeders' earliest ``time_s``, count and ids per key, window and expressway.

    The input is already aggregated to one row per speeder, so each group's state is no larger
    than its output row. If the id list is too long to be useful, use ``find_speeders`` directly.
    """
    return speeders.groupBy(*keys, WINDOW, "xway").agg(
        F.min("first_time_s").alias("time_s"),
        count("*").alias("n_vehicles"),
        collect_sorted_ids("vid").alias("vids"),
    )


def format_speeder_lists(speeders: DataFrame, *keys: str) -> DataFrame:
    """Return the keys and ``time_s, xway, n_vehicles, vids``, formatting ids as ``[ 1 - 9 - 10 ]``."""
    formatted_ids = format_id_list(col("vids")).alias("vids")
    return aggregate_speeders(speeders, *keys).select(
        *keys, "time_s", "xway", "n_vehicles", formatted_ids
    )


def report_speeding(reports: DataFrame, rule: SpeedingRule) -> DataFrame:
    """Return ``time_s, xway, n_vehicles, vids`` for each window and expressway with a speeder."""
    return format_speeder_lists(find_speeders(reports, rule))


def run_speeding_job(
    spark: SparkSession,
    input_path: str,
    rule: SpeedingRule,
    output_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Find speeders in the text files at ``input_path``, and write CSV if ``output_path`` is given.

    By default, any malformed line fails the job. If ``quarantine_path`` is set, malformed lines
    are written there instead. Fails if an output path already exists.
    """
    validate_output_paths(spark, output_path, quarantine_path)
    reports = read_reports(
        spark, input_path, NEEDED_FIELDS, rule.applies(), quarantine_path
    )
    return write_csv(report_speeding(reports, rule), output_path)


def speeding_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and list speeders per expressway and half hour, reading text files and writing CSV."""
    output_folder = resolve_output_folder(spark, output_dir)
    input_path = restore_text_files(spark, data_dir)
    return run_speeding_job(
        spark,
        input_path,
        DEFAULT_RULE,
        f"{output_folder}/speeders",
        f"{output_folder}/quarantine",
    )
