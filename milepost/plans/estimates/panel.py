"""Panel sampling of vehicles with their full tracks, for analyses that need complete trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.functions.arithmetic import unit_hash
from milepost.reports import FIELDS, all_not_null
from milepost.sources.tables import load_reports


def sample_vehicle_panel(
    reports: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all reports for a pseudo-random ``fraction`` of the vehicles.

    Membership depends only on a hash of the vehicle id and the seed, so sampling needs no shuffle
    and is stable across runs and as the feed grows.
    """
    is_sampled = unit_hash("vid", lit(seed)) < fraction
    return reports.filter(all_not_null("vid") & is_sampled).select("report_id", *FIELDS)


def vehicle_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 10% sample of vehicles, with all their reports."""
    return sample_vehicle_panel(load_reports(spark, data_dir))
