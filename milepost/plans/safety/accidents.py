"""Detect likely accidents: multiple vehicles stopped at the same location at the same time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, size, sort_array, when

from milepost.operators.preceding import with_preceding_max
from milepost.operators.runs import collapse_runs
from milepost.plans.tracks import TRACK_BLOCKS, build_track_points
from milepost.reports import LOCATION_KEYS
from milepost.sources.scratch import checkpoint_to_shared_folder
from milepost.sources.tables import load_reports

# A vehicle counts as stopped after this many consecutive reports from the same location.
REPORTS_PER_STOP = 4


def find_stops(reports: DataFrame) -> DataFrame:
    """Return one row per vehicle stop, with its location and its first and last report times."""
    stops = collapse_runs(
        build_track_points(reports),
        TRACK_BLOCKS,
        same=LOCATION_KEYS,
        min_rows=REPORTS_PER_STOP,
    )
    return stops.select("vid", *LOCATION_KEYS, "run_start", "run_end")


def find_accidents(reports: DataFrame) -> DataFrame:
    """Merge transitively overlapping stops per location, keeping groups of two or more vehicles.

    Interval merging avoids a self-join. In start-time order, a stop starts a new group if all
    earlier stops at its location have ended; otherwise it belongs to the most recent group.
    """
    order_by = ["run_start", "vid"]
    stops = checkpoint_to_shared_folder(find_stops(reports))
    is_group_start = col("blocked_until").isNull() | (
        col("run_start") > col("blocked_until")
    )
    flagged = with_preceding_max(
        stops, LOCATION_KEYS, order_by, col("run_end"), "blocked_until"
    ).withColumn("opened_s", when(is_group_start, col("run_start")))
    return (
        with_preceding_max(
            flagged, LOCATION_KEYS, order_by, col("opened_s"), "last_opened_s"
        )
        .groupBy(*LOCATION_KEYS, coalesce("opened_s", "last_opened_s").alias("start_s"))
        .agg(
            F.max("run_end").alias("end_s"),
            sort_array(collect_set("vid")).alias("vids"),
        )
        .select(
            *LOCATION_KEYS,
            "start_s",
            "end_s",
            size("vids").cast("long").alias("n_vehicles"),
            "vids"
        )
        .filter(col("n_vehicles") >= 2)
    )


def accident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely accidents: two or more vehicles stopped at the same location and time."""
    return find_accidents(load_reports(spark, data_dir))
