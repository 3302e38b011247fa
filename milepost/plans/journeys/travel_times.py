"""Travel time and travel time reliability per segment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from milepost.functions.arithmetic import difference
from milepost.operators.histograms import build_histogram, histogram_percentile
from milepost.operators.runs import collapse_runs
from milepost.plans.tracks import (
    MAX_GAP_S,
    TRACK_BLOCKS,
    is_step,
    build_points_with_neighbours,
)
from milepost.reports import SEGMENT_KEYS, all_not_null, direction_sign
from milepost.sources.tables import load_reports


def find_traversals(reports: DataFrame) -> DataFrame:
    """Return ``duration_s`` for visits that enter from the previous segment and exit to the next."""
    points = build_points_with_neighbours(reports, following=True).withColumns(
        {
            "entered_s": when(_crosses_segment_boundary("prev_", ""), col("time_s")),
            "left_s": when(_crosses_segment_boundary("", "next_"), col("next_time_s")),
        }
    )
    visits = collapse_runs(
        points,
        TRACK_BLOCKS,
        same=SEGMENT_KEYS,
        max_gap=MAX_GAP_S,
        ends=["entered_s", "left_s"],
    )
    duration_s = difference("last_left_s", "first_entered_s").alias("duration_s")
    return visits.select("vid", *SEGMENT_KEYS, duration_s).filter(
        all_not_null("duration_s")
    )


def summarise_traversals(traversals: DataFrame) -> DataFrame:
    """Compute each segment's traversal count, mean duration and exact 95th percentile duration."""
    return (
        build_histogram(traversals, SEGMENT_KEYS, "duration_s")
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.sum("n").alias("n_passages"),
            (F.sum(col("duration_s") * col("n")) / F.sum("n")).alias("mean_s"),
            histogram_percentile("duration_s", 95).alias("p95_s"),
        )
    )


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long vehicles take to drive through each segment."""
    return summarise_traversals(find_traversals(load_reports(spark, data_dir)))


def _crosses_segment_boundary(from_prefix: str, to_prefix: str) -> Column:
    """True if the vehicle entered the next segment between the points with these column prefixes."""
    return is_step(from_prefix, to_prefix) & (
        difference(f"{to_prefix}seg", f"{from_prefix}seg") == direction_sign()
    )
