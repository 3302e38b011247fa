"""Detect convoys: groups of vehicles that travel together, directly or transitively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
)

from milepost.functions.arithmetic import difference
from milepost.operators.components import connected_components
from milepost.operators.joins import broadcast_if_small
from milepost.operators.preceding import with_previous_row
from milepost.plans.cells import hour_start
from milepost.reports import SEGMENT_KEYS, is_complete
from milepost.sources.scratch import checkpoint_to_shared_folder
from milepost.sources.tables import load_reports


def find_convoy_pairs(
    reports: DataFrame, max_headway_s: int = 3, min_segments: int = 6
) -> DataFrame:
    """Return vehicle pairs ``a < b`` that enter at least ``min_segments`` segments close together.

    Only consecutive arrivals in a segment are compared, so the cost stays linear.
    """
    partition_keys = ["hour_start", *SEGMENT_KEYS]
    arrivals = checkpoint_to_shared_folder(
        reports.filter(is_complete())
        .groupBy(hour_start(), *SEGMENT_KEYS, "vid")
        .agg(F.min("time_s").alias("time_s"))
    )
    pair_keys = [
        least("vid", "prev.vid").alias("a"),
        greatest("vid", "prev.vid").alias("b"),
    ]
    return (
        with_previous_row(arrivals, partition_keys, ["time_s", "vid"], [], "prev")
        .filter(difference("time_s", "prev.time_s") <= max_headway_s)
        .groupBy(*pair_keys)
        .agg(count_distinct(*SEGMENT_KEYS).alias("n_segments"))
        .filter(col("n_segments") >= min_segments)
    )


def group_convoys(edges: DataFrame) -> DataFrame:
    """Return each linked vehicle's degree, and the lowest id and size of its connected component."""
    edges = checkpoint_to_shared_folder(edges)
    degrees = (
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    members = checkpoint_to_shared_folder(
        connected_components(edges).join(degrees, "node")
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return members.join(
        broadcast_if_small(checkpoint_to_shared_folder(groups)), "component"
    ).select(
        col("node").alias("vid"),
        "group_id",
        "group_size",
        col("count").alias("n_links"),
    )


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles that travel together, directly or transitively."""
    return group_convoys(find_convoy_pairs(load_reports(spark, data_dir)))
