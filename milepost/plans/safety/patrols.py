"""Compute patrol response times from each depot to each segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, greatest, lit, when, xxhash64

from milepost.functions.arithmetic import floor_div
from milepost.operators.shortest_paths import shortest_paths
from milepost.reports import HOUR_S, SEGMENT_KEYS, is_through_traffic
from milepost.sources.tables import load, load_reports

# Fallback for segments with neither moving traffic nor a posted limit.
DEFAULT_SPEED_MPH = 55
REGION_MILES = 1000


def build_road_graph(
    reports: DataFrame, segments: DataFrame, links: DataFrame
) -> DataFrame:
    """Build the edge list. Cost is the source segment's drive time plus ramp time, in seconds."""
    observed_speeds = (
        reports.filter(is_through_traffic() & (col("spd") > 0))
        .groupBy(*SEGMENT_KEYS)
        .agg(avg("spd").alias("observed_mph"))
    )
    posted_limit = when(col("posted_limit") > 0, col("posted_limit"))
    speed = coalesce("observed_mph", posted_limit, lit(DEFAULT_SPEED_MPH))
    source_nodes = segments.join(observed_speeds, list(SEGMENT_KEYS), "left").select(
        col("segment_id").alias("node"),
        xxhash64("xway", floor_div("seg", REGION_MILES)).alias("region"),
        (HOUR_S / speed).alias("drive_s"),
    )
    cost = col("drive_s") + greatest("ramp_s", lit(0))
    return (
        links.withColumnsRenamed({"from_segment_id": "node", "to_segment_id": "target"})
        .join(segments.select(col("segment_id").alias("target")), "target", "left_semi")
        .join(source_nodes, "node")
        .select("region", "node", "target", cost.alias("cost"))
    )


def compute_response_times(
    reports: DataFrame, segments: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the minimum ``travel_s`` from each depot to every reachable segment."""
    depots = segments.filter("has_depot").select("segment_id")
    routes = shortest_paths(build_road_graph(reports, segments, links), depots)
    return routes.toDF("depot_id", "segment_id", "travel_s")


def depot_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from each depot to every segment, at observed speeds."""
    return compute_response_times(
        load_reports(spark, data_dir),
        load(spark, data_dir, "road_segments"),
        load(spark, data_dir, "road_links"),
    )
