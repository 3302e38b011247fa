"""Approximate distinct vehicle counts from mergeable sketches that can be persisted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from milepost.operators.joins import broadcast_if_small
from milepost.plans.cells import hour_start
from milepost.reports import all_not_null
from milepost.session import shuffle_partitions
from milepost.sources.scratch import checkpoint_to_shared_folder, resolve_output_folder
from milepost.sources.tables import load_reports, store

# 2**14 HyperLogLog registers: at most 16 kB per sketch, for a standard error of 0.8%.
HLL_BITS = 14
# 2**14 theta entries: about 128 kB per sketch. Unlike HyperLogLog, these support intersection.
THETA_BITS = 14
# Indexed by Spark's grouping id for the columns xway and hour_start.
ROLLUP_LEVELS = ("expressway_hour", "expressway", "hour", "total")


def sketch_vehicles(reports: DataFrame) -> DataFrame:
    """Compute the exact ``n_reports`` and an HLL sketch of vehicle ids per expressway and hour."""
    return (
        reports.filter(all_not_null("time_s", "vid", "xway"))
        .groupBy("xway", hour_start())
        .agg(
            count("*").alias("n_reports"),
            hll_sketch_agg("vid", HLL_BITS).alias("vehicles"),
        )
    )


def estimate_vehicles(summaries: DataFrame) -> DataFrame:
    """Merge the summaries into report counts and vehicle estimates at each of ``ROLLUP_LEVELS``."""
    return (
        summaries.cube("xway", "hour_start")
        .agg(
            lit(list(ROLLUP_LEVELS))[grouping_id()].alias("grain"),
            F.sum("n_reports").alias("n_reports"),
            hll_sketch_estimate(hll_union_agg("vehicles")).alias("est_vehicles"),
        )
        .select("grain", "xway", "hour_start", "n_reports", "est_vehicles")
    )


def estimate_overlaps(reports: DataFrame) -> DataFrame:
    """Estimate the intersection and union sizes of the vehicle sets of each expressway pair.

    Reports are aggregated to one theta sketch per expressway, and only the sketches are joined.
    The cost after the scan therefore depends only on the number of expressways, regardless of how
    many of them a single vehicle id appears on.
    """
    sketches = checkpoint_to_shared_folder(
        reports.filter(all_not_null("vid", "xway"))
        .groupBy("xway")
        .agg(theta_sketch_agg("vid", THETA_BITS).alias("vehicles"))
    )
    expressways = sketches.agg(collect_set("xway")).scalar()
    pairs = (
        sketches.select(col("xway").alias("xway_a"), expressways.alias("others"))
        .select("xway_a", explode("others").alias("xway_b"))
        .filter(col("xway_a") < col("xway_b"))
        .repartition(shuffle_partitions(reports.sparkSession), "xway_a", "xway_b")
    )
    sketches = broadcast_if_small(sketches)
    union_size = theta_sketch_estimate(theta_union("a", "b", THETA_BITS))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return (
        pairs.join(sketches.toDF("xway_a", "a"), "xway_a")
        .join(sketches.toDF("xway_b", "b"), "xway_b")
        .select(
            "xway_a",
            "xway_b",
            intersection_size.alias("est_shared"),
            union_size.alias("est_either"),
        )
    )


def approx_distinct_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a vehicle sketch per expressway and hour, and estimate rollup totals from them."""
    path = f"{resolve_output_folder(spark, output_dir)}/vehicle_sketches"
    return estimate_vehicles(
        store(sketch_vehicles(load_reports(spark, data_dir)), path)
    )


def approx_expressway_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many vehicles each pair of expressways has in common."""
    return estimate_overlaps(load_reports(spark, data_dir))
