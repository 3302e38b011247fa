"""Cluster vehicles into driving styles by mean speed, speed variability and fast-lane usage."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from milepost.plans.models.learning import vectorize_features, features
from milepost.reports import TRAVEL_LANES, is_through_traffic
from milepost.sources.scratch import checkpoint_to_shared_folder, resolve_output_folder
from milepost.sources.tables import load_reports

FEATURE_COLUMNS = ("mean_speed", "sd_speed", "lane1_share")
SEED = 7


def build_driving_features(reports: DataFrame, min_reports: int = 10) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each vehicle with at least ``min_reports`` reports.

    The features are derived from integer sums, so identical driving gives exactly equal values.
    """
    n = count("*")
    speed_sum = F.sum("spd")
    speed_sq_sum = F.sum(col("spd") * col("spd"))
    variance = greatest(speed_sq_sum / n - (speed_sum / n) ** 2, lit(0.0))
    return (
        reports.filter(is_through_traffic())
        .groupBy("vid")
        .agg(
            n.alias("n_reports"),
            (speed_sum / n).alias("mean_speed"),
            sqrt(variance).alias("sd_speed"),
            (count_if(col("lane") == TRAVEL_LANES[0]) / n).alias("lane1_share"),
        )
        .filter(col("n_reports") >= min_reports)
        .select("vid", *FEATURE_COLUMNS)
    )


def cluster_styles(vehicle_features: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Add ``style_id`` by running k-means on the standardised features."""
    vehicle_features = checkpoint_to_shared_folder(vehicle_features)
    stats = vehicle_features.agg(
        *(_scaling_stats(column).alias(column) for column in FEATURE_COLUMNS)
    ).first()
    if stats[FEATURE_COLUMNS[0]].mean is None:
        return vehicle_features.withColumn("style_id", lit(0))
    standardised = (
        try_divide(col(column) - stats[column].mean, lit(stats[column].deviation))
        for column in FEATURE_COLUMNS
    )
    vectorized = vectorize_features(
        vehicle_features.select("*", features(*standardised))
    )
    model = KMeans(k=n_clusters, seed=SEED, tol=0.01, predictionCol="style_id").fit(
        vectorized
    )
    return model.transform(vectorized).drop("features")


def style_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid, in the original feature units."""
    centroid_columns = (avg(column).alias(column) for column in FEATURE_COLUMNS)
    return clustered.groupBy("style_id").agg(
        count("*").alias("n_vehicles"), *centroid_columns
    )


def driving_style_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster vehicles into five driving styles, and write the centroids to Parquet."""
    clustered = cluster_styles(build_driving_features(load_reports(spark, data_dir)))
    style_centres(clustered).write.parquet(
        f"{resolve_output_folder(spark, output_dir)}/style_centres"
    )
    return clustered


def _scaling_stats(column: str) -> Column:
    stddev = when(F.min(column) < F.max(column), stddev_pop(column)).otherwise(0.0)
    return struct(avg(column).alias("mean"), stddev.alias("deviation"))
