"""Vehicle transitions between lanes and ramps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from milepost.plans.tracks import build_track_steps
from milepost.sources.tables import load_reports


def count_lane_changes(reports: DataFrame) -> DataFrame:
    """Count transitions per carriageway and lane pair.

    Same-lane transitions are included, so the shares for each ``from_lane`` sum to 1.
    """
    from_lane_window = Window.partitionBy("xway", "dir", "from_lane")
    return (
        build_track_steps(reports)
        .withColumnsRenamed({"prev_lane": "from_lane", "lane": "to_lane"})
        .groupBy("xway", "dir", "from_lane", "to_lane")
        .agg(count("*").alias("n_moves"))
        .withColumn(
            "move_share", col("n_moves") / F.sum("n_moves").over(from_lane_window)
        )
    )


def lane_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition matrix between lanes and ramps for each carriageway."""
    return count_lane_changes(load_reports(spark, data_dir))
