"""Detect gaps in each expressway's feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, inline, lit, struct, when

from milepost.functions.arithmetic import difference
from milepost.operators.preceding import with_preceding_max
from milepost.reports import all_not_null
from milepost.sources.scratch import checkpoint_to_shared_folder
from milepost.sources.tables import load_reports


def find_outages(reports: DataFrame, gap_threshold_s: int = 300) -> DataFrame:
    """Return one row per long gap between consecutive arrivals from an expressway.

    ``n_held`` counts the reports generated during the gap: a high count indicates a receiver
    outage, and zero an empty road. Reports are pre-aggregated to one row per expressway and
    second, on a single timeline of event times and arrival times.
    """
    events = array(
        struct(col("received_s").alias("second"), lit(True).alias("is_arrival")),
        struct(col("time_s").alias("second"), lit(False).alias("is_arrival")),
    )
    timeline = checkpoint_to_shared_folder(
        reports.select("xway", inline(events))
        .filter(all_not_null("xway", "second"))
        .groupBy("xway", "second")
        .agg(bool_or("is_arrival").alias("heard"), count("*").alias("n_events"))
    )
    arrival_s = when(col("heard"), col("second"))
    delayed_count = when(col("heard"), 0).otherwise(col("n_events"))
    return (
        with_preceding_max(timeline, ["xway"], ["second"], arrival_s, "last_before_s")
        .groupBy("xway", "last_before_s")
        .agg(
            F.min(arrival_s).alias("first_after_s"),
            F.sum(delayed_count).alias("n_held"),
        )
        .withColumn("silent_s", difference("first_after_s", "last_before_s"))
        .filter(col("silent_s") > gap_threshold_s)
        .select("xway", "last_before_s", "first_after_s", "silent_s", "n_held")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each expressway's feed, and distinguish receiver outages from empty roads."""
    return find_outages(load_reports(spark, data_dir))
