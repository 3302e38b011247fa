"""Windowed counts and average speeds shared by the core jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from milepost.functions.aggregates import earliest_value, truncated_mean
from milepost.functions.event_time import tumbling_window
from milepost.reports import all_not_null


def count_per_window(reports: DataFrame, window_s: int, *keys: str) -> DataFrame:
    """Return the minimum ``time_s`` and ``n_reports`` per window and key, counting duplicates."""
    return (
        reports.filter(all_not_null("time_s", *keys))
        .groupBy(tumbling_window(reports, window_s), *keys)
        .agg(F.min("time_s").alias("time_s"), count("*").alias("n_reports"))
    )


def has_speed_fields() -> Column:
    return all_not_null("time_s", "vid", "spd", "xway")


def speed_aggregates() -> list[Column]:
    """Return aggregate expressions for ``first_time_s``, ``n_reports`` and ``avg_speed``.

    ``avg_speed`` is the mean over reports, truncated toward zero.
    """
    return [
        F.min("time_s").alias("first_time_s"),
        count("*").alias("n_reports"),
        truncated_mean("spd").alias("avg_speed"),
    ]


def average_per_expressway(reports: DataFrame, window_s: int) -> DataFrame:
    """Compute the speed aggregates per window, expressway and vehicle."""
    return (
        reports.filter(has_speed_fields())
        .groupBy(tumbling_window(reports, window_s), "xway", "vid")
        .agg(*speed_aggregates())
    )


def average_per_vehicle(reports: DataFrame, window_s: int, *keys: str) -> DataFrame:
    """Compute the speed aggregates and the earliest ``xway`` per window, key and vehicle."""
    return (
        reports.filter(has_speed_fields())
        .groupBy(tumbling_window(reports, window_s), *keys, "vid")
        .agg(earliest_value("xway").alias("xway"), *speed_aggregates())
    )
