"""Measure how far arrival order (``report_id``) deviates from event-time order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from milepost.functions.aggregates import (
    first_by_arrival,
    composite_sort_key,
    truncated_mean,
)
from milepost.functions.arithmetic import difference, floor_to, wide
from milepost.operators.preceding import with_preceding_max
from milepost.plans.cells import hour_start
from milepost.plans.core.averages import has_speed_fields
from milepost.reports import HOUR_S, all_not_null
from milepost.sources.tables import load_reports


def flag_out_of_order_arrivals(reports: DataFrame) -> DataFrame:
    """Return hourly average speed per vehicle, with the time and expressway of its first arrival.

    The core jobs use the earliest event time instead. ``out_of_order`` flags where the two differ.
    """
    first_time = first_by_arrival("time_s")
    first_xway = first_by_arrival("xway")
    out_of_order = F.min(composite_sort_key("time_s", "xway")) < composite_sort_key(
        first_time, first_xway
    )
    return (
        reports.filter(has_speed_fields())
        .groupBy(hour_start(), "vid")
        .agg(
            first_time.alias("first_time_s"),
            first_xway.alias("first_xway"),
            truncated_mean("spd").alias("avg_speed"),
            out_of_order.alias("out_of_order"),
        )
    )


def profile_lateness(
    reports: DataFrame,
    watermark_delays_s: Sequence[int] = (0, 30, 300, 1800),
    window_s: int = HOUR_S,
) -> DataFrame:
    """Count out-of-order and dropped reports per expressway and watermark delay.

    A stream would drop a report if, on arrival, the watermark (the expressway's maximum event
    time so far minus the delay) has reached the end of the report's window.
    """
    events = reports.filter(all_not_null("time_s", "xway")).select(
        "xway", "report_id", "time_s"
    )
    with_max_time = with_preceding_max(
        events, ["xway"], ["report_id"], col("time_s"), "highest_s"
    )
    lag_s = difference("highest_s", "time_s")
    past_window_s = difference("highest_s", floor_to("time_s", window_s) + window_s)
    profiles = [
        struct(
            lit(delay_s).alias("allowance_s"),
            count("*").alias("n_reports"),
            count_if(lag_s > 0).alias("n_out_of_order"),
            greatest(F.max(lag_s), wide(0)).alias("max_lag_s"),
            count_if(past_window_s >= delay_s).alias("n_lost"),
        )
        for delay_s in watermark_delays_s
    ]
    per_expressway = with_max_time.groupBy("xway").agg(
        array(*profiles).alias("profiles")
    )
    return per_expressway.select("xway", inline("profiles"))


def first_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate hourly vehicle averages with their first arrival, and flag out-of-order data."""
    return flag_out_of_order_arrivals(load_reports(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lateness per expressway and count the reports each watermark delay would drop."""
    return profile_lateness(load_reports(spark, data_dir))
