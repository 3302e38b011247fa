"""Approximate vehicle speed quantiles and heavy-hitter vehicle ids."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from milepost.plans.cells import hour_start
from milepost.reports import all_not_null, is_plausible
from milepost.sources.tables import load_reports

PERCENTILES = (50, 85, 95)
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the total row count.
FREQUENCY_ERROR_FACTOR = 3.5


def estimate_speed_quantiles(reports: DataFrame) -> DataFrame:
    """Count vehicles and estimate quantiles of per-vehicle mean speed by hour and carriageway."""
    group_keys = ("hour_start", "xway", "dir")
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx("own_speed", probabilities, QUANTILE_ACCURACY)
    return (
        reports.filter(is_plausible())
        .groupBy(hour_start(), "xway", "dir", "vid")
        .agg(avg("spd").alias("own_speed"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_vehicles"),
            *(
                quantiles[i].alias(f"p{percent}")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )


def estimate_heavy_hitters(
    reports: DataFrame, min_share: float = 0.004, tolerance: float = 0.001
) -> DataFrame:
    """Find all vehicle ids that account for at least ``min_share`` of their expressway's reports.

    Ids whose share is below ``min_share - tolerance`` are never returned. Only fixed-size sketches
    are shuffled, not per-vehicle counts. The sketches are sized for a maximum error of a quarter
    of the tolerance, and the threshold is set at the midpoint of the tolerance interval.
    """
    threshold = min_share - tolerance / 2
    n_counters = ceil(FREQUENCY_ERROR_FACTOR / (tolerance / 4))
    max_candidates = ceil(1 / (min_share - tolerance))
    top_k = call_function(
        "approx_top_k", col("vid"), lit(max_candidates), lit(n_counters)
    )
    return (
        reports.filter(all_not_null("vid", "xway"))
        .groupBy("xway")
        .agg(top_k.alias("top"), count("*").alias("n_total"))
        .select("xway", inline("top").alias("vid", "est_reports"), "n_total")
        .filter(col("est_reports") >= col("n_total") * threshold)
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 85th and 95th percentile of vehicle speeds per carriageway and hour."""
    return estimate_speed_quantiles(load_reports(spark, data_dir))


def approx_frequent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter transponder ids per expressway, with approximate report counts."""
    return estimate_heavy_hitters(load_reports(spark, data_dir))
