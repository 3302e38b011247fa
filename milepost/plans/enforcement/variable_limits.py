"""Effective speed limits per segment over time, and the reports that exceed them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lead, max_by, when

from milepost.functions.arithmetic import wide
from milepost.operators.joins import join_ranges
from milepost.reports import HOUR_S, SEGMENT_KEYS, all_not_null, is_plausible
from milepost.sources.tables import load, load_reports

# Sentinels for open-ended intervals, just outside the 32-bit time range.
MIN_TIME_S = -(2**31) - 1
MAX_TIME_S = 2**31


def build_limit_periods(segments: DataFrame, changes: DataFrame) -> DataFrame:
    """Build validity intervals ``[from_s, through_s]`` for each segment's effective speed limit.

    The posted limit applies before a sign's first change and while the sign is off. Changes in
    the same second are deduplicated by keeping the highest ``change_id``. Intervals without a
    limit are dropped.
    """
    deduped_changes = changes.groupBy(
        *SEGMENT_KEYS, wide("from_s").alias("from_s")
    ).agg(max_by("shown_limit", "change_id").alias("shown_limit"))
    initial_periods = segments.select(*SEGMENT_KEYS, wide(MIN_TIME_S).alias("from_s"))
    next_change_s = lead("from_s", 1, MAX_TIME_S).over(
        Window.partitionBy(*SEGMENT_KEYS).orderBy("from_s")
    )
    return (
        deduped_changes.unionByName(initial_periods, allowMissingColumns=True)
        .withColumn("through_s", next_change_s - 1)
        .join(segments, list(SEGMENT_KEYS))
        .select(
            *(*SEGMENT_KEYS, "segment_id", "from_s", "through_s"),
            coalesce("shown_limit", "posted_limit").alias("limit_mph"),
            when(all_not_null("shown_limit"), "sign")
            .otherwise("posted")
            .alias("limit_source"),
        )
        .filter(all_not_null("limit_mph"))
    )


def find_violations(
    reports: DataFrame, segments: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return one row per report above the effective limit. A range join avoids sorting reports."""
    reports_with_limits = join_ranges(
        reports.filter(is_plausible()),
        build_limit_periods(segments, changes),
        keys=SEGMENT_KEYS,
        at="time_s",
        between=("from_s", "through_s"),
        bin_width=HOUR_S,
    )
    return reports_with_limits.filter(col("spd") > col("limit_mph")).select(
        "report_id", "time_s", "vid", "segment_id", "spd", "limit_mph", "limit_source"
    )


def variable_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports above the effective limit, taking variable speed signs into account."""
    return find_violations(
        load_reports(spark, data_dir),
        load(spark, data_dir, "road_segments"),
        load(spark, data_dir, "limit_changes"),
    )
