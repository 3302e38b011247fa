"""Per-segment speed distributions, rolling averages and a gap-filled speed grid."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from milepost.functions.arithmetic import floor_to, wide
from milepost.operators.blocks import BlockPartitioning
from milepost.operators.histograms import build_histogram, histogram_percentile
from milepost.plans.cells import FIVE_MINUTES_S, QUARTER_HOUR_S, aggregate_traffic_cells
from milepost.reports import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    SEGMENT_KEYS,
    all_not_null,
    is_plausible,
    is_through_traffic,
)
from milepost.session import shuffle_partitions
from milepost.sources.scratch import checkpoint_to_shared_folder
from milepost.sources.tables import load, load_reports

PACE_WIDTH_MPH = 10


def compute_speed_statistics(reports: DataFrame) -> DataFrame:
    """Compute exact speed percentiles and the pace for each segment.

    The pace is the 10 mph band with the most reports; ties go to the lowest band. The computation
    uses a speed histogram with at most 101 bins per segment. The pace always starts at 0 or ends
    on an observed speed, so only those bands are evaluated.
    """
    band_offset = PACE_WIDTH_MPH - 1
    band_window = (
        Window.partitionBy(*SEGMENT_KEYS).orderBy("spd").rangeBetween(-band_offset, 0)
    )
    band_start = greatest(col("spd") - band_offset, lit(0))
    return (
        build_histogram(reports.filter(is_through_traffic()), SEGMENT_KEYS, "spd")
        .withColumn("in_band", F.sum("n").over(band_window))
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.sum("n").alias("n_reports"),
            *(
                histogram_percentile("spd", percent).alias(f"p{percent}")
                for percent in (15, 50, 85)
            ),
            min_by(band_start, struct(-col("in_band"), "spd")).alias("pace_from"),
            F.max("in_band").alias("n_in_pace"),
        )
    )


def compute_rolling_speeds(
    reports: DataFrame, lookback_s: int = FIVE_MINUTES_S
) -> DataFrame:
    """Compute the vehicle count, mean speed and trailing mean speed per segment and minute.

    Vehicles are weighted equally within a minute. ``prior_speed`` excludes the current minute and
    gives equal weight to each minute in the lookback window that has reports.
    """
    minute_stats = (
        reports.filter(is_plausible())
        .groupBy(
            *SEGMENT_KEYS, floor_to("time_s", MINUTE_S).alias("minute_start"), "vid"
        )
        .agg(avg("spd").alias("own_speed"))
        .groupBy(*SEGMENT_KEYS, "minute_start")
        .agg(count("*").alias("n_vehicles"), avg("own_speed").alias("mean_speed"))
    )
    day_blocks = BlockPartitioning(keys=SEGMENT_KEYS, axis="minute_start", width=DAY_S)
    prior_speed = avg("mean_speed").over(
        day_blocks.window.rangeBetween(-lookback_s, -MINUTE_S)
    )
    rolling_stats = day_blocks.assign(minute_stats, lookback_s).withColumn(
        "prior_speed", prior_speed
    )
    return day_blocks.without_margins(rolling_stats).select(
        *minute_stats.columns, "prior_speed"
    )


def build_speed_grid(
    reports: DataFrame,
    segments: DataFrame,
    slot_s: int = QUARTER_HOUR_S,
    max_fill_s: int = HOUR_S,
) -> DataFrame:
    """Return a speed and its ``basis`` for every segment in every slot that has traffic anywhere.

    Cells without reports are forward-filled with the segment's last observed speed for up to
    ``max_fill_s``, and fall back to the posted limit after that.
    """
    observed = checkpoint_to_shared_folder(
        aggregate_traffic_cells(reports, slot_s)
        .join(segments, list(SEGMENT_KEYS))
        .select("segment_id", col("slot_start").alias("observed_at"), "speed")
    )
    fill_slots = sequence("observed_at", col("observed_at") + max_fill_s, wide(slot_s))
    forward_filled = (
        observed.withColumn("slot_start", explode(fill_slots))
        .groupBy("segment_id", "slot_start")
        .agg(
            max_by("speed", "observed_at").alias("speed"),
            F.max("observed_at").alias("as_of"),
        )
    )
    # The calendar grows with the time range covered, not with traffic volume: 280 kB for a year.
    calendar = observed.agg(collect_set("observed_at")).scalar()
    basis = (
        when(col("as_of") == col("slot_start"), "observed")
        .when(all_not_null("as_of"), "carried")
        .otherwise("posted")
    )
    return (
        segments.select("segment_id", "posted_limit")
        .repartition(shuffle_partitions(segments.sparkSession), "segment_id")
        .withColumn("calendar", calendar)
        .withColumn("slot_start", explode("calendar"))
        .join(forward_filled, ["segment_id", "slot_start"], "left")
        .select(
            "segment_id",
            "slot_start",
            coalesce("speed", "posted_limit").alias("speed"),
            basis.alias("basis"),
        )
    )


def segment_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed percentiles and the most common 10 mph band per segment."""
    return compute_speed_statistics(load_reports(spark, data_dir))


def segment_rolling_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's vehicle count and speed per minute, with a trailing 5-minute mean."""
    return compute_rolling_speeds(load_reports(spark, data_dir))


def segment_speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled grid of speeds per segment and quarter-hour."""
    return build_speed_grid(
        load_reports(spark, data_dir), load(spark, data_dir, "road_segments")
    )
