"""Fit a speed-density curve per segment, and derive capacity, flow and queue growth from it.

The curve is the Underwood model: ``speed = free_speed * exp(-density / critical_density)``. Log
speed (``y``) is linear in density (``k``), so a few sums per segment are enough to fit it.
Densities are reporting vehicles per mile of carriageway, and flows are reporting vehicles per hour.
"""

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from milepost.plans.cells import FIVE_MINUTES_S, aggregate_traffic_cells
from milepost.plans.models.learning import clamp
from milepost.plans.tracks import build_track_points
from milepost.reports import REPORT_INTERVAL_S, SEGMENT_KEYS, MAX_PLAUSIBLE_SPEED_MPH
from milepost.sources.scratch import checkpoint_to_shared_folder
from milepost.sources.tables import load, load_reports

# Weight of the network-wide prior on a segment's intercept and slope, in pseudo-observations.
PRIOR_LEVEL_CELLS = 5
PRIOR_SLOPE_CELLS = 30
# Clamp a segment's slope to within this factor of the network's, so its curve always decreases.
SLOPE_SPREAD = 4
# Cap each segment's influence on the network-wide curve at this quantile of leverage.
LEVERAGE_QUANTILE = 0.95
# Textbook fallback values, used only when they cannot be estimated from the whole feed.
DEFAULT_FREE_SPEED_MPH = 65
DEFAULT_CRITICAL_DENSITY = 100
# Traffic at this speed is treated as a stationary queue.
QUEUE_SPEED_MPH = 5


def compute_cell_densities(
    reports: DataFrame, slot_s: int = FIVE_MINUTES_S
) -> DataFrame:
    """Return traffic cells with ``density``: vehicle time in the one-mile segment over slot length.

    Reports are deduplicated by vehicle and second, since a duplicate represents no additional time.
    """
    density = col("n_reports") * REPORT_INTERVAL_S / slot_s
    return aggregate_traffic_cells(build_track_points(reports), slot_s).withColumn(
        "density", density
    )


def fit_speed_density_curves(cells: DataFrame, segments: DataFrame) -> DataFrame:
    """Fit ``free_speed`` and ``critical_density`` for every segment, even one without reports.

    The fit is a ridge regression that shrinks toward the network-wide curve, scaled to the segment's
    posted limit. Busy segments are fitted mostly from their own data and sparse ones mostly from
    the prior; ``own_weight`` is the share of weight on the segment's own data.
    """
    k = col("density")
    y = log(greatest("speed", lit(1.0)))
    terms = {"n": lit(1), "k": k, "y": y, "kk": k * k, "ky": k * y}
    segment_sums = cells.groupBy(*SEGMENT_KEYS).agg(
        F.max(k).alias("peak_density"),
        *(F.sum(term).alias(name) for name, term in terms.items()),
    )
    segment_sums = checkpoint_to_shared_folder(
        segments.join(segment_sums, list(SEGMENT_KEYS), "left").fillna(
            0, ["peak_density", *terms]
        )
    )
    n, k, y, kk, ky = map(col, terms)

    network_curve = _fit_network_curve(segment_sums)
    prior_intercept = coalesce(
        _log_speed_limit() + network_curve.over_limit, lit(network_curve.level)
    )
    slope_weight = PRIOR_SLOPE_CELLS * network_curve.density_variance
    weight = n + PRIOR_LEVEL_CELLS
    weighted_y = y + PRIOR_LEVEL_CELLS * prior_intercept
    slope = (k * weighted_y / weight - ky + slope_weight * network_curve.slope) / (
        kk - k * k / weight + slope_weight
    )
    return segment_sums.withColumn(
        "slope",
        clamp(
            slope,
            network_curve.slope / SLOPE_SPREAD,
            network_curve.slope * SLOPE_SPREAD,
        ),
    ).select(
        "segment_id",
        *SEGMENT_KEYS,
        n.alias("n_cells"),
        (n / weight).alias("own_weight"),
        clamp(
            exp((weighted_y + col("slope") * k) / weight),
            2 * QUEUE_SPEED_MPH,
            MAX_PLAUSIBLE_SPEED_MPH,
        ).alias("free_speed"),
        (1 / col("slope")).alias("critical_density"),
        ((k + PRIOR_LEVEL_CELLS * network_curve.quiet_density) / weight).alias(
            "typical_density"
        ),
        "peak_density",
    )


def speed_at_density(density: Column) -> Column:
    """Return the speed predicted by the fitted curve at the given density."""
    return col("free_speed") * exp(-density / col("critical_density"))


def derive_traffic_state(curves: DataFrame) -> DataFrame:
    """Add capacity, flow and queue growth to fitted curves.

    ``flow_vph`` is the flow at the typical density of a non-empty slot. ``queue_growth_mph`` is
    how fast the back of a queue would propagate upstream if the segment were blocked under that
    flow: the shock wave speed between arriving and stationary traffic. ``breaks_down`` is true if
    the segment's observed peak density exceeds its critical density.
    """
    critical_density = col("critical_density")
    jam_density = critical_density * greatest(
        log(col("free_speed") / QUEUE_SPEED_MPH), lit(2.0)
    )
    arrival_density = least("typical_density", critical_density)
    return curves.withColumns(
        {
            "jam_density": jam_density,
            "capacity_vph": critical_density * speed_at_density(critical_density),
            "flow_vph": col("typical_density")
            * speed_at_density(col("typical_density")),
            "queue_growth_mph": arrival_density
            * speed_at_density(arrival_density)
            / (jam_density - arrival_density),
            "breaks_down": col("peak_density") > critical_density,
        }
    )


def traffic_state_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each segment's speed-density curve, and estimate capacity, flow and queue growth."""
    cells = compute_cell_densities(load_reports(spark, data_dir))
    return derive_traffic_state(
        fit_speed_density_curves(cells, load(spark, data_dir, "road_segments"))
    )


def _log_speed_limit() -> Column:
    return log(when(col("posted_limit") > 0, col("posted_limit")))


def _fit_network_curve(segment_sums: DataFrame) -> Row:
    """Fit the pooled network-wide curve, estimating its slope from within-segment variation only.

    A single cell with an outlier density could dominate an unweighted least squares fit, so the
    segments with the highest leverage are down-weighted.
    """
    observed_sums = segment_sums.filter(col("n") > 0)
    leverage_cap = (
        observed_sums.agg(percentile_approx("kk", LEVERAGE_QUANTILE)).first()[0] or 0.0
    )
    weight = least(leverage_cap / col("kk"), lit(1.0))
    n, k, y, kk, ky = (weight * col(name) for name in ("n", "k", "y", "kk", "ky"))
    n_with_limit = when(_log_speed_limit().isNotNull(), n)
    pooled = (
        observed_sums.agg(
            (F.sum(kk - k * k / n) / F.sum(n)).alias("variance"),
            (F.sum(ky - k * y / n) / F.sum(n)).alias("covariance"),
            (F.sum(k) / F.sum(n)).alias("mean_k"),
            (F.sum(y) / F.sum(n)).alias("mean_y"),
            (F.sum(n * _log_speed_limit()) / F.sum(n_with_limit)).alias(
                "mean_log_limit"
            ),
            F.min(k / n).alias("quiet_density"),
        )
        .fillna({"mean_y": math.log(DEFAULT_FREE_SPEED_MPH)})
        .fillna({"mean_log_limit": math.log(DEFAULT_FREE_SPEED_MPH)})
        .fillna(0.0)
        .first()
    )
    is_decreasing = pooled.variance > 1e-9 and pooled.covariance < -1e-9
    slope = (
        -pooled.covariance / pooled.variance
        if is_decreasing
        else 1 / DEFAULT_CRITICAL_DENSITY
    )
    intercept = pooled.mean_y + slope * pooled.mean_k
    return Row(
        slope=slope,
        level=intercept,
        over_limit=intercept - pooled.mean_log_limit,
        density_variance=pooled.variance if is_decreasing else 1.0,
        quiet_density=pooled.quiet_density,
    )
