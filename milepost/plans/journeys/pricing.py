"""Congestion pricing: compute per-minute segment tolls from traffic in the preceding minutes."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from milepost.functions.arithmetic import floor_to
from milepost.operators.blocks import BlockPartitioning
from milepost.operators.joins import broadcast_if_small
from milepost.parameters import require_integers
from milepost.plans.cells import CONGESTED_BELOW_MPH, FIVE_MINUTES_S
from milepost.reports import (
    DAY_S,
    MINUTE_S,
    SEGMENT_KEYS,
    all_not_null,
    direction_sign,
    is_plausible,
    on_ramp,
)
from milepost.sources.scratch import checkpoint_to_shared_folder

PRICING_KEYS = (*SEGMENT_KEYS, "minute_start")


@dataclass(frozen=True)
class Tariff:
    """Pricing parameters for the congestion surcharge added to a segment's fixed toll.

    A segment is congested if its mean speed over the last ``look_back_s`` is below
    ``congested_below_mph``. With n vehicles in it during the last minute, the surcharge is
    ``surcharge_cents * (n - free_vehicles) ** 2``. The whole toll is waived up to
    ``waiver_segments`` upstream of an accident detected in the last minute.
    """

    congested_below_mph: int = CONGESTED_BELOW_MPH
    look_back_s: int = FIVE_MINUTES_S
    free_vehicles: int = 1
    surcharge_cents: int = 2
    waiver_segments: int = 4

    def __post_init__(self) -> None:
        require_integers(**asdict(self))
        if self.look_back_s < MINUTE_S or min(asdict(self).values()) < 0:
            raise ValueError(
                f"a tariff looks back at least a minute and has no negatives: {self}"
            )


def compute_road_conditions(reports: DataFrame) -> DataFrame:
    """Aggregate the vehicle count and the sum of per-vehicle mean speeds by segment and minute.

    Vehicles that were stationary in a travel lane for the whole minute are grouped separately, by
    ``standing_lane`` and ``standing_pos``.
    """
    is_stationary = (
        (F.min("time_s") < F.max("time_s"))
        & (F.min("pos") == F.max("pos"))
        & (F.min("lane") == F.max("lane"))
        & ~bool_or(on_ramp())
    )
    return (
        reports.filter(is_plausible())
        .groupBy(
            *SEGMENT_KEYS, floor_to("time_s", MINUTE_S).alias("minute_start"), "vid"
        )
        .agg(
            avg("spd").alias("own_speed"),
            when(is_stationary, F.min("lane")).alias("standing_lane"),
            when(is_stationary, F.min("pos")).alias("standing_pos"),
        )
        .groupBy(*PRICING_KEYS, "standing_lane", "standing_pos")
        .agg(count("*").alias("n_vehicles"), F.sum("own_speed").alias("sum_speed"))
    )


def compute_surcharges(conditions: DataFrame, tariff: Tariff) -> DataFrame:
    """Return ``surcharge_cents`` for each segment and minute in which a surcharge applies.

    The speed is rounded to six decimals, so floating-point summation order cannot affect a price.
    """
    day_blocks = BlockPartitioning(keys=SEGMENT_KEYS, axis="minute_start", width=DAY_S)
    margin_s = tariff.look_back_s - MINUTE_S
    look_back_window = day_blocks.window.rangeBetween(-margin_s, 0)
    recent_speed = F.sum("sum_speed").over(look_back_window) / F.sum("n_vehicles").over(
        look_back_window
    )
    minute_totals = conditions.groupBy(*PRICING_KEYS).agg(
        F.sum("n_vehicles").alias("n_vehicles"), F.sum("sum_speed").alias("sum_speed")
    )
    excess_vehicles = col("n_vehicles") - tariff.free_vehicles
    return (
        day_blocks.without_margins(
            day_blocks.assign(minute_totals, margin_s).withColumn(
                "recent_speed", recent_speed
            )
        )
        .filter(
            (F.round("recent_speed", 6) < tariff.congested_below_mph)
            & (excess_vehicles > 0)
        )
        .select(
            *SEGMENT_KEYS,
            (col("minute_start") + MINUTE_S).alias("minute_start"),
            (excess_vehicles * excess_vehicles * tariff.surcharge_cents).alias(
                "surcharge_cents"
            ),
        )
    )


def compute_waivers(conditions: DataFrame, tariff: Tariff) -> DataFrame:
    """Return the segments and minutes whose toll is waived because of an accident downstream.

    An accident is two or more vehicles stationary in the same lane and position in the prior minute.
    """
    return (
        conditions.filter(
            all_not_null("standing_pos")
            & (col("n_vehicles") >= 2)
            & direction_sign().isNotNull()
        )
        .withColumn("away", explode(sequence(lit(0), lit(tariff.waiver_segments))))
        .select(
            "xway",
            "dir",
            (col("seg") - col("away") * direction_sign()).alias("seg"),
            (col("minute_start") + MINUTE_S).alias("minute_start"),
            lit(True).alias("waived"),
        )
        .distinct()
    )


def price_visits(
    visits: DataFrame, reports: DataFrame, segments: DataFrame, tariff: Tariff
) -> DataFrame:
    """Add ``segment_id``, ``surcharge_cents``, ``waived`` and ``toll_cents`` as of ``entered_s``.

    ``reports`` must cover the tariff's look-back period before each visit. Visits with no match in
    ``segments`` cannot be tolled and are dropped.
    """
    conditions = checkpoint_to_shared_folder(compute_road_conditions(reports))
    fixed_tolls = segments.select(
        *SEGMENT_KEYS, "segment_id", greatest("toll_cents", lit(0)).alias("fee")
    )
    waivers = compute_waivers(conditions, tariff)
    adjustments = compute_surcharges(conditions, tariff).join(
        waivers, list(PRICING_KEYS), "full"
    )
    toll = when(col("waived"), 0).otherwise(col("fee") + col("surcharge_cents"))
    return (
        visits.withColumn("minute_start", floor_to("entered_s", MINUTE_S))
        .join(broadcast_if_small(fixed_tolls), list(SEGMENT_KEYS))
        .join(
            broadcast_if_small(checkpoint_to_shared_folder(adjustments)),
            list(PRICING_KEYS),
            "left",
        )
        .fillna({"surcharge_cents": 0, "waived": False})
        .withColumn("toll_cents", toll)
        .drop("fee", "minute_start")
    )
