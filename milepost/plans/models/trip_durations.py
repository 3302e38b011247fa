"""Predict trip duration from the features available at trip start."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    try_divide,
    zeroifnull,
)

from milepost.functions.arithmetic import difference, floor_to, wide
from milepost.operators.blocks import BlockPartitioning
from milepost.plans.cells import QUARTER_HOUR_S, slot_start
from milepost.plans.journeys.trips import sessionize_trips
from milepost.plans.models.learning import (
    TRAIN_CUTOFF_S,
    clamp,
    features,
    fit_regression,
    apply_regression,
)
from milepost.reports import DAY_S, FEET_PER_MILE, HOUR_S, is_through_traffic
from milepost.sources.scratch import checkpoint_to_shared_folder, resolve_output_folder
from milepost.sources.tables import load_reports

# Pace is in seconds per mile. The typical pace is 60 mph; the range covers 100 down to 10 mph.
TYPICAL_PACE = 60.0
PACE_RANGE = (36.0, 360.0)
HISTORY_S = 6 * HOUR_S
# Above roughly this distance, errors are weighted per mile, so an outlier caused by a bad
# position has no more influence on the fit than any other long trip.
LONG_TRIP_MILES = 20


def build_trip_examples(reports: DataFrame) -> DataFrame:
    """Build one example per complete trip, labelled with its delay relative to ``TYPICAL_PACE``.

    Features are derived from the trip distance, the carriageway's pace in the last full
    quarter-hour, and the pace of the vehicle's earlier trips.
    """
    road_paces = (
        reports.filter(is_through_traffic())
        .groupBy(
            "xway",
            "dir",
            (slot_start(QUARTER_HOUR_S) + QUARTER_HOUR_S).alias("known_from"),
        )
        .agg(try_divide(lit(HOUR_S), avg("spd")).alias("road_pace"))
    )
    miles = col("distance_ft") / FEET_PER_MILE
    actual_s = difference("end_s", "start_s")
    day_blocks = BlockPartitioning(keys=("vid",), axis="start_s", width=DAY_S)

    def rolling_sum(value: Column) -> Column:
        """Subtract two cumulative sums, since Spark recomputes a sliding frame for every row."""
        cumulative_sum, expired_sum = (
            F.sum(value).over(
                day_blocks.window.rangeBetween(Window.unboundedPreceding, end)
            )
            for end in (-1, -HISTORY_S - 1)
        )
        return cumulative_sum - zeroifnull(expired_sum)

    vehicle_pace = try_divide(
        rolling_sum(actual_s) * FEET_PER_MILE, rolling_sum(col("distance_ft"))
    )
    trips = (
        sessionize_trips(reports)
        .filter("complete")
        .withColumn("start_s", wide("start_s"))
    )
    return (
        day_blocks.without_margins(
            day_blocks.assign(trips, HISTORY_S).withColumn("own_pace", vehicle_pace)
        )
        .withColumn("known_from", floor_to("start_s", QUARTER_HOUR_S))
        .join(road_paces, ["xway", "dir", "known_from"], "left")
        .select(
            "vid",
            col("start_s").cast("int"),
            "end_s",
            actual_s.alias("actual_s"),
            (miles * TYPICAL_PACE).alias("baseline"),
            (actual_s - miles * TYPICAL_PACE).alias("label"),
            (1 / (1 + (miles / LONG_TRIP_MILES) ** 2)).alias("weight"),
            features(
                miles,
                miles * _excess_pace("road_pace"),
                miles * _excess_pace("own_pace"),
            ),
        )
    )


def predict_durations(examples: DataFrame, model_path: str) -> DataFrame:
    """Return each trip's actual duration and the saved model's prediction."""
    predicted_s = greatest(col("baseline") + col("prediction"), lit(1.0))
    return apply_regression(examples, model_path).select(
        "vid", "start_s", "actual_s", predicted_s.alias("predicted_s")
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a trip duration model, then score trips from the training cutoff onward."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/trip_durations"
    examples = checkpoint_to_shared_folder(
        build_trip_examples(load_reports(spark, data_dir))
    )
    fit_regression(examples.filter(col("end_s") < TRAIN_CUTOFF_S), model_path)
    return predict_durations(
        examples.filter(col("start_s") >= TRAIN_CUTOFF_S), model_path
    )


def _excess_pace(pace_col: str) -> Column:
    return clamp(coalesce(pace_col, lit(TYPICAL_PACE)), *PACE_RANGE) - TYPICAL_PACE
