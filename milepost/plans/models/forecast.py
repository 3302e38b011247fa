"""Forecast each segment's mean speed for the next quarter-hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, zeroifnull

from milepost.operators.blocks import BlockPartitioning
from milepost.operators.joins import broadcast_if_small
from milepost.plans.cells import (
    CELL_KEYS,
    QUARTER_HOUR_S,
    aggregate_traffic_cells,
    with_neighbour_speeds,
)
from milepost.plans.models.learning import (
    TRAIN_CUTOFF_S,
    clamp,
    features,
    fit_regression,
    apply_regression,
)
from milepost.reports import (
    DAY_S,
    HOUR_S,
    SEGMENT_KEYS,
    MAX_PLAUSIBLE_SPEED_MPH,
    all_not_null,
)
from milepost.sources.scratch import checkpoint_to_shared_folder, resolve_output_folder
from milepost.sources.tables import load, load_reports

TYPICAL_LIMIT_MPH = 65
HISTORY_S = 6 * HOUR_S
# Lag feature offsets as (segments downstream, slots later). All are in the past, to avoid leakage.
LAG_CELL_OFFSETS = {
    "last": (0, -1),
    "before_last": (0, -2),
    "ahead": (1, -1),
    "two_ahead": (2, -1),
    "behind": (-1, -1),
    "two_behind": (-2, -1),
}


def build_forecast_examples(reports: DataFrame, segments: DataFrame) -> DataFrame:
    """Build one example per cell, with features that use only data from before its slot.

    The ``baseline`` is the segment's trailing mean speed, shrunk toward its posted limit when
    history is sparse. The label is the residual from that baseline.
    """
    day_blocks = BlockPartitioning(keys=SEGMENT_KEYS, axis="slot_start", width=DAY_S)
    limits = broadcast_if_small(segments.select(*SEGMENT_KEYS, "posted_limit"))
    cells = with_neighbour_speeds(
        aggregate_traffic_cells(reports, QUARTER_HOUR_S),
        QUARTER_HOUR_S,
        LAG_CELL_OFFSETS,
    )
    limit = clamp(
        coalesce("posted_limit", lit(TYPICAL_LIMIT_MPH)), 0, MAX_PLAUSIBLE_SPEED_MPH
    )

    def trailing_sum(value: Column, span_s: int) -> Column:
        return zeroifnull(
            F.sum(value).over(day_blocks.window.rangeBetween(-span_s, -1))
        )

    speed = col("speed")
    n_reports = col("n_reports")
    history = day_blocks.assign(
        cells.join(limits, list(SEGMENT_KEYS), "left"), HISTORY_S
    ).withColumns(
        {
            "baseline": (trailing_sum(speed, HISTORY_S) + limit)
            / (trailing_sum(lit(1), HISTORY_S) + 1),
            "last_reports": trailing_sum(n_reports, QUARTER_HOUR_S),
        }
    )
    baseline = col("baseline")
    return day_blocks.without_margins(history).select(
        *CELL_KEYS,
        speed.alias("actual_speed"),
        baseline,
        (speed - baseline).alias("label"),
        features(
            limit - baseline,
            baseline,
            all_not_null("posted_limit"),
            log1p("last_reports"),
            log1p("last_reports") * (col("last") - baseline),
            *(col(name) - baseline for name in LAG_CELL_OFFSETS),
        ),
    )


def forecast_speeds(examples: DataFrame, model_path: str) -> DataFrame:
    """Return each cell's actual speed and the speed predicted by the saved model."""
    predicted_speed = clamp(
        col("baseline") + col("prediction"), 0.0, MAX_PLAUSIBLE_SPEED_MPH
    )
    return apply_regression(examples, model_path).select(
        *CELL_KEYS, "actual_speed", predicted_speed.alias("predicted_speed")
    )


def segment_speed_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a quarter-hour speed forecast model, and apply it after the training cutoff."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/speed_forecast"
    examples = checkpoint_to_shared_folder(
        build_forecast_examples(
            load_reports(spark, data_dir), load(spark, data_dir, "road_segments")
        )
    )
    is_train = col("slot_start") < TRAIN_CUTOFF_S
    fit_regression(examples.filter(is_train), model_path)
    return forecast_speeds(examples.filter(~is_train), model_path)
