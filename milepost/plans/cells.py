"""Traffic cell aggregations. A cell is one road segment during one time slot."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from milepost.functions.arithmetic import floor_to, wide
from milepost.reports import HOUR_S, SEGMENT_KEYS, direction_sign, is_through_traffic

FIVE_MINUTES_S = 300
QUARTER_HOUR_S = 900
CELL_KEYS = (*SEGMENT_KEYS, "slot_start")

# A cell is congested when its mean speed is below this threshold.
CONGESTED_BELOW_MPH = 40


def hour_start() -> Column:
    return floor_to("time_s", HOUR_S).alias("hour_start")


def slot_start(slot_s: int) -> Column:
    return floor_to("time_s", slot_s).alias("slot_start")


def aggregate_traffic_cells(
    reports: DataFrame, slot_s: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate through traffic per cell.

    Computes ``n_reports``, ``sum_spd``, mean ``speed`` and any ``extra_aggs``.
    """
    return (
        reports.filter(is_through_traffic())
        .groupBy(*SEGMENT_KEYS, slot_start(slot_s))
        .agg(count("*").alias("n_reports"), F.sum("spd").alias("sum_spd"), *extra_aggs)
        .withColumn("speed", col("sum_spd") / col("n_reports"))
    )


def find_slow_cells(reports: DataFrame, slot_s: int, threshold_mph: int) -> DataFrame:
    return aggregate_traffic_cells(reports, slot_s).filter(col("speed") < threshold_mph)


def with_neighbour_speeds(
    cells: DataFrame, slot_s: int, offsets: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Add a column per offset with the neighbouring cell's speed, or null if there is none.

    ``offsets`` maps each new column name to ``(segments ahead, slots later)``.
    """
    seg_step = coalesce(direction_sign(), wide(1))
    target_cells = (
        struct(
            (col("seg") - seg_offset * seg_step).alias("seg"),
            (col("slot_start") - slot_offset * slot_s).alias("slot_start"),
            lit(index).alias("offset"),
        )
        for index, (seg_offset, slot_offset) in enumerate([(0, 0), *offsets.values()])
    )
    metric_cols = cells.drop(*CELL_KEYS).columns

    def value_at_offset(offset_index: int, metric: str) -> Column:
        return F.max(when(col("offset") == offset_index, col(metric)))

    # Explode each cell to the keys of the cells that need its values, then regroup. This takes
    # one shuffle instead of a self-join per offset.
    return (
        cells.select("xway", "dir", inline(array(*target_cells)), *metric_cols)
        .groupBy(*CELL_KEYS)
        .agg(
            *(value_at_offset(0, metric).alias(metric) for metric in metric_cols),
            *(
                value_at_offset(index, "speed").alias(name)
                for index, name in enumerate(offsets, 1)
            ),
        )
        .filter(col("speed").isNotNull())
        .withColumn("seg", col("seg").cast("int"))
    )
