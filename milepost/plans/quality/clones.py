"""Detect transponder ids shared by multiple vehicles, which distort per-vehicle average speeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from milepost.functions.arithmetic import difference
from milepost.operators.preceding import with_previous_row
from milepost.reports import is_complete
from milepost.sources.tables import load_reports

# 150 mph, the upper bound on a single vehicle's speed.
MAX_FEET_PER_SECOND = 220


def find_cloned_ids(
    reports: DataFrame, max_gap_s: int = 60, min_jumps: int = 3
) -> DataFrame:
    """Return ids that repeatedly jump between expressways or move impossibly fast.

    Reports are not deduplicated, because two positions in the same second are the strongest signal.
    """
    positions = reports.filter(is_complete()).select(
        "vid", "time_s", "report_id", "xway", "pos"
    )
    with_prev = with_previous_row(
        positions, ["vid"], ["time_s", "report_id"], ["xway", "pos"], "prev"
    )
    elapsed_s = difference("time_s", "prev.time_s")
    is_too_far = F.abs(difference("pos", "prev.pos")) > elapsed_s * MAX_FEET_PER_SECOND
    is_jump = (elapsed_s <= max_gap_s) & (
        (col("xway") != col("prev.xway")) | is_too_far
    )
    return (
        with_prev.groupBy("vid")
        .agg(
            count("*").alias("n_reports"),
            count_if(is_jump).alias("n_jumps"),
            F.min(when(is_jump, col("time_s"))).alias("first_jump_s"),
        )
        .filter(col("n_jumps") >= min_jumps)
    )


def cloned_transponders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ids shared by multiple vehicles, based on physically impossible position jumps."""
    return find_cloned_ids(load_reports(spark, data_dir))
