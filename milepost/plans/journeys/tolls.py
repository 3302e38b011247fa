"""Fixed tolls, charged once per entry into a segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.functions.arithmetic import wide
from milepost.operators.joins import broadcast_if_small
from milepost.operators.preceding import with_running_total
from milepost.plans.tracks import is_step, build_points_with_neighbours
from milepost.reports import SEGMENT_KEYS
from milepost.sources.scratch import checkpoint_to_shared_folder
from milepost.sources.tables import load, load_reports


def charge_tolls(reports: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row per entry into a tolled segment, with the vehicle's running ``balance_cents``.

    A report after a long gap counts as a new entry; a duplicate report does not.
    """
    prices = segments.filter(col("toll_cents") > 0).select(
        *SEGMENT_KEYS, "segment_id", "toll_cents"
    )
    stayed_in_segment = is_step() & col("seg").eqNullSafe(col("prev_seg"))
    charges = checkpoint_to_shared_folder(
        build_points_with_neighbours(reports)
        .filter(~stayed_in_segment)
        .join(broadcast_if_small(prices), list(SEGMENT_KEYS))
        .select("vid", "time_s", "segment_id", "toll_cents")
    )
    return with_running_total(
        charges, ["vid"], ["time_s"], wide("toll_cents"), "balance_cents"
    )


def toll_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge each vehicle once per entry into a tolled segment, and compute its running balance."""
    return charge_tolls(
        load_reports(spark, data_dir), load(spark, data_dir, "road_segments")
    )
