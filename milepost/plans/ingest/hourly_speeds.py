"""A table of hourly speeds per segment and vehicle, updated incrementally with each delivery."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct, when, zeroifnull

from milepost.functions.aggregates import earliest_value
from milepost.functions.arithmetic import truncated_div
from milepost.plans.cells import hour_start
from milepost.plans.core.averages import has_speed_fields
from milepost.reports import all_not_null
from milepost.session import (
    SHUFFLE_PARTITIONS,
    TASK_ROWS,
    session_settings,
    small_task_settings,
    choose_partition_count,
)
from milepost.sources import files
from milepost.sources.scratch import resolve_output_folder, make_scratch_folder
from milepost.sources.tables import load_reports, store
from milepost.sources.upserts import UpsertTable

KEY_COLUMNS = ("hour_start", "seg", "vid")
STORED_SCHEMA = (
    "hour_start bigint, seg int, vid bigint, xway bigint, time_s int, n_reports bigint, "
    "sum_spd bigint, last_delivery int"
)
# Buckets are already sized for one task each, so adaptive execution must not coalesce them.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class HourlySpeedTable:
    """Hourly speeds stored as sums and counts, not averages, so late reports merge exactly.

    The table is partitioned by hour, and a delivery rewrites only the partitions it affects.
    Partitions are bucketed by key, so only the delivery is shuffled, not the stored rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.storage = UpsertTable(
            spark, path, STORED_SCHEMA, "hour_start", bucket_by=KEY_COLUMNS
        )

    def apply_deliveries(self, reports: DataFrame) -> None:
        """Upsert each delivery in ``reports`` that has not been applied yet, in ascending order.

        Each delivery must be complete and is committed separately. The reports are scanned once
        for all deliveries.
        """
        spark = reports.sparkSession
        applied_deliveries = self.storage.last_commit().batches
        new_reports = reports.filter(
            has_speed_fields()
            & all_not_null("seg")
            & ~col("delivery").isin(applied_deliveries)
        )
        rows_to_stage = new_reports.select(
            "delivery", hour_start(), "seg", "vid", "xway", "time_s", "spd"
        )
        staging_path = f"{make_scratch_folder(spark)}/staged"
        with session_settings(spark, small_task_settings(spark)):
            staged = store(rows_to_stage, staging_path, "delivery", "hour_start")
        deliveries = files.list_partitions(spark, staging_path, "delivery")
        if not deliveries:
            return

        delivery_paths = {
            delivery: f"{staging_path}/delivery={delivery}" for delivery in deliveries
        }
        largest_delivery = max(
            deliveries, key=lambda delivery: files.size(spark, delivery_paths[delivery])
        )
        n_buckets = self._bucket_count(
            staged.filter(col("delivery") == largest_delivery).count()
        )
        settings = {
            **small_task_settings(spark),
            **NO_COALESCE_CONF,
            SHUFFLE_PARTITIONS: n_buckets,
        }
        with session_settings(spark, settings):
            for delivery in deliveries:
                changes = _aggregate_reports(staged.filter(col("delivery") == delivery))
                affected_hours = files.list_partitions(
                    spark, delivery_paths[delivery], "hour_start"
                )
                self.storage.upsert(
                    changes, _merge, batches=[delivery], touches=affected_hours
                )

    def read(self) -> DataFrame:
        avg_speed = truncated_div("sum_spd", "n_reports").cast("int").alias("avg_speed")
        return self.storage.read().select(
            *KEY_COLUMNS, "xway", "n_reports", avg_speed, "last_delivery"
        )

    def _bucket_count(self, n_reports: int) -> int:
        """Return a bucket count large enough for a delivery of ``n_reports``.

        Changing the count reshuffles the affected partitions, so it either stays the same or at
        least doubles.
        """
        spark = self.storage.spark
        required = max(
            choose_partition_count(spark, n_reports),
            ceil(n_reports / TASK_ROWS.of(spark)),
        )
        current = max(self.storage.last_commit().buckets.values(), default=0)
        return current if required <= current else max(required, 2 * current)


def upsert_segment_vehicle_speeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new deliveries, one at a time, into the table of hourly vehicle speeds per segment."""
    table = HourlySpeedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/hourly_speeds"
    )
    table.apply_deliveries(load_reports(spark, data_dir))
    return table.read()


def _merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into the stored aggregates. Both inputs must have one row per key.

    Each task builds a hash table from its bucket's changes and streams the stored rows against it.
    """
    joined = stored.alias("old").join(
        changes.hint("shuffle_hash").alias("new"), list(KEY_COLUMNS), "full"
    )
    earliest = least(
        when(all_not_null("old.time_s"), struct("old.time_s", "old.xway")),
        when(all_not_null("new.time_s"), struct("new.time_s", "new.xway")),
    )
    return joined.select(
        *KEY_COLUMNS,
        earliest["xway"].alias("xway"),
        least("old.time_s", "new.time_s").alias("time_s"),
        (zeroifnull("old.n_reports") + zeroifnull("new.n_reports")).alias("n_reports"),
        (zeroifnull("old.sum_spd") + zeroifnull("new.sum_spd")).alias("sum_spd"),
        greatest("old.last_delivery", "new.last_delivery").alias("last_delivery"),
    )


def _aggregate_reports(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*KEY_COLUMNS).agg(
        earliest_value("xway").alias("xway"),
        F.min("time_s").alias("time_s"),
        count("*").alias("n_reports"),
        F.sum("spd").alias("sum_spd"),
        F.max("delivery").alias("last_delivery"),
    )
