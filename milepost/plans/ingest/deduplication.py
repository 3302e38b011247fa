"""Deduplicate reports by vehicle and second."""

from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from milepost.functions.aggregates import first_by_arrival
from milepost.operators.hot_keys import find_hot_keys
from milepost.operators.joins import broadcast_if_small
from milepost.plans.tracks import POINT_KEYS, VALUE_FIELDS
from milepost.reports import FIELDS, all_not_null
from milepost.session import (
    TASK_ROWS,
    session_settings,
    small_task_settings,
    choose_partition_count,
)
from milepost.sources.scratch import checkpoint_to_shared_folder, resolve_output_folder
from milepost.sources.tables import load_reports, store


def deduplicate(reports: DataFrame) -> DataFrame:
    """Keep the first report to arrive per vehicle and second; add ``n_copies`` and ``conflicting``.

    Duplicates conflict if any value field differs under null-safe equality. Nearly all keys are
    unique, so reports are repartitioned before aggregation, with a partition count based on the
    row count. Only hot keys are partially aggregated before their shuffle.
    """
    spark = reports.sparkSession
    dedup_keys = list(POINT_KEYS)
    keyed_reports = reports.filter(all_not_null(*dedup_keys)).select(
        "report_id", *FIELDS
    )
    n_rows = keyed_reports.count()
    n_partitions = max(
        choose_partition_count(spark, n_rows), ceil(n_rows / TASK_ROWS.of(spark))
    )
    hot_keys = checkpoint_to_shared_folder(
        find_hot_keys(keyed_reports, dedup_keys, ["report_id"])
    )
    if hot_keys.isEmpty():
        return _aggregate_duplicates(
            keyed_reports.repartition(n_partitions, *dedup_keys)
        )
    hot_keys = broadcast_if_small(hot_keys)
    regular_rows = keyed_reports.join(hot_keys, dedup_keys, "left_anti").repartition(
        n_partitions, *dedup_keys
    )
    hot_key_rows = keyed_reports.join(hot_keys, dedup_keys, "left_semi")
    return _aggregate_duplicates(regular_rows).unionByName(
        _aggregate_duplicates(hot_key_rows)
    )


def dedup_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reports deduplicated by vehicle and second, flagging conflicting duplicates."""
    path = f"{resolve_output_folder(spark, output_dir)}/reports"
    with session_settings(spark, small_task_settings(spark)):
        return store(deduplicate(load_reports(spark, data_dir)), path)


def _aggregate_duplicates(reports: DataFrame) -> DataFrame:
    null_bitmask = sum(
        col(name).isNull().cast("int") * 2**bit for bit, name in enumerate(VALUE_FIELDS)
    )
    conflicting = reduce(
        or_, map(_has_conflicting_values, [null_bitmask, *map(col, VALUE_FIELDS)])
    )
    return (
        reports.groupBy(*POINT_KEYS)
        .agg(
            F.min("report_id").alias("report_id"),
            *(first_by_arrival(name).alias(name) for name in VALUE_FIELDS),
            count("*").alias("n_copies"),
            conflicting.alias("conflicting"),
        )
        .select("report_id", *FIELDS, "n_copies", "conflicting")
    )


def _has_conflicting_values(value: Column) -> Column:
    return ~F.min(value).eqNullSafe(F.max(value))
