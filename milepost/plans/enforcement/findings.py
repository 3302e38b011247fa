"""Jobs built on speeding findings: notices, speed limit sweeps and restatements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from milepost.functions.aggregates import truncated_mean
from milepost.functions.arithmetic import floor_to
from milepost.functions.event_time import WINDOW
from milepost.plans.core.averages import has_speed_fields
from milepost.plans.core.speeding import (
    DEFAULT_RULE,
    SpeedingRule,
    average_on_stretch,
    find_speeders,
)
from milepost.plans.ingest.corrections import PUT, get_latest_corrections
from milepost.reports import FIELDS, all_not_null
from milepost.sources.tables import load, load_reports

CANDIDATE_LIMITS = range(40, 101, 5)


def build_notices(
    reports: DataFrame, vehicles: DataFrame, rule: SpeedingRule
) -> DataFrame:
    """Return one row per finding, enriched with the plate and fleet of registered vehicles."""
    registry = vehicles.select("vid", "plate", "fleet_id", lit(True).alias("listed"))
    return (
        find_speeders(reports, rule)
        .join(registry, "vid", "left")
        .select(
            col(WINDOW).alias("window_start"),
            *("xway", "vid", "first_time_s", "n_reports", "avg_speed"),
            all_not_null("listed").alias("registered"),
            *("plate", "fleet_id"),
        )
    )


def sweep_limits(
    reports: DataFrame, rule: SpeedingRule, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """Count the findings and vehicles that ``rule`` would flag per expressway and candidate limit.

    Each limit is aggregated as a column and unpivoted only at the end, which avoids duplicating
    the input rows for every limit.
    """
    limit_cols = {limit: f"above_{limit}" for limit in limits}
    per_vehicle = (
        average_on_stretch(reports, rule)
        .groupBy("xway", "vid")
        .agg(
            count("*").alias("n_averages"),
            *(
                count_if(col("avg_speed") > limit).alias(c)
                for limit, c in limit_cols.items()
            ),
        )
    )
    limit_stats = [
        struct(
            lit(limit).alias("speed_limit"),
            F.sum("n_averages").alias("n_averages"),
            F.sum(column).alias("n_findings"),
            count_if(col(column) > 0).alias("n_vehicles"),
        )
        for limit, column in limit_cols.items()
    ]
    per_expressway = per_vehicle.groupBy("xway").agg(
        array(*limit_stats).alias("outcomes")
    )
    return per_expressway.select("xway", inline("outcomes"))


def diff_corrected_findings(
    reports: DataFrame, corrections: DataFrame, rule: SpeedingRule
) -> DataFrame:
    """Return the findings that are added, withdrawn or changed by corrections.

    Each report is flagged as present ``before`` the corrections, ``after`` them or both, so a
    single aggregation computes both averages without building the corrected table.
    """
    is_eligible = rule.applies() & has_speed_fields()
    latest_corrections = get_latest_corrections(corrections)
    originals = (
        reports.filter(is_eligible)
        .join(
            latest_corrections.select("report_id", lit(True).alias("replaced")),
            "report_id",
            "left",
        )
        .select(
            *FIELDS, lit(True).alias("before"), col("replaced").isNull().alias("after")
        )
    )
    upserts = latest_corrections.filter((col("op") == PUT) & is_eligible).select(
        *FIELDS, lit(False).alias("before"), lit(True).alias("after")
    )
    was_speeding = rule.is_broken_by("avg_before")
    is_speeding = rule.is_broken_by("avg_after")
    outcome = (
        when(was_speeding & is_speeding, "changed")
        .when(was_speeding, "withdrawn")
        .when(is_speeding, "added")
    )
    return (
        originals.unionByName(upserts)
        .groupBy(floor_to("time_s", rule.window_s).alias("window_start"), "xway", "vid")
        .agg(
            truncated_mean(when(col("before"), col("spd"))).alias("avg_before"),
            truncated_mean(when(col("after"), col("spd"))).alias("avg_after"),
        )
        .withColumn("outcome", outcome)
        .filter(
            all_not_null("outcome") & ~col("avg_before").eqNullSafe(col("avg_after"))
        )
    )


def speeder_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per speeding finding, enriched with vehicle registry details."""
    vehicles = load(spark, data_dir, "vehicles")
    return build_notices(load_reports(spark, data_dir), vehicles, DEFAULT_RULE)


def speed_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the findings and vehicles that the speeding job would flag at each candidate limit."""
    return sweep_limits(load_reports(spark, data_dir), DEFAULT_RULE)


def restate_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speeding findings that are added, withdrawn or changed by corrections."""
    corrections = load(spark, data_dir, "report_corrections")
    return diff_corrected_findings(
        load_reports(spark, data_dir), corrections, DEFAULT_RULE
    )
