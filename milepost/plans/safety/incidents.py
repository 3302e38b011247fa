"""Generate alerts from the operators' incident log, and validate the log against traffic data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    sequence,
    when,
)

from milepost.functions.aggregates import composite_sort_key
from milepost.functions.arithmetic import wide
from milepost.operators.joins import join_ranges
from milepost.plans.cells import (
    CONGESTED_BELOW_MPH,
    FIVE_MINUTES_S,
    aggregate_traffic_cells,
)
from milepost.reports import (
    HOUR_S,
    SEGMENT_KEYS,
    all_not_null,
    direction_sign,
    is_complete,
    on_exit_lane,
)
from milepost.sources.tables import load, load_reports

# Default duration for incidents with no end time.
ASSUMED_DURATION_S = 1800


def get_incident_intervals(incidents: DataFrame) -> DataFrame:
    """Return incidents with a known segment as half-open intervals ``[start_s, end_s)``."""
    end_s = coalesce(wide("end_s"), wide("start_s") + ASSUMED_DURATION_S).alias("end_s")
    return incidents.filter(all_not_null(*SEGMENT_KEYS)).select(
        "incident_id", *SEGMENT_KEYS, "start_s", end_s
    )


def find_upstream_alerts(
    reports: DataFrame, incidents: DataFrame, segments: int = 4
) -> DataFrame:
    """Return the time and distance at which each vehicle entered an incident's alert zone.

    The zone covers the incident's segment and ``segments`` segments upstream. Reports from the
    exit ramp are excluded.
    """
    alert_zones = (
        get_incident_intervals(incidents)
        .filter(direction_sign().isNotNull())
        .withColumn("away", explode(sequence(lit(0), lit(segments))))
        .withColumn("seg", col("seg") - col("away") * direction_sign())
        .withColumn("through_s", col("end_s") - 1)
    )
    reports_in_zone = join_ranges(
        reports.filter(is_complete() & ~on_exit_lane()),
        alert_zones,
        keys=SEGMENT_KEYS,
        at="time_s",
        between=("start_s", "through_s"),
        bin_width=HOUR_S,
    )
    return reports_in_zone.groupBy("incident_id", "vid").agg(
        F.min("time_s").alias("alert_s"),
        min_by("away", composite_sort_key("time_s", "report_id")).alias(
            "segments_away"
        ),
        count("*").alias("n_reports"),
    )


def join_cells_to_incidents(
    cells: DataFrame, incidents: DataFrame, slot_s: int
) -> DataFrame:
    """Join each cell to the incidents in its segment that overlap its time slot."""
    slot_ranges = get_incident_intervals(incidents).withColumns(
        {"first_slot": wide("start_s") - slot_s + 1, "last_slot": col("end_s") - 1}
    )
    return join_ranges(
        cells,
        slot_ranges,
        keys=SEGMENT_KEYS,
        at="slot_start",
        between=("first_slot", "last_slot"),
        bin_width=HOUR_S,
    )


def audit_incident_log(
    reports: DataFrame,
    incidents: DataFrame,
    slot_s: int = FIVE_MINUTES_S,
    slow_threshold_mph: int = CONGESTED_BELOW_MPH,
) -> DataFrame:
    """Count the observed and slow slots during each incident, and classify it in ``finding``.

    An incident is "confirmed" if any slot was slow, "doubtful" if traffic flowed freely
    throughout, and "unobserved" if there was no traffic or its location is unknown. An incident
    with ``end_s <= start_s`` is "never_open" and has no slots.
    """
    never_open = coalesce(col("end_s") <= col("start_s"), lit(False))
    is_slow = col("speed") < slow_threshold_mph
    incident_stats = (
        join_cells_to_incidents(
            aggregate_traffic_cells(reports, slot_s),
            incidents.filter(~never_open),
            slot_s,
        )
        .groupBy("incident_id")
        .agg(
            count("*").alias("n_slots"),
            count_if(is_slow).alias("n_slow"),
            F.min("speed").alias("lowest_speed"),
            when(bool_or(is_slow), "confirmed").otherwise("doubtful").alias("finding"),
        )
    )
    default_finding = when(never_open, "never_open").otherwise("unobserved")
    return (
        incidents.join(incident_stats, "incident_id", "left")
        .withColumn("finding", coalesce("finding", default_finding))
        .select(*incident_stats.columns)
        .fillna({"n_slots": 0, "n_slow": 0})
    )


def incident_upstream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicles that approached each logged incident while it was open."""
    return find_upstream_alerts(
        load_reports(spark, data_dir), load(spark, data_dir, "incident_log")
    )


def incident_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged incident against traffic data to find false entries."""
    return audit_incident_log(
        load_reports(spark, data_dir), load(spark, data_dir, "incident_log")
    )
