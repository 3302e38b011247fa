"""Streaming alerts for speeding and stopped vehicles."""

from collections.abc import Callable
from functools import partial, reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from milepost.operators.joins import broadcast_if_small
from milepost.plans.safety.accidents import REPORTS_PER_STOP
from milepost.plans.tracks import TRACK_BLOCKS, build_track_points
from milepost.reports import (
    FIELDS,
    SEGMENT_KEYS,
    LOCATION_KEYS,
    all_not_null,
    is_complete,
    is_plausible,
)
from milepost.session import run_concurrently
from milepost.sources.scratch import checkpoint_to_shared_folder, resolve_output_folder
from milepost.sources.step_tables import KeyedTable, StepTable
from milepost.sources.tables import load, load_reports
from milepost.streaming.feeds import ReportFeed
from milepost.streaming.intake import Intake
from milepost.streaming.replay import replay_reports
from milepost.streaming.runs import Sink, StreamRun

STOP_ALERT_SCHEMA = (
    "vid bigint, since_s int, alert_s int, xway bigint, dir int, lane int, pos int"
)
# Each vehicle's most recent track points, newest first.
HISTORY_SCHEMA = "vid bigint, trail array<struct<time_s: int, xway: bigint, dir: int, lane: int, pos: int>>"
POINT_FIELDS = ("time_s", *LOCATION_KEYS)
LAG_OFFSETS = range(1, REPORTS_PER_STOP + 1)

# Takes a field name and a lag offset, and returns that field of the earlier track point.
LagAccessor = Callable[[str, int], Column]


def publish_radar_alerts(
    feed: ReportFeed,
    run: StreamRun,
    segments: DataFrame,
    vehicles: DataFrame,
    output_path: str,
    margin_mph: int = 15,
) -> DataFrame:
    """Append an alert, with the plate, for each report more than ``margin_mph`` over the limit.

    The vehicle table grows with traffic, so it is joined last, after most reports are filtered out.
    """
    limits_df = segments.select(*SEGMENT_KEYS, "segment_id", "posted_limit")
    alerts_df = (
        feed.rows()
        .filter(is_plausible())
        .join(broadcast_if_small(limits_df), list(SEGMENT_KEYS))
        .filter(col("spd") - margin_mph > col("posted_limit"))
        .join(broadcast_if_small(vehicles.select("vid", "plate")), "vid", "left")
        .select(
            "report_id", "time_s", "vid", "spd", "segment_id", "posted_limit", "plate"
        )
    )
    sink = Sink("alerts", alerts_df, output_path)
    run.follow(feed, sink)
    return sink.read()


def publish_stop_alerts(
    feed: ReportFeed, run: StreamRun, output_path: str
) -> DataFrame:
    """Append one alert per stop, when a vehicle reports the same location four times in a row.

    Reports are buffered until the watermark passes them, so arrival order does not matter.
    The only other state is one row per vehicle, holding its last four track points.
    """
    spark = feed.spark
    run.claim(spark, {"alerts": output_path})
    alerts_table = StepTable(spark, output_path, STOP_ALERT_SCHEMA)
    history_table = KeyedTable(
        spark, f"{run.checkpoint_dir}/trails", HISTORY_SCHEMA, _get_latest_histories
    )
    reports_df = feed.rows().filter(is_complete()).select("report_id", *FIELDS)
    intake = Intake(feed, run, reports_df, window_s=1)
    for span in intake.spans():
        alerts_df, history_updates_df = _find_stop_alerts(
            intake.final_rows(span), history_table.read(span.number - 1)
        )
        writes = partial(alerts_table.put, span.number, alerts_df), partial(
            history_table.upsert, span.number, history_updates_df
        )
        run_concurrently(spark, writes)
    return alerts_table.read()


def stream_radar_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the reports through the streaming speeding alert job."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(
        publish_radar_alerts,
        segments=load(spark, data_dir, "road_segments"),
        vehicles=load(spark, data_dir, "vehicles"),
        output_path=f"{folder}/radar_alerts",
    )
    return replay_reports(load_reports(spark, data_dir), job, folder)


def stream_stopped_vehicle_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the reports through the streaming stopped-vehicle alert job."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(publish_stop_alerts, output_path=f"{folder}/stop_alerts")
    return replay_reports(load_reports(spark, data_dir), job, folder)


def _find_stop_alerts(
    reports_df: DataFrame, trails: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stop alerts raised by ``reports_df`` and the updated histories of its vehicles.

    Whether a point raises an alert depends on the previous four, which are usually in the same
    track block. Only alerts and points at block boundaries are shuffled by vehicle, and a
    vehicle's first points are compared with its stored history in ``trails``.
    """
    is_head = row_number().over(TRACK_BLOCKS.window) <= REPORTS_PER_STOP
    is_tail = lead("time_s", REPORTS_PER_STOP).over(TRACK_BLOCKS.window).isNull()
    since_s = when(~is_head, _stop_start_time(_lag_in_block))
    # Checkpoint first so that no task holds both a sorted track and the next shuffle's buffer.
    candidates_df = checkpoint_to_shared_folder(
        build_track_points(reports_df)
        .withColumns(
            {"is_head": is_head, "at_end": is_head | is_tail, "since_s": since_s}
        )
        .filter(col("at_end") | all_not_null("since_s"))
        .select("vid", *POINT_FIELDS, "is_head", "since_s")
    )
    vehicle_window = Window.partitionBy("vid").orderBy("time_s")
    lagged_df = candidates_df.select(
        "*",
        row_number().over(vehicle_window).alias("number"),
        lead("time_s").over(vehicle_window).isNull().alias("is_last"),
        *(
            lag(field, back).over(vehicle_window).alias(f"{field}_{back}")
            for field, back in product(POINT_FIELDS, LAG_OFFSETS)
        ),
    )
    head_since_s = when(col("is_head"), _stop_start_time(_lag_with_history))
    results_df = checkpoint_to_shared_folder(
        lagged_df.join(trails, "vid", "left")
        .withColumn("since_s", coalesce("since_s", head_since_s))
        .filter(all_not_null("since_s") | col("is_last"))
        .select(
            "vid",
            *POINT_FIELDS,
            "since_s",
            when(col("is_last"), _updated_history()).alias("trail"),
        )
    )
    alerts_df = results_df.filter(all_not_null("since_s")).withColumnRenamed(
        "time_s", "alert_s"
    )
    return alerts_df, results_df.filter(all_not_null("trail")).select("vid", "trail")


def _lag_in_block(field: str, back: int) -> Column:
    return lag(field, back).over(TRACK_BLOCKS.window)


def _lag_with_history(field: str, back: int) -> Column:
    return coalesce(f"{field}_{back}", get("trail", back - col("number"))[field])


def _stop_start_time(lag_fn: LagAccessor) -> Column:
    """Return the stop's start time on exactly the fourth consecutive point at a location, else null."""
    *matches_recent, matches_oldest = (
        reduce(
            and_,
            (col(field).eqNullSafe(lag_fn(field, back)) for field in LOCATION_KEYS),
        )
        for back in LAG_OFFSETS
    )
    return when(
        reduce(and_, matches_recent) & ~matches_oldest,
        lag_fn("time_s", REPORTS_PER_STOP - 1),
    )


def _updated_history() -> Column:
    """Return an array of the current point and up to three previous points, newest first."""
    previous_points = (
        struct(*(_lag_with_history(field, back).alias(field) for field in POINT_FIELDS))
        for back in LAG_OFFSETS[:-1]
    )
    return F.filter(
        array(struct(*POINT_FIELDS), *previous_points),
        lambda point: point["time_s"].isNotNull(),
    )


def _get_latest_histories(trails: DataFrame) -> DataFrame:
    return trails.groupBy("vid").agg(F.max("trail").alias("trail"))
