"""Sliding and session windows on the live feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from milepost.functions.aggregates import truncated_mean
from milepost.functions.event_time import (
    STREAM_TIME_COL,
    stream_time_window,
    window_start,
)
from milepost.plans.cells import FIVE_MINUTES_S
from milepost.reports import MINUTE_S, SEGMENT_KEYS, is_plausible, is_through_traffic
from milepost.sources.scratch import resolve_output_folder
from milepost.sources.tables import load_reports
from milepost.streaming.aggregation import append_closed_windows
from milepost.streaming.feeds import ReportFeed
from milepost.streaming.replay import replay_reports
from milepost.streaming.runs import StreamRun

# Merge sessions within each partition before the shuffle, so a hot key shuffles only a few rows.
LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def publish_sliding_speeds(
    feed: ReportFeed,
    run: StreamRun,
    output_path: str,
    window_s: int = FIVE_MINUTES_S,
    every_s: int = MINUTE_S,
) -> DataFrame:
    """Append each segment's speed statistics once per sliding window, when the window closes."""

    def aggregate_speeds(reports: DataFrame) -> DataFrame:
        speeds = reports.groupBy(
            stream_time_window(window_s, every_s), *SEGMENT_KEYS
        ).agg(
            count("*").alias("n_reports"),
            truncated_mean("spd").alias("avg_speed"),
            F.min("spd").alias("min_speed"),
            F.max("spd").alias("max_speed"),
        )
        return speeds.select(
            window_start(speeds).alias("window_start"), *speeds.columns[1:]
        )

    parameters = {"window_s": window_s, "every_s": every_s}
    return append_closed_windows(
        feed,
        run,
        output_path,
        is_through_traffic(),
        aggregate_speeds,
        every_s,
        parameters,
    )


def publish_sessions(
    feed: ReportFeed, run: StreamRun, output_path: str, max_gap_s: int = FIVE_MINUTES_S
) -> DataFrame:
    """Append a summary of each driving session after more than ``max_gap_s`` of inactivity."""
    # The extra millisecond lets a gap of exactly ``max_gap_s`` continue the session.
    session_window = F.session_window(
        STREAM_TIME_COL, f"{max_gap_s * 1000 + 1} milliseconds"
    )

    def aggregate_sessions(reports: DataFrame) -> DataFrame:
        summaries = reports.groupBy(session_window, "vid").agg(
            F.min("time_s").alias("start_s"),
            F.max("time_s").alias("end_s"),
            count("*").alias("n_reports"),
            truncated_mean("spd").alias("avg_speed"),
            F.max("spd").alias("max_speed"),
        )
        return summaries.drop("session_window")

    run = run.with_settings(LOCAL_SESSION_MERGE_SETTINGS)
    parameters = {"max_gap_s": max_gap_s}
    return append_closed_windows(
        feed, run, output_path, is_plausible(), aggregate_sessions, 1, parameters
    )


def stream_sliding_speeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the reports into each segment's five-minute average speed, published every minute."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(publish_sliding_speeds, output_path=f"{folder}/speeds")
    return replay_reports(load_reports(spark, data_dir), job, folder)


def stream_vehicle_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the reports into per-vehicle driving sessions, each closed by an inactivity gap."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(publish_sessions, output_path=f"{folder}/sessions")
    return replay_reports(load_reports(spark, data_dir), job, folder)
