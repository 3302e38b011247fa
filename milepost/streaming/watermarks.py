"""Run the core jobs' windowed aggregations on the typed feed under different watermark policies.

The replays reproduce what a live stream would have emitted, showing the cost of each policy.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from milepost.functions.event_time import WINDOW, window_start
from milepost.plans.core import segment_speeds, speeding
from milepost.plans.core.averages import count_per_window
from milepost.plans.core.exit_lane import is_exit_report
from milepost.plans.core.segment_speeds import DEFAULT_SEGMENT
from milepost.plans.core.speeding import DEFAULT_RULE
from milepost.reports import HOUR_S, all_not_null
from milepost.sources.scratch import resolve_output_folder
from milepost.sources.tables import load_reports
from milepost.streaming.aggregation import append_closed_windows
from milepost.streaming.feeds import ReportFeed
from milepost.streaming.replay import replay_deliveries, replay_reports
from milepost.streaming.runs import StreamRun

# To support chained windows, Spark drops late rows using the previous micro-batch's watermark.
# Disable that for single-window queries, so a report is late as soon as its hour has closed.
LATE_EVENT_SETTINGS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def publish_hourly_counts(
    feed: ReportFeed, run: StreamRun, output_path: str, exits_only: bool = True
) -> DataFrame:
    """Append each expressway's hourly report count once, when the window closes."""
    predicate = is_exit_report() if exits_only else all_not_null("xway")

    def count_per_hour(reports: DataFrame) -> DataFrame:
        return _with_window_start(
            count_per_window(reports, HOUR_S, "xway"), "hour_start"
        )

    run = run.with_settings(LATE_EVENT_SETTINGS)
    return append_closed_windows(
        feed,
        run,
        output_path,
        predicate & all_not_null("time_s"),
        count_per_hour,
        HOUR_S,
    )


def publish_windows(
    feed: ReportFeed,
    run: StreamRun,
    output_path: str,
    wanted: Column,
    aggregate: Callable[[DataFrame], DataFrame],
    window_s: int,
) -> DataFrame:
    """Append the closed windows of any ``aggregate`` that groups by ``tumbling_window``."""

    def aggregate_windows(reports: DataFrame) -> DataFrame:
        return _with_window_start(aggregate(reports), "window_start")

    return append_closed_windows(
        feed,
        run,
        output_path,
        wanted & all_not_null("time_s"),
        aggregate_windows,
        window_s,
        {"window_s": window_s},
    )


def event_time_watermark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the exit counts emitted while the feed is still open, covering closed hours only."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(publish_hourly_counts, output_path=f"{folder}/counts")
    return replay_reports(
        load_reports(spark, data_dir), job, folder, lateness_s=0, close=False
    )


def end_of_input_flush(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the exit counts after the end of input, which also flushes the final hour."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(publish_hourly_counts, output_path=f"{folder}/counts")
    return replay_reports(
        load_reports(spark, data_dir), job, folder, lateness_s=0, close=True
    )


def late_data_drop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay in arrival order and return exit counts, dropping reports whose hour had closed."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(publish_hourly_counts, output_path=f"{folder}/counts")
    return replay_deliveries(load_reports(spark, data_dir), job, folder, lateness_s=0)


def stream_hourly_volumes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the reports into hourly counts per expressway, over all lanes."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(
        publish_hourly_counts, output_path=f"{folder}/volumes", exits_only=False
    )
    return replay_reports(load_reports(spark, data_dir), job, folder)


def stream_stretch_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the reports into the speeding job's averages, using the rule's window duration."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(
        publish_windows,
        output_path=f"{folder}/averages",
        wanted=DEFAULT_RULE.applies(),
        aggregate=partial(speeding.average_on_stretch, rule=DEFAULT_RULE),
        window_s=DEFAULT_RULE.window_s,
    )
    return replay_reports(load_reports(spark, data_dir), job, folder)


def stream_hourly_fastest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the reports through chained windows: vehicle averages, then fastest per expressway."""

    def find_fastest_vehicles(reports: DataFrame) -> DataFrame:
        averages = segment_speeds.average_in_segment(reports, DEFAULT_SEGMENT)
        return segment_speeds.fastest_per_expressway(averages)

    folder = resolve_output_folder(spark, output_dir)
    job = partial(
        publish_windows,
        output_path=f"{folder}/fastest",
        wanted=segment_speeds.in_segment(DEFAULT_SEGMENT),
        aggregate=find_fastest_vehicles,
        window_s=HOUR_S,
    )
    return replay_reports(load_reports(spark, data_dir), job, folder)


def _with_window_start(windowed: DataFrame, name: str) -> DataFrame:
    return windowed.select(
        window_start(windowed).alias(name), *windowed.drop(WINDOW).columns
    )
