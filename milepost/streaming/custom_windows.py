"""Apply a user-defined window function to a streaming feed.

Holding a window's rows in streaming state would put all rows of a hot key in one task. Instead,
the stream only stages them in storage. Once a window closes, the batch operator processes its
rows, splitting hot keys across tasks.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from milepost.operators.window_apply import (
    ROW_ORDER,
    WindowFunction,
    apply_per_window,
    get_result_schema,
)
from milepost.plans.journeys.profiles import DrivingProfile
from milepost.reports import HOUR_S, all_not_null
from milepost.sources.scratch import resolve_output_folder
from milepost.sources.step_tables import StepTable
from milepost.sources.tables import load_reports
from milepost.streaming.feeds import ReportFeed
from milepost.streaming.intake import Intake
from milepost.streaming.replay import replay_reports
from milepost.streaming.runs import StreamRun


def publish_per_window(
    feed: ReportFeed,
    run: StreamRun,
    table_path: str,
    wanted: Column,
    keys: Sequence[str],
    window_s: int,
    function: WindowFunction,
) -> DataFrame:
    """Append the result of ``function`` once per key and closed window, and return the table."""
    required_columns = dict.fromkeys([*keys, *ROW_ORDER, *function.columns])
    reports_df = (
        feed.rows().filter(wanted & all_not_null("time_s")).select(*required_columns)
    )
    run.claim(
        feed.spark, {"results": table_path}, {"window_s": window_s, "keys": list(keys)}
    )
    table = StepTable(
        feed.spark, table_path, get_result_schema(reports_df, keys, function).toDDL()
    )
    intake = Intake(feed, run, reports_df, window_s)
    for span in intake.spans():
        table.put(
            span.number,
            apply_per_window(intake.final_rows(span), keys, window_s, function),
        )
    return table.read()


def stream_driving_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the reports and publish a driving profile per vehicle as each hourly window closes."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(
        publish_per_window,
        table_path=f"{folder}/profiles",
        wanted=all_not_null("vid", "spd"),
        keys=["vid"],
        window_s=HOUR_S,
        function=DrivingProfile(),
    )
    profiles_df = replay_reports(load_reports(spark, data_dir), job, folder)
    return profiles_df.withColumnRenamed("window_start", "hour_start")
