"""Match each ramp entry on the live feed to its vehicle's next exit."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, coalesce, col, struct, when

from milepost.functions.arithmetic import wide
from milepost.operators.preceding import with_preceding_max
from milepost.reports import HOUR_S, is_complete, on_exit_lane, on_ramp
from milepost.sources.scratch import resolve_output_folder
from milepost.sources.step_tables import StepTable
from milepost.sources.tables import load_reports
from milepost.streaming.feeds import ReportFeed
from milepost.streaming.intake import Intake
from milepost.streaming.replay import replay_reports
from milepost.streaming.runs import StreamRun

JOURNEY_KEYS = ["vid", "xway", "dir"]
RAMP_FIELDS = [*JOURNEY_KEYS, "time_s", "report_id", "lane", "seg"]
MATCH_SCHEMA = "entry_id bigint, vid bigint, xway bigint, entry_s int, entry_seg int, exit_s int, exit_seg int"


def publish_ramp_matches(
    feed: ReportFeed, run: StreamRun, output_path: str, within_s: int = HOUR_S
) -> DataFrame:
    """Append each entry with its first exit within ``within_s``, or with nulls once it times out.

    No state is kept between steps. Entries that may still be unmatched are re-read from the last
    ``within_s`` seconds of staged ramp reports.
    """
    run.claim(feed.spark, {"matches": output_path}, {"within_s": within_s})
    table = StepTable(feed.spark, output_path, MATCH_SCHEMA)
    reports = feed.rows().filter(is_complete() & on_ramp()).select(*RAMP_FIELDS)
    intake = Intake(feed, run, reports, window_s=1)
    for span in intake.spans():
        finalised_at_s = coalesce("exit_s", wide("entry_s") + within_s)
        matches = match_entries_to_exits(
            intake.final_rows(span, look_back_s=within_s), within_s
        )
        table.put(
            span.number,
            matches.filter(finalised_at_s.between(span.since_s, span.until_s - 1)),
        )
    return table.read()


def match_entries_to_exits(ramp_reports: DataFrame, within_s: int) -> DataFrame:
    """Match each entry to its journey's next exit, if that occurs within ``within_s`` seconds.

    A join would produce every entry-exit pair for a shared vehicle id, so this uses a single scan
    in descending time order instead. Entries sort before exits with the same timestamp, so they
    match only strictly later exits.
    """
    rows = ramp_reports.withColumns(
        {"ago_s": -wide("time_s"), "is_exit": on_exit_lane()}
    )
    exit_candidate = struct(
        "ago_s", bitwise_not("report_id").alias("precedence"), "time_s", "seg"
    )
    sort_columns = ["ago_s", "is_exit", "report_id"]
    with_next_exit = with_preceding_max(
        rows, JOURNEY_KEYS, sort_columns, when(col("is_exit"), exit_candidate), "exit"
    )
    is_within_limit = col("exit.time_s") <= wide("time_s") + within_s
    return with_next_exit.filter(~col("is_exit")).select(
        col("report_id").alias("entry_id"),
        "vid",
        "xway",
        col("time_s").alias("entry_s"),
        col("seg").alias("entry_seg"),
        when(is_within_limit, col("exit.time_s")).alias("exit_s"),
        when(is_within_limit, col("exit.seg")).alias("exit_seg"),
    )


def stream_entry_exit_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the reports through the job that matches ramp entries to exits within an hour."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(publish_ramp_matches, output_path=f"{folder}/matches")
    return replay_reports(load_reports(spark, data_dir), job, folder)
