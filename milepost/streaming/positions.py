"""Maintain a table of each vehicle's last known position from the live feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from milepost.operators.thinning import WEIGHT_COL, thin_locally
from milepost.plans.tracks import VALUE_FIELDS
from milepost.reports import all_not_null
from milepost.sources.scratch import resolve_output_folder
from milepost.sources.step_tables import KeyedTable
from milepost.sources.tables import REPORT_COLUMNS, load_reports
from milepost.streaming.feeds import ReportFeed
from milepost.streaming.intake import LABEL_COLUMNS, Intake
from milepost.streaming.replay import replay_reports
from milepost.streaming.runs import StreamRun

RECENCY_COLUMNS = ("time_s", "report_id")
STORED_SCHEMA = f"report_id bigint, {REPORT_COLUMNS}, n_reports bigint"


def keep_positions(feed: ReportFeed, run: StreamRun, table_path: str) -> DataFrame:
    """Upsert each vehicle's latest position into the table and return the table.

    Each micro-batch is pre-aggregated to the latest report and the report count per vehicle, and
    only those rows are written. A late report is counted but never overwrites a newer one.
    """
    run.claim(feed.spark, {"positions": table_path})
    table = position_table(feed.spark, table_path)
    keep_latest = partial(
        thin_locally, keys=["vid"], order=RECENCY_COLUMNS, highest=True
    )
    reports = (
        feed.rows()
        .filter(all_not_null("vid", "time_s"))
        .select("vid", *RECENCY_COLUMNS, *VALUE_FIELDS)
    )
    intake = Intake(
        feed, run, keep_latest(reports).withColumnRenamed(WEIGHT_COL, "n_reports")
    )
    for step in intake.steps():
        table.upsert(step.number, intake.arrivals(step).drop(*LABEL_COLUMNS))
    return table.read(intake.n_steps_done())


def position_table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(spark, table_path, STORED_SCHEMA, _merge_latest_positions)


def stream_latest_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the reports into the table of each vehicle's last known position."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(keep_positions, table_path=f"{folder}/positions")
    return replay_reports(load_reports(spark, data_dir), job, folder)


def _merge_latest_positions(versions: DataFrame) -> DataFrame:
    latest_report = F.max(struct(*RECENCY_COLUMNS, *VALUE_FIELDS)).alias("newest")
    merged = versions.groupBy("vid").agg(
        latest_report, F.sum("n_reports").alias("n_reports")
    )
    fields = (f"newest.{name}" for name in ("report_id", "time_s", *VALUE_FIELDS))
    return merged.select("vid", *fields, "n_reports")
