"""Streaming ingestion jobs: parse raw text into typed reports, and deduplicate resent reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, when

from milepost.operators.joins import broadcast_if_small
from milepost.plans.ingest.parsing import typed_lines
from milepost.reports import FIELDS, all_not_null
from milepost.sources.lines import LINE_COLUMN, READABLE_COLUMN
from milepost.sources.scratch import checkpoint_to_shared_folder, resolve_output_folder
from milepost.sources.step_tables import StepTable
from milepost.sources.tables import REPORT_COLUMNS, load, load_reports
from milepost.streaming.feeds import ReportFeed, TextFeed
from milepost.streaming.intake import BAD, COUNTED, Intake, Step
from milepost.streaming.replay import replay_lines, replay_reports
from milepost.streaming.runs import StreamRun

SOURCE_COLUMNS = ("file_name", LINE_COLUMN)
QUARANTINE_SCHEMA = ", ".join(f"{name} string" for name in SOURCE_COLUMNS)
TYPED_COLUMNS = ", ".join(f"{field} int" for field in FIELDS)
TABLE_SCHEMA = f"{TYPED_COLUMNS}, event_time timestamp, outcome string, hour bigint"


def publish_typed_reports(
    feed: TextFeed, run: StreamRun, table_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Append parsed lines, including late ones, to the report table, partitioned by event hour.

    A malformed line fails the job unless ``quarantine_path`` is set. The input is read only once
    either way: malformed lines are written to the ``outcome=bad`` partition, and only that
    partition is copied to the quarantine table.
    """
    spark = feed.spark
    run.claim(spark, {"table": table_path, "quarantine": quarantine_path})
    lines = typed_lines(feed.rows(), *SOURCE_COLUMNS, strict=quarantine_path is None)
    labelled = lines.withColumn("outcome", when(~col(READABLE_COLUMN), BAD)).drop(
        READABLE_COLUMN
    )
    intake = Intake(feed, run, labelled, evidence=SOURCE_COLUMNS, folder=table_path)
    for step in intake.steps():
        if quarantine_path and BAD in step.arrived:
            malformed = intake.arrivals(step).filter(col("outcome") == BAD)
            StepTable(spark, quarantine_path, QUARANTINE_SCHEMA).put(
                step.number, malformed
            )
    return read_report_table(spark, table_path)


def read_report_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the reports written by ``publish_typed_reports``. Hour filters prune partitions."""
    stored_rows = spark.read.schema(TABLE_SCHEMA).parquet(table_path)
    reports = stored_rows.filter(col("outcome") == COUNTED)
    return reports.select(*FIELDS, "event_time", col("hour").alias("hour_start"))


def summarise_report_table(reports: DataFrame) -> DataFrame:
    """Aggregate a report table by hour and expressway, for reconciliation with its source."""
    return reports.groupBy("hour_start", "xway").agg(
        count("*").alias("n_reports"),
        count_distinct("vid").alias("n_vehicles"),
        F.sum("spd").alias("sum_spd"),
    )


def publish_distinct_reports(
    feed: ReportFeed, run: StreamRun, output_path: str
) -> DataFrame:
    """Deduplicate reports on all eight fields and append the first occurrence of each.

    A duplicate can arrive arbitrarily late, so the history never expires. Duplicates share an event
    time, so new reports are compared only with stored reports in the same hour partitions.
    """
    run.claim(feed.spark, {"distinct": output_path})
    table = StepTable(feed.spark, output_path, REPORT_COLUMNS)
    intake = Intake(
        feed, run, feed.rows().filter(all_not_null("time_s", "vid")).select(*FIELDS)
    )
    for step in intake.steps():
        reports = intake.arrivals(step)
        if step.number > 1:
            reports = reports.unionByName(_load_dedup_candidates(intake, step))
        first_seen = reports.groupBy(*FIELDS).agg(F.min("step").alias("step"))
        table.put(step.number, first_seen.filter(col("step") == step.number))
    return table.read()


def stream_ingest_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the raw lines into a typed report table and return a summary of that table."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(
        publish_typed_reports,
        table_path=f"{folder}/reports",
        quarantine_path=f"{folder}/quarantine",
    )
    return summarise_report_table(
        replay_lines(load(spark, data_dir, "report_lines"), job, folder)
    )


def stream_dedup_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the reports through the streaming deduplication job."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(publish_distinct_reports, output_path=f"{folder}/distinct_reports")
    return replay_reports(load_reports(spark, data_dir), job, folder)


def _load_dedup_candidates(intake: Intake, step: Step) -> DataFrame:
    """Load reports from earlier steps whose ``time_s`` matches a report ingested in ``step``."""
    event_times = checkpoint_to_shared_folder(
        intake.arrivals(step).select("hour", "time_s").distinct()
    )
    bounds = event_times.agg(collect_set("hour"), F.min("time_s"), F.max("time_s"))
    hours, min_time_s, max_time_s = bounds.first()
    earlier_reports = intake.filed().filter(
        (col("step") < step.number)
        & col("hour").isin(hours)
        & col("time_s").between(min_time_s, max_time_s)
    )
    return earlier_reports.join(
        broadcast_if_small(event_times.select("time_s")), "time_s", "left_semi"
    )
