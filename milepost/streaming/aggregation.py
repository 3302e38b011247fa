"""Stateful windowed aggregation, with windows closed by feed watermarks or allowed lateness.

Spark advances its watermark only from input rows, so each run writes the feed's watermarks as
control rows to its own folder, which the stream reads as a second source.
"""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from milepost.functions.arithmetic import wide
from milepost.functions.event_time import MID_SECOND_MS, STREAM_TIME_COL, to_stream_time
from milepost.sources import files
from milepost.sources.journal import Journal
from milepost.streaming.feeds import END_OF_TIME_S, ReportFeed
from milepost.streaming.runs import Sink, StreamRun

logger = logging.getLogger(__name__)

WATERMARK_COLUMN = "complete_before_s"


@dataclass(frozen=True)
class Clock:
    """A run's event-time watermark and its count of late reports."""

    closed_before_s: int = -END_OF_TIME_S
    n_late: int = 0

    @classmethod
    def of(cls, spark: SparkSession, run: StreamRun) -> "Clock":
        return cls(**_clock_journal(spark, run).last(default={}))


def append_closed_windows(
    feed: ReportFeed,
    run: StreamRun,
    output_path: str,
    wanted: Column,
    aggregate: Callable[[DataFrame], DataFrame],
    close_interval_s: int,
    parameters: Mapping[str, int] | None = None,
) -> DataFrame:
    """Aggregate the reports matching ``wanted`` and append each window once, when it closes.

    Reports that arrive after their window has closed are counted in the run's ``Clock``, and a
    warning is logged. Returns all windows written so far.
    """
    spark = feed.spark
    watermarks_folder = f"{run.checkpoint_dir}/marks"
    run.claim(spark, {"windows": output_path}, parameters)
    files.make_folder(spark, watermarks_folder)

    def process_available(max_watermark_s: int) -> Sink:
        clock = Clock.of(spark, run)
        watermarks_df = spark.readStream.schema(f"{WATERMARK_COLUMN} bigint").json(
            watermarks_folder
        )
        input_df = feed.rows().filter(wanted)
        input_df = input_df.unionByName(
            watermarks_df.filter(col(WATERMARK_COLUMN) <= max_watermark_s),
            allowMissingColumns=True,
        )
        late_before_s = clock.closed_before_s // close_interval_s * close_interval_s
        reports_df = _apply_watermark(input_df, feed.lateness_s, late_before_s)
        sink = Sink("windows", aggregate(reports_df), output_path)
        batch_metrics = [
            progress.observedMetrics.get("feed") for progress in run.catch_up(sink)
        ]

        watermark_candidates = [clock.closed_before_s, max_watermark_s]
        if feed.lateness_s is not None:
            watermark_candidates += [
                metrics.newest_s - feed.lateness_s
                for metrics in batch_metrics
                if metrics
            ]
        if n_late := sum(metrics.n_late for metrics in batch_metrics if metrics):
            logger.warning("%d reports came too late for %s", n_late, output_path)
        if (
            updated_clock := Clock(max(watermark_candidates), clock.n_late + n_late)
        ) != clock:
            _clock_journal(spark, run).append(asdict(updated_clock))
        return sink

    for watermark_s in run.cycles(feed):
        if watermark_s > (closed_before_s := Clock.of(spark, run).closed_before_s):
            # An unbounded micro-batch reads a watermark together with all the files it covers.
            # Rate-limited micro-batches may not, so drain the backlog first.
            if feed.files_per_batch is not None:
                process_available(closed_before_s)
            files.publish(
                spark,
                watermarks_folder,
                uuid4().hex,
                json.dumps({WATERMARK_COLUMN: watermark_s}).encode(),
            )
        sink = process_available(watermark_s)
    return sink.read()


def _apply_watermark(
    df: DataFrame, lateness_s: int | None, late_before_s: int
) -> DataFrame:
    """Advance Spark's watermark using the control rows in ``df``, then filter them out."""
    delay_s = END_OF_TIME_S if lateness_s is None else lateness_s
    time_s = coalesce(col(WATERMARK_COLUMN) + delay_s, "time_s")
    # observe() blocks predicate pushdown, so no filter drops control rows before withWatermark().
    return (
        df.withColumn(STREAM_TIME_COL, to_stream_time(time_s))
        .withWatermark(
            STREAM_TIME_COL, f"{delay_s * 1000 + MID_SECOND_MS} milliseconds"
        )
        .observe(
            "feed",
            count_if(wide("time_s") < late_before_s).alias("n_late"),
            coalesce(F.max("time_s"), wide(-END_OF_TIME_S)).alias("newest_s"),
        )
        .filter(col(WATERMARK_COLUMN).isNull())
        .drop(WATERMARK_COLUMN)
    )


def _clock_journal(spark: SparkSession, run: StreamRun) -> Journal:
    return Journal(spark, f"{run.checkpoint_dir}/clock")
