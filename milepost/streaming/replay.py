"""Backfill by replaying an entire stored table through an unmodified streaming job.

The table is staged once, partitioned by ``wave``, and moved into the job's feed one batch at a
time. The job processes each batch and stops, so its state stays small and every batch resumes from
the checkpoint. The staged batches, feed and checkpoint are stored in ``<folder>/replay``, so an
interrupted replay resumes when it is called again with the same folder.
"""

from collections.abc import Callable
from dataclasses import replace
from math import ceil, inf
from typing import TypeVar

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    substring_index,
    zeroifnull,
)

from milepost.functions.arithmetic import wide
from milepost.functions.fields import FIELD_SEPARATOR, parse_int
from milepost.session import (
    SHUFFLE_PARTITIONS,
    session_settings,
    shuffle_partitions,
    small_task_settings,
    choose_partition_count,
)
from milepost.sources import files
from milepost.sources.lines import LINE_COLUMN
from milepost.streaming.feeds import END_OF_TIME_S, Feed, ReportFeed, TextFeed
from milepost.streaming.runs import StreamRun

Result = TypeVar("Result")

NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
# Row limit per state partition, above which the replay is split into more batches.
MAX_PARTITION_ROWS = 1_000_000
MIN_REPLAY_BATCHES = 2


def replay_lines(
    lines: DataFrame, job: Callable[[TextFeed, StreamRun], Result], folder: str
) -> Result:
    """Replay raw lines as text files in event-time order, so none is late, then end the input."""
    feed = TextFeed(lines.sparkSession, f"{folder}/replay/feed")
    batched_rows = _assign_time_batches(
        lines.select(LINE_COLUMN),
        parse_int(substring_index(LINE_COLUMN, FIELD_SEPARATOR, 1)),
    )
    return _replay(batched_rows, feed, job, folder, mark=True, close=True)


def replay_line_deliveries(
    lines: DataFrame,
    job: Callable[[TextFeed, StreamRun], Result],
    folder: str,
    lateness_s: int | None = None,
) -> Result:
    """Replay raw lines in arrival order, one delivery per batch, then end the input."""
    feed = TextFeed(lines.sparkSession, f"{folder}/replay/feed", lateness_s)
    batched_rows = lines.select(LINE_COLUMN, col("delivery").alias("wave"))
    return _replay(batched_rows, feed, job, folder, mark=False, close=True)


def replay_reports(
    reports: DataFrame,
    job: Callable[[ReportFeed, StreamRun], Result],
    folder: str,
    lateness_s: int | None = None,
    close: bool = True,
) -> Result:
    """Replay typed reports in event-time order, so none is late.

    Without ``lateness_s``, a completeness marker advances the watermark after each batch. With it,
    the watermark is derived only from the reports' event times.
    """
    feed = ReportFeed(reports.sparkSession, f"{folder}/replay/feed", lateness_s)
    batched_rows = _assign_time_batches(reports, col("time_s"))
    return _replay(
        batched_rows, feed, job, folder, mark=lateness_s is None, close=close
    )


def replay_deliveries(
    reports: DataFrame,
    job: Callable[[ReportFeed, StreamRun], Result],
    folder: str,
    lateness_s: int | None = None,
) -> Result:
    """Replay typed reports in arrival order, one delivery per batch, then end the input."""
    feed = ReportFeed(reports.sparkSession, f"{folder}/replay/feed", lateness_s)
    batched_rows = reports.withColumn("wave", col("delivery"))
    return _replay(batched_rows, feed, job, folder, mark=False, close=True)


def _assign_time_batches(rows: DataFrame, time_s: Column) -> DataFrame:
    """Bucket rows by time into similar-sized batches, with ``wave`` as the exclusive end time."""
    rows_per_batch = MAX_PARTITION_ROWS * shuffle_partitions(rows.sparkSession)
    n_batches = max(MIN_REPLAY_BATCHES, ceil(rows.count() / rows_per_batch))
    quantiles = [index / n_batches for index in range(1, n_batches)]
    boundaries = sorted(
        set(
            rows.agg(percentile_approx(time_s, quantiles, 10 * n_batches)).first()[0]
            or [0]
        )
    )
    bucketed = Bucketizer(
        splits=[-inf, *boundaries, inf], inputCol="at", outputCol="wave"
    ).transform(rows.withColumn("at", zeroifnull(time_s)))
    return bucketed.withColumn(
        "wave", lit([*boundaries, END_OF_TIME_S])[wide("wave")]
    ).drop("at")


def _replay(
    rows: DataFrame,
    feed: Feed,
    job: Callable[..., Result],
    folder: str,
    mark: bool,
    close: bool,
) -> Result:
    spark = feed.spark
    staging_dir = f"{folder}/replay/waves"
    if not files.exists(spark, staging_dir):
        files.make_folder(spark, feed.folder)
        writer = rows.write.partitionBy("wave").format(feed.file_format)
        with session_settings(spark, small_task_settings(spark)):
            files.publish_folder(spark, staging_dir, writer.save)
    batch_ids = files.list_partitions(spark, staging_dir, "wave")

    n_rows = rows.count()
    stream_partitions = choose_partition_count(spark, n_rows // max(len(batch_ids), 1))
    settings = {SHUFFLE_PARTITIONS: stream_partitions, NO_DATA_BATCHES_SETTING: "true"}
    run = StreamRun(f"{folder}/replay/checkpoint", settings=settings)
    # A job's batch step processes whole windows, and one window may span many replay batches.
    step_partitions = max(shuffle_partitions(spark), ceil(n_rows / MAX_PARTITION_ROWS))
    with session_settings(
        spark, {**small_task_settings(spark), SHUFFLE_PARTITIONS: step_partitions}
    ):
        for batch_id in batch_ids:
            if files.list_names(spark, feed.folder):
                # Skip the no-data micro-batch: this batch will emit what the previous one closes.
                job(feed, run.with_settings({NO_DATA_BATCHES_SETTING: "false"}))
            files.move(
                spark,
                f"{staging_dir}/wave={batch_id}",
                f"{feed.folder}/wave_{batch_id}",
            )
            if mark and batch_id < END_OF_TIME_S:
                feed.mark(batch_id)
        return job(feed, replace(run, close=close))
