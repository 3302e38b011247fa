"""Tests that larger inputs increase the number of Spark tasks while task size stays bounded."""

import json
from contextlib import contextmanager
from random import Random

import pyarrow.parquet as pq
import pytest

from milepost import catalog
from milepost.plans.ingest.deduplication import dedup_reports, deduplicate
from milepost.plans.ingest.hourly_speeds import (
    HourlySpeedTable,
    upsert_segment_vehicle_speeds,
)
from milepost.session import (
    BLOCK_ROWS,
    TASK_BYTES,
    TASK_ROWS,
    session_settings,
    small_task_settings,
)
from milepost.streaming.alerts import publish_stop_alerts
from milepost.streaming.feeds import ReportFeed
from milepost.streaming.ingest import publish_distinct_reports
from milepost.streaming.runs import StreamRun
from tests.support import (
    Report,
    arrow_table,
    assert_rows_equal,
    run_sql,
    table,
    write_tables,
)

N_REPORTS = 20_000
SMALL_TASK_SETTINGS = {TASK_ROWS.setting: 1000, TASK_BYTES.setting: 16 * 2**10}


@pytest.fixture(scope="module")
def busy_dir(odd, tmp_path_factory):
    """Create a dataset with two hours of synthetic reports in one file with many row groups."""
    randrange = Random(3).randrange
    reports = [
        Report(
            n,
            n // 3,
            randrange(500),
            randrange(101),
            0,
            randrange(5),
            0,
            randrange(15),
            randrange(2),
            0,
            n // 10_000,
        )
        for n in range(N_REPORTS)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("busy"), odd)
    path = f"{data_dir}/position_reports.parquet"
    pq.write_table(arrow_table("position_reports", reports), path, row_group_size=500)
    return data_dir


@contextmanager
def task_metrics(spark, folder):
    """Yield a list that is filled on exit with event log metrics for each task run in the block."""
    sc, jvm, metrics = spark._jsc.sc(), spark._jvm, []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    metrics.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


def run_in_small_tasks(spark, job, data_dir, folder):
    with session_settings(spark, SMALL_TASK_SETTINGS), task_metrics(
        spark, folder
    ) as metrics:
        result_df = job(spark, data_dir)
    return result_df, metrics


def max_rows_buffered(metrics):
    """Return the maximum number of rows any task read from files into a sort, aggregate or join."""
    return max(
        (
            task["Input Metrics"]["Records Read"]
            for task in metrics
            if task["Peak Execution Memory"]
        ),
        default=0,
    )


def max_shuffle_rows_read(metrics):
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in metrics)


def total_shuffle_rows_written(metrics):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in metrics
    )


def total_input_rows(metrics):
    return sum(task["Input Metrics"]["Records Read"] for task in metrics)


def test_reports_are_deduplicated_in_small_tasks(spark, busy_dir, tmp_path):
    result_df, metrics = run_in_small_tasks(spark, dedup_reports, busy_dir, tmp_path)

    assert max_rows_buffered(metrics) <= N_REPORTS / 4
    assert max_shuffle_rows_read(metrics) <= 1200
    assert_rows_equal(
        result_df, run_sql(busy_dir, catalog.get_equivalent_sql(dedup_reports))[1]
    )


def test_hot_key_duplicates_are_pre_aggregated_before_shuffle(spark, tmp_path):
    duplicates = [
        Report(report_id, 0, spd=60 if report_id else None) for report_id in range(5000)
    ]
    reports_df = table(
        spark, "position_reports", [*duplicates, Report(5000, 1), Report(5001, 1)]
    )

    with session_settings(spark, {BLOCK_ROWS.setting: 100}), task_metrics(
        spark, tmp_path
    ) as metrics:
        deduplicated_df = deduplicate(reports_df).select(
            "report_id", "spd", "n_copies", "conflicting"
        )
        assert_rows_equal(
            deduplicated_df, [(0, None, 5000, True), (5000, 60, 2, False)]
        )

    assert max_shuffle_rows_read(metrics) < 1000


def test_deliveries_are_shuffled_once_and_merged_in_small_tasks(
    spark, busy_dir, tmp_path
):
    job = upsert_segment_vehicle_speeds
    result_df, metrics = run_in_small_tasks(spark, job, busy_dir, tmp_path)

    assert total_shuffle_rows_written(metrics) <= N_REPORTS
    assert max_rows_buffered(metrics) <= N_REPORTS / 4
    assert max_shuffle_rows_read(metrics) <= 1200
    assert_rows_equal(result_df, run_sql(busy_dir, catalog.get_equivalent_sql(job))[1])


def test_upsert_avoids_shuffling_existing_rows_and_hot_key_duplicates(spark, tmp_path):
    speed_table = HourlySpeedTable(spark, f"{tmp_path}/speeds")
    initial_reports = [Report(vid, vid, vid) for vid in range(5000)]
    duplicates = [
        Report(n, vid, vid, delivery=1) for vid in (7, 4000) for n in range(1000)
    ]

    with session_settings(spark, SMALL_TASK_SETTINGS):
        speed_table.apply_deliveries(table(spark, "position_reports", initial_reports))
        with task_metrics(spark, tmp_path) as metrics:
            speed_table.apply_deliveries(table(spark, "position_reports", duplicates))

    assert total_shuffle_rows_written(metrics) < 100
    assert_rows_equal(
        speed_table.read().groupBy("n_reports").count(), [(1, 4998), (1001, 2)]
    )


def test_stop_alerts_scan_reports_only_for_staging_probing_and_tracking(
    spark, tmp_path
):
    feed = ReportFeed(spark, f"{tmp_path}/in")
    run = StreamRun(f"{tmp_path}/checkpoint", close=True)
    reports = [Report(n, n, vid=n % 10) for n in range(5000)]
    table(spark, "position_reports", reports).write.parquet(feed.folder)

    with task_metrics(spark, tmp_path) as metrics:
        alerts_df = publish_stop_alerts(feed, run, f"{tmp_path}/out")

    assert total_input_rows(metrics) <= 3 * len(reports)
    assert_rows_equal(
        alerts_df.select("vid", "since_s", "alert_s"),
        [(n, n, n + 30) for n in range(10)],
    )


def test_streaming_deduplication_scans_event_times_once_and_prunes_files_by_time(
    spark, tmp_path
):
    feed = ReportFeed(spark, f"{tmp_path}/in")
    run = StreamRun(f"{tmp_path}/checkpoint")

    def measure_reads_per_report(event_times):
        reports_df = table(
            spark,
            "position_reports",
            [Report(time_s, time_s) for time_s in event_times],
        )
        reports_df.write.mode("append").parquet(feed.folder)
        log_dir = tmp_path / f"log_{event_times.start}"
        log_dir.mkdir()
        with task_metrics(spark, log_dir) as metrics:
            deduplicated_df = publish_distinct_reports(feed, run, f"{tmp_path}/out")
        assert deduplicated_df.count() == event_times.stop
        return total_input_rows(metrics) / len(event_times)

    assert measure_reads_per_report(range(1000)) == 2
    assert measure_reads_per_report(range(1000, 2000)) == 3


@pytest.mark.parametrize(
    ("given", "used"), [("4096", 4096), ("1MB", 2**20), ("1g", 8 * 2**20)]
)
def test_max_partition_bytes_is_capped_but_never_increased(spark, given, used):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(spark, {conf_key: given}):
        assert small_task_settings(spark)[conf_key] == used


def test_tolling_runs_in_small_tasks(spark, busy_dir, tmp_path):
    job = catalog.jobs()["stream_congestion_tolling"]
    result_df, metrics = run_in_small_tasks(spark, job, busy_dir, tmp_path)

    assert max_rows_buffered(metrics) <= N_REPORTS / 4
    assert_rows_equal(result_df, job(spark, busy_dir).collect())
