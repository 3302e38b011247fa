"""Tests for when streaming jobs emit output, and for failures, restarts and out-of-order input."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from random import Random
from time import sleep
from unittest.mock import DEFAULT, Mock, patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from milepost.catalog import get_equivalent_sql
from milepost.plans.core.exit_lane import run_exit_lane_job
from milepost.plans.core.speeding import SpeedingRule
from milepost.plans.journeys.profiles import DrivingProfile
from milepost.reports import all_not_null
from milepost.session import SHUFFLE_PARTITIONS, session_settings
from milepost.sources import files
from milepost.streaming import (
    alerts,
    core_jobs,
    ingest,
    positions,
    ramps,
    watermarks,
    windows,
)
from milepost.streaming.aggregation import Clock
from milepost.streaming.custom_windows import publish_per_window
from milepost.streaming.feeds import ReportFeed, TextFeed
from milepost.streaming.intake import DEFAULT_JOB, Intake, read_late_rows
from milepost.streaming.runs import StreamRun
from tests import worked_example as example
from tests.support import (
    INT_MAX,
    INT_MIN,
    Report,
    arrow_table,
    assert_rows_equal,
    read_output_lines,
    run_sql,
    write_lines,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {SHUFFLE_PARTITIONS: 2}):
        yield


@pytest.fixture
def run(tmp_path):
    return StreamRun(f"{tmp_path}/checkpoint")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return f"{tmp_path}/in"


@pytest.fixture
def out(tmp_path):
    return f"{tmp_path}/out"


def write_to_feed(feed, rows):
    path = Path(feed.folder, f"_{uuid4().hex}")
    if isinstance(feed, TextFeed):
        write_lines(path, rows)
    else:
        pq.write_table(arrow_table("position_reports", rows), path)
    path.rename(path.with_name(path.name[1:]))


def test_core_jobs_publish_each_window_once_across_restarts(
    spark, inbox, run, tmp_path
):
    feed = TextFeed(spark, inbox)
    output_names = ("exits", "speeders", "speeds", "fastest")
    exits_dir, speeders_dir, speeds_dir, max_speeds_dir = (
        f"{tmp_path}/{name}" for name in output_names
    )
    exits_run = StreamRun(f"{exits_dir}_progress")
    speeders_run = StreamRun(f"{speeders_dir}_progress")

    def run_jobs():
        core_jobs.publish_exit_counts(feed, exits_run, exits_dir)
        core_jobs.publish_speeding_report(
            feed, speeders_run, example.SPEEDING_RULE, speeders_dir
        )
        core_jobs.publish_segment_speeds(
            feed, run, example.TARGET_SEGMENT, speeds_dir, max_speeds_dir
        )
        return [sorted(read_output_lines(tmp_path / name)) for name in output_names]

    write_to_feed(feed, example.INPUT_LINES[1::2])
    assert run_jobs() == [[], [], [], []]

    write_to_feed(feed, example.INPUT_LINES[::2])
    feed.mark(3600)
    assert [len(lines) for lines in run_jobs()] == [2, 3, 5, 2]

    feed.close()
    assert run_jobs() == [
        example.EXPECTED_EXIT_COUNTS,
        example.EXPECTED_SPEEDERS,
        example.EXPECTED_SPEEDS,
        example.EXPECTED_MAX_SPEEDS,
    ]
    assert run_exit_lane_job(spark, inbox).count() == 3


def test_malformed_line_fails_stream_until_quarantine_is_configured(
    spark, inbox, run, out, tmp_path
):
    feed = TextFeed(spark, inbox)
    write_to_feed(feed, [*example.INPUT_LINES, example.MALFORMED_LINE])
    feed.close()

    with pytest.raises(Exception, match="unreadable report line"):
        core_jobs.publish_exit_counts(feed, run, out)
    assert not spark.streams.active
    core_jobs.publish_exit_counts(feed, run, out, f"{tmp_path}/bad")

    assert sorted(read_output_lines(out)) == example.EXPECTED_EXIT_COUNTS
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bad").select("raw_line"),
        [(example.MALFORMED_LINE,)],
    )


def test_ingest_keeps_duplicate_and_late_lines(spark, inbox, run, out, tmp_path):
    feed = TextFeed(spark, inbox)
    for _ in range(2):
        write_to_feed(feed, [*example.INPUT_LINES, example.MALFORMED_LINE])
        feed.close()
        ingested_df = ingest.publish_typed_reports(feed, run, out, f"{tmp_path}/bad")

    assert ingested_df.count() == 2 * len(example.INPUT_LINES)
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 2


def test_ingest_reads_each_line_once_despite_failure_before_quarantine_write(
    spark, inbox, run, out, tmp_path
):
    feed = TextFeed(spark, inbox)
    quarantine_dir = f"{tmp_path}/bad"
    progress = []
    original_catch_up = StreamRun.catch_up

    with patch.object(
        StreamRun, "catch_up", lambda *args: progress.extend(original_catch_up(*args))
    ):
        assert ingest.publish_typed_reports(feed, run, out, quarantine_dir).isEmpty()
        write_to_feed(feed, [*example.INPUT_LINES, example.MALFORMED_LINE])
        with patch.object(files, "publish_folder", side_effect=OSError), pytest.raises(
            OSError
        ):
            ingest.publish_typed_reports(feed, run, out, quarantine_dir)
        write_to_feed(feed, [""])
        ingest.publish_typed_reports(feed, run, out, quarantine_dir)

    assert sum(batch.numInputRows for batch in progress) == len(example.INPUT_LINES) + 2
    assert ingest.read_report_table(spark, out).count() == len(example.INPUT_LINES)
    assert_rows_equal(
        spark.read.parquet(quarantine_dir).select("raw_line"),
        [(example.MALFORMED_LINE,), ("",)],
    )


def test_rejects_output_of_another_run_and_changed_parameters(
    spark, inbox, run, out, tmp_path
):
    feed = TextFeed(spark, inbox)
    write_to_feed(feed, example.INPUT_LINES)
    core_jobs.publish_speeding_report(feed, run, example.SPEEDING_RULE, out)

    with pytest.raises(FileExistsError):
        core_jobs.publish_speeding_report(
            feed, StreamRun(f"{tmp_path}/new"), example.SPEEDING_RULE, out
        )
    with pytest.raises(ValueError, match="belongs to a run with"):
        core_jobs.publish_speeding_report(feed, run, SpeedingRule(60, 90, 10, 12), out)


def test_late_report_is_dropped_only_after_its_hourly_window_closes(
    spark, inbox, run, out
):
    feed = ReportFeed(spark, inbox, lateness_s=100)

    def process_reports(*event_times, lane=4):
        write_to_feed(feed, [Report(0, time_s, lane=lane) for time_s in event_times])
        return watermarks.publish_hourly_counts(feed, run, out)

    assert_rows_equal(process_reports(-5, 10, 3699), [(-3600, 0, -5, 1)])
    assert process_reports(99_999, lane=1).count() == 1
    assert process_reports(3700, 5).count() == 2
    process_reports(1, 3600)
    feed.close()
    assert_rows_equal(
        process_reports(), [(-3600, 0, -5, 1), (0, 0, 5, 2), (3600, 0, 3600, 3)]
    )
    assert Clock.of(spark, run).n_late == 1
    process_reports(7200, 7201)
    assert Clock.of(spark, run).n_late == 3


def test_session_window_stays_open_until_watermark_passes_gap(spark, inbox, run, out):
    feed = ReportFeed(spark, inbox)
    write_to_feed(feed, [Report(1, 0)])
    feed.mark(300)
    assert windows.publish_sessions(feed, run, out).isEmpty()

    write_to_feed(feed, [Report(2, 300, spd=63)])
    feed.mark(601)
    assert_rows_equal(
        windows.publish_sessions(feed, run, out), [(1, 0, 300, 2, 61, 63)]
    )


def test_stop_alert_is_emitted_once_when_watermark_passes_fourth_report(
    spark, inbox, run, out
):
    feed = ReportFeed(spark, inbox)

    def process_reports(*event_times):
        write_to_feed(
            feed,
            [Report(report_id, time_s) for report_id, time_s in enumerate(event_times)],
        )
        feed.mark(event_times[-1] + 1)
        return alerts.publish_stop_alerts(feed, run, out).select("since_s", "alert_s")

    assert process_reports(0, 30, 30, 60).isEmpty()
    assert_rows_equal(process_reports(61), [(0, 61)])
    assert_rows_equal(process_reports(90, 120, 150, 180), [(0, 61)])


def test_late_report_is_quarantined_without_affecting_stop_alerts(
    spark, inbox, run, out
):
    feed = ReportFeed(spark, inbox)
    write_to_feed(feed, [Report(1, 0), Report(2, 30), Report(3, 60)])
    feed.mark(90)
    alerts.publish_stop_alerts(feed, run, out)

    write_to_feed(feed, [Report(4, 89, pos=1), Report(5, 90)])
    feed.close()

    assert_rows_equal(
        alerts.publish_stop_alerts(feed, run, out).select("since_s", "alert_s"),
        [(0, 90)],
    )
    assert_rows_equal(
        read_late_rows(spark, run).select("report_id", "time_s"), [(4, 89)]
    )


@pytest.mark.parametrize(
    "marks", [(), (3598, 3599, 3601)], ids=["one_step", "four_steps"]
)
def test_stops_span_hours_and_steps_despite_duplicate_and_incomplete_reports(
    spark, inbox, run, out, marks
):
    feed = ReportFeed(spark, inbox)
    positions_by_vid = {
        1: "1111111111111",
        2: "1233334555566",
        3: "1112223334445",
        4: "1212111121212",
    }
    reports = [
        Report(5, time_s, vid, pos=int(pos))
        for vid, trajectory in positions_by_vid.items()
        for time_s, pos in enumerate(trajectory, 3595)
    ]
    reports += [report._replace(report_id=6, pos=9) for report in reports] + reports
    reports += [Report(1, 3599, 2, spd=None), Report(2, None, 2), Report(3, 3599, None)]
    reports += [Report(7, hour * 3600, 5, pos=1) for hour in range(-2, 3)]
    write_to_feed(feed, reports)

    for watermark_s in marks:
        feed.mark(watermark_s)
        alerts.publish_stop_alerts(feed, run, out)
    alerts_df = alerts.publish_stop_alerts(feed, replace(run, close=True), out)

    expected = [(1, 3595, 3598), (2, 3597, 3600), (2, 3602, 3605), (4, 3599, 3602)]
    assert_rows_equal(
        alerts_df.select("vid", "since_s", "alert_s"), [*expected, (5, -7200, 3600)]
    )


def test_step_counts_all_micro_batches_including_those_staged_before_failure(
    spark, inbox, run
):
    feed = ReportFeed(spark, inbox, lateness_s=10, files_per_batch=1)

    def process_reports(*event_times):
        for time_s in event_times:
            write_to_feed(feed, [Report(0, time_s)])
        steps = Intake(
            feed, run, feed.rows().filter(all_not_null("time_s")), window_s=1
        ).steps()
        return [(step.arrived, step.span(DEFAULT_JOB).until_s) for step in steps]

    assert process_reports() == process_reports(None) == []
    assert process_reports(100, None, 50) == [({"counted": 2}, 90)]
    with patch.object(files, "publish", side_effect=OSError), pytest.raises(OSError):
        process_reports(300, 20)
    assert process_reports(200) == [({"counted": 2, "late": 1}, 290)]
    assert process_reports() == []


def test_deduplication_handles_nulls_and_extreme_event_times(
    spark, inbox, run, out, any_limits
):
    feed = ReportFeed(spark, inbox)
    originals = [
        Report(1, INT_MIN),
        Report(2, -1, spd=None),
        Report(3, 5),
        Report(4, INT_MAX),
    ]
    near_duplicates = [Report(5, -1), Report(6, 5, pos=None), Report(7, 6)]
    null_key_reports = [Report(8, None), Report(9, 5, vid=None)]
    duplicates = [report._replace(report_id=10, delivery=1) for report in originals]

    for reports in (
        null_key_reports,
        originals + originals,
        duplicates[1:2],
        [],
        duplicates + near_duplicates + null_key_reports,
        near_duplicates,
    ):
        write_to_feed(feed, reports)
        deduplicated_df = ingest.publish_distinct_reports(feed, run, out)

    assert_rows_equal(
        deduplicated_df, [report[1:9] for report in originals + near_duplicates]
    )


def test_ramp_entry_matches_exit_within_one_hour_inclusive(spark, inbox, run, out):
    feed = ReportFeed(spark, inbox)

    def publish_matches():
        return ramps.publish_ramp_matches(feed, run, out).select("entry_id", "exit_s")

    write_to_feed(feed, [Report(1, -1, lane=0), Report(2, 0, lane=0)])
    feed.mark(3600)
    assert_rows_equal(publish_matches(), [(1, None)])

    write_to_feed(feed, [Report(3, 3600, lane=4), Report(4, 3600, lane=0)])
    feed.mark(3601)
    assert_rows_equal(publish_matches(), [(1, None), (2, 3600)])


def test_custom_window_is_published_once_when_watermark_closes_it(
    spark, inbox, run, out
):
    feed = ReportFeed(spark, inbox)

    def publish_profiles():
        profiles_df = publish_per_window(
            feed, run, out, all_not_null("spd"), ["vid"], 100, DrivingProfile()
        )
        return profiles_df.select("window_start", "n_reports", "max_drop")

    write_to_feed(feed, [Report(1, 99, spd=20), Report(2, 100)])
    feed.mark(99)
    assert publish_profiles().isEmpty()

    write_to_feed(feed, [Report(3, 99, spd=5)])
    feed.mark(100)
    assert_rows_equal(publish_profiles(), [(0, 2, 15)])

    write_to_feed(feed, [Report(4, 0, spd=90)])
    feed.close()
    assert_rows_equal(publish_profiles(), [(0, 2, 15), (100, 1, 0)])


@pytest.mark.parametrize(
    ("job", "replayed"),
    [
        (ingest.publish_distinct_reports, ingest.stream_dedup_reports),
        (windows.publish_sliding_speeds, windows.stream_sliding_speeds),
        (windows.publish_sessions, windows.stream_vehicle_sessions),
        (positions.keep_positions, positions.stream_latest_positions),
        (ramps.publish_ramp_matches, ramps.stream_entry_exit_match),
        (alerts.publish_stop_alerts, alerts.stream_stopped_vehicle_alerts),
    ],
)
def test_result_matches_sql_after_out_of_order_input_and_crash_recovery(
    spark, odd, odd_dir, inbox, run, out, tmp_path, job, replayed
):
    feed = ReportFeed(spark, inbox)
    reports = Random(6).sample(odd["position_reports"], len(odd["position_reports"]))
    write_to_feed(feed, reports[::2])
    job(feed, run, out)
    write_to_feed(feed, [r for r in reports[1::2] if (r.time_s or 0) < 3700])
    feed.mark(3700)
    job(feed, run, out)

    # Simulate a crash after the last micro-batch and step were written but before they committed.
    resumed_run = StreamRun(shutil.copytree(run.checkpoint_dir, f"{tmp_path}/crashed"))
    for commit_glob in ("*/commits/[0-9]", "steps/done/*.json"):
        for last_commit in sorted(Path(resumed_run.checkpoint_dir).glob(commit_glob))[
            -1:
        ]:
            for path in last_commit.parent.glob(f"*{last_commit.name}*"):
                path.unlink()
    write_to_feed(feed, [r for r in reports[1::2] if (r.time_s or 0) >= 3700])
    feed.close()
    with session_settings(spark, {SHUFFLE_PARTITIONS: 3}):
        result_df = job(feed, resumed_run, out)

    assert_rows_equal(result_df, run_sql(odd_dir, get_equivalent_sql(replayed))[1])


def test_polling_job_picks_up_new_files_until_feed_is_closed(
    spark, inbox, out, tmp_path
):
    feed = TextFeed(spark, inbox)
    write_to_feed(feed, example.INPUT_LINES[::2])
    polling_run = StreamRun(f"{tmp_path}/checkpoint", poll_s=1)

    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(core_jobs.publish_exit_counts, feed, polling_run, out)
        try:
            while (
                not Path(polling_run.checkpoint_dir, "steps", "done").exists()
                and not future.done()
            ):
                sleep(0.2)
            write_to_feed(feed, example.INPUT_LINES[1::2])
        finally:
            feed.close()

    assert future.result().count() == len(example.EXPECTED_EXIT_COUNTS)
    assert sorted(read_output_lines(out)) == example.EXPECTED_EXIT_COUNTS


@pytest.mark.parametrize("files_per_batch", [None, 1, 2])
@pytest.mark.parametrize("feed_type", [TextFeed, ReportFeed])
def test_watermark_is_applied_only_after_preceding_files_are_read(
    spark, inbox, run, out, feed_type, files_per_batch
):
    feed = feed_type(spark, inbox, files_per_batch=files_per_batch)
    is_text = feed_type is TextFeed
    for i in range(12):
        write_to_feed(feed, [f"{i},1,60,0,4" if is_text else Report(i, i, lane=4)])
    feed.close()
    for path in Path(inbox).rglob("*"):
        os.utime(path, (1_700_000_000, 1_700_000_000))

    job = core_jobs.publish_exit_counts if is_text else watermarks.publish_hourly_counts
    assert_rows_equal(job(feed, run, out).select("n_reports"), [(12,)])


def test_each_line_is_read_once_and_included_in_outcome_counts(
    spark, inbox, run, tmp_path
):
    feed = TextFeed(spark, inbox, lateness_s=0)
    exits_dir, speeders_dir, speeds_dir, max_speeds_dir, quarantine_dir, counts_dir = (
        f"{tmp_path}/{n}" for n in range(6)
    )
    jobs = [
        core_jobs.exit_lane_job(exits_dir),
        core_jobs.speeding_job(example.SPEEDING_RULE, speeders_dir),
        core_jobs.segment_job(example.TARGET_SEGMENT, speeds_dir, max_speeds_dir),
    ]
    late_exit_line = "3599,x,60,0,4"
    progress = []
    original_catch_up = StreamRun.catch_up

    with patch.object(
        StreamRun, "catch_up", lambda *args: progress.extend(original_catch_up(*args))
    ):
        write_lines(Path(inbox, "delivery_1", "a"), example.INPUT_LINES)
        core_jobs.publish_jobs(feed, run, jobs, quarantine_dir, counts_dir)
        write_lines(Path(inbox, "delivery_2", "a"), [late_exit_line])
        core_jobs.publish_jobs(
            feed, replace(run, close=True), jobs, quarantine_dir, counts_dir
        )

    assert sum(batch.numInputRows for batch in progress) == len(example.INPUT_LINES) + 1
    published = [
        sorted(read_output_lines(path))
        for path in (exits_dir, speeders_dir, speeds_dir, max_speeds_dir)
    ]
    assert published == [
        example.EXPECTED_EXIT_COUNTS,
        example.EXPECTED_SPEEDERS,
        example.EXPECTED_SPEEDS,
        example.EXPECTED_MAX_SPEEDS,
    ]
    outcomes = [("exit_lane", "late"), ("speeding", "bad"), ("segment", "bad")]
    assert_rows_equal(
        spark.read.parquet(quarantine_dir).select("job", "outcome", "raw_line"),
        [(*outcome, late_exit_line) for outcome in outcomes],
    )
    assert_rows_equal(
        core_jobs.read_outcome_counts(spark, counts_dir),
        [
            (1, "exit_lane", 0, 10, 0, 6),
            (1, "speeding", 0, 5, 0, 11),
            (1, "segment", 0, 6, 0, 10),
            (2, "exit_lane", 0, 0, 1, 0),
            (2, "speeding", 1, 0, 0, 0),
            (2, "segment", 1, 0, 0, 0),
        ],
    )


def test_output_is_exactly_once_when_interrupted_between_two_sinks(
    spark, inbox, run, tmp_path
):
    feed = TextFeed(spark, inbox)
    output_dirs = (f"{tmp_path}/speeds", f"{tmp_path}/fastest")
    write_to_feed(feed, example.INPUT_LINES[:-2])
    feed.mark(3600)
    mock_publish = Mock(
        wraps=files.publish_folder, side_effect=[DEFAULT, KeyboardInterrupt]
    )
    with patch.object(files, "publish_folder", mock_publish), pytest.raises(
        KeyboardInterrupt
    ):
        core_jobs.publish_segment_speeds(
            feed, run, example.TARGET_SEGMENT, *output_dirs
        )

    write_to_feed(feed, example.INPUT_LINES[-2:])
    core_jobs.publish_segment_speeds(
        feed, replace(run, close=True), example.TARGET_SEGMENT, *output_dirs
    )

    assert [sorted(read_output_lines(path)) for path in output_dirs] == [
        example.EXPECTED_SPEEDS,
        example.EXPECTED_MAX_SPEEDS,
    ]


def count_stored_rows(directory):
    """Count the rows in all Parquet part files under ``directory``, including obsolete files."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )


@pytest.mark.parametrize("marked", [False, True], ids=["waiting", "settled"])
def test_small_batch_does_not_rewrite_large_backlog(
    spark, inbox, run, out, tmp_path, marked
):
    feed = ReportFeed(spark, inbox)

    def process_reports(n_vehicles, time_s):
        write_to_feed(
            feed, [Report(time_s + vid, time_s, vid) for vid in range(n_vehicles)]
        )
        if marked:
            feed.mark(time_s + 1)
        alerts.publish_stop_alerts(feed, run, out)
        return count_stored_rows(tmp_path)

    n_backlog_rows = process_reports(50_000, 0)
    assert process_reports(200, 100_000) - n_backlog_rows == (400 if marked else 200)


def test_upsert_writes_only_updated_vehicles(spark, inbox, run, out):
    feed = ReportFeed(spark, inbox)
    for time_s, n_vehicles in ((0, 5000), (9000, 20)):
        write_to_feed(
            feed, [Report(time_s + vid, time_s, vid) for vid in range(n_vehicles)]
        )
        positions_df = positions.keep_positions(feed, run, out)

    assert count_stored_rows(out) == 5020
    assert_rows_equal(
        positions_df.groupBy("time_s", "n_reports").count(),
        [(0, 1, 4980), (9000, 2, 20)],
    )


def test_interrupted_replay_resumes_from_checkpoint(spark, odd_dir, tmp_path):
    expected = run_sql(odd_dir, get_equivalent_sql(watermarks.late_data_drop))[1]
    side_effects = [DEFAULT, DEFAULT, KeyboardInterrupt]
    mock_job = Mock(wraps=watermarks.publish_hourly_counts, side_effect=side_effects)

    with patch.object(watermarks, "publish_hourly_counts", mock_job), pytest.raises(
        KeyboardInterrupt
    ):
        watermarks.late_data_drop(spark, odd_dir, str(tmp_path))

    for _ in range(2):
        assert_rows_equal(
            watermarks.late_data_drop(spark, odd_dir, str(tmp_path)), expected
        )


def test_replay_preserves_spark_session_config(spark, odd_dir):
    original_conf = spark.conf.getAll
    watermarks.event_time_watermark(spark, odd_dir)
    assert spark.conf.getAll == original_conf
