"""Test that stored tables load idempotently, recover from failures, and never lose data."""

import os
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from milepost.plans.enforcement.zones import zone_speeding_reports
from milepost.plans.ingest.corrections import ReportTable
from milepost.plans.ingest.hourly_speeds import HourlySpeedTable
from milepost.plans.ingest.parsing import ingest_lines, typed_reports
from milepost.plans.ingest.replay_files import read_replay_files, write_replay_files
from milepost.reports import FIELDS
from milepost.session import TASK_ROWS, session_settings
from milepost.sources import files
from milepost.sources.journal import Journal
from milepost.sources.lines import read_lines
from milepost.sources.scratch import (
    SHARED_FOLDER_SETTING,
    make_scratch_folder,
    get_shared_folder,
)
from milepost.sources.step_tables import KeyedTable
from milepost.sources.tables import load, load_reports
from tests.support import (
    INT_MAX,
    Report,
    assert_rows_equal,
    read_output_lines,
    collect_rows,
    run_on_views,
    table,
)

# Synthetic input: three valid lines from different hours and two malformed lines.
LINES = [
    (1, "a", 0, "-1,1,60,0,1,0,5"),
    (2, "a", 0, " broken\t"),
    (3, "a", 0, "10,1,60,0,1,0,5,9"),
    (4, "b", 1, ""),
    (5, "b", 1, "3600,1,60,0,1,0,5,9"),
]


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopping_before_commit(after_commits=0):
    """Simulate a worst-case failure: after the data is written but before it is committed."""
    original_publish = files.publish
    allowed_commits = iter(range(after_commits))

    def publish_or_fail(*args):
        if next(allowed_commits, None) is None:
            raise SimulatedFailure
        original_publish(*args)

    with patch.object(files, "publish", publish_or_fail), pytest.raises(
        SimulatedFailure
    ):
        yield


def test_overlapping_loads_do_not_create_duplicates(spark, tmp_path):
    for lines in (LINES[:3], LINES, [], LINES):
        df = table(spark, "report_lines", lines)
        stored = ingest_lines(df, f"{tmp_path}/reports", f"{tmp_path}/bad")

    valid_rows = [(1, -1, None), (3, 10, 9), (5, 3600, 9)]
    assert_rows_equal(stored.select("line_id", "time_s", "pos"), valid_rows)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/bad"), [LINES[1], LINES[3]])
    assert files.list_partitions(spark, f"{tmp_path}/reports", "hour_start") == [
        -3600,
        0,
        3600,
    ]


def test_strict_load_commits_nothing_on_malformed_line(spark, tmp_path):
    with pytest.raises(Exception, match="unreadable report line"):
        ingest_lines(
            table(spark, "report_lines", LINES).repartition(3), f"{tmp_path}/reports"
        )

    reloaded = ingest_lines(
        table(spark, "report_lines", LINES[:1]), f"{tmp_path}/reports"
    )
    assert_rows_equal(reloaded.select("line_id"), [(1,)])


def test_corrections_merge_is_atomic_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    corrections = load(spark, odd_dir, "report_corrections")
    reports = ReportTable(spark, str(tmp_path))
    reports.create(load_reports(spark, odd_dir))
    original = collect_rows(reports.read())

    with stopping_before_commit():
        reports.merge(corrections)
    assert_rows_equal(reports.read(), original)

    expected = run_on_views(odd_dir, "FROM corrected_reports")
    for revision in (3, 1, 2):
        reports.merge(corrections.filter(col("revision") == revision))
    assert_rows_equal(reports.read(), expected)
    reports.merge(corrections)
    assert_rows_equal(reports.read(), expected)
    with pytest.raises(FileExistsError):
        reports.create(load_reports(spark, odd_dir))


def test_correction_rewrites_only_affected_partition(spark, tmp_path):
    reports = ReportTable(spark, str(tmp_path))
    reports.create(table(spark, "position_reports", [Report(n, n) for n in range(80)]))
    before = reports.storage.last_commit().folders

    reports.merge(table(spark, "report_corrections", [(1, 79, 1, "void")]))

    after = reports.storage.last_commit().folders
    assert [
        partition for partition in before if before[partition] != after[partition]
    ] == ["7"]
    assert reports.storage.unused_folders() == [f"{tmp_path}/{before['7']}"]
    assert reports.read().count() == 79


def test_deliveries_resume_after_failure_and_apply_exactly_once(
    spark, odd_dir, tmp_path
):
    reports = load_reports(spark, odd_dir)
    speeds = HourlySpeedTable(spark, str(tmp_path))

    with stopping_before_commit(after_commits=2):
        speeds.apply_deliveries(reports)
    assert speeds.storage.last_commit().batches == [-1, 0]
    speeds.apply_deliveries(reports)
    final_commit = speeds.storage.last_commit()
    speeds.apply_deliveries(reports.filter("delivery = 2"))

    assert speeds.storage.last_commit() == final_commit
    assert_rows_equal(speeds.read(), run_on_views(odd_dir, "FROM segment_averages"))


def test_late_report_updates_only_its_hour_partition(spark, tmp_path):
    speeds = HourlySpeedTable(spark, str(tmp_path))
    initial_reports = [
        Report(1, 20, spd=10),
        Report(2, 50, spd=11),
        Report(3, 3600, spd=80),
    ]
    speeds.apply_deliveries(table(spark, "position_reports", initial_reports))
    before = speeds.storage.last_commit().folders

    late_report = Report(4, 10, spd=99, xway=7, delivery=1)
    speeds.apply_deliveries(table(spark, "position_reports", [late_report]))

    assert speeds.storage.last_commit().folders["3600"] == before["3600"]
    assert_rows_equal(
        speeds.read(), [(0, 5, 1, 7, 3, 40, 1), (3600, 5, 1, 0, 1, 80, 0)]
    )


def test_deliveries_skip_null_keys_and_count_duplicates_without_overflow(
    spark, tmp_path
):
    speeds = HourlySpeedTable(spark, str(tmp_path))
    max_speed = Report(1, -1, spd=INT_MAX, xway=3)
    with_nulls = [
        max_speed._replace(**{name: None})
        for name in ("time_s", "vid", "spd", "xway", "seg")
    ]
    for invalid_batch in ([], with_nulls):
        speeds.apply_deliveries(table(spark, "position_reports", invalid_batch))
        assert speeds.storage.last_commit().version == 0

    same_second = [
        max_speed._replace(xway=-2, lane=None, delivery=1),
        max_speed._replace(xway=1, delivery=2),
    ]
    speeds.apply_deliveries(
        table(
            spark, "position_reports", [*with_nulls, max_speed, max_speed, *same_second]
        )
    )

    assert_rows_equal(speeds.read(), [(-3600, 5, 1, -2, 4, INT_MAX, 2)])


def test_bucket_count_grows_with_deliveries_and_older_partitions_stay_updatable(
    spark, tmp_path
):
    speeds = HourlySpeedTable(spark, str(tmp_path))
    unbucketed = replace(speeds.storage, bucket_by=())
    initial_rows = [(-3600, 5, vid, 0, -1, 1, 60, 0) for vid in range(20)]
    unbucketed.upsert(
        spark.createDataFrame(initial_rows, unbucketed.schema),
        lambda _, rows: rows,
        [0],
    )

    def apply_delivery(delivery, n_vehicles, *times):
        reports = [
            Report(0, t, vid, delivery=delivery)
            for t in times
            for vid in range(n_vehicles)
        ]
        with session_settings(spark, {TASK_ROWS.setting: 10}):
            speeds.apply_deliveries(table(spark, "position_reports", reports))
        return speeds.storage.last_commit().buckets

    assert apply_delivery(1, 20, 0) == {"0": 2}
    assert apply_delivery(2, 30, 3600) == {"0": 2, "3600": 4}
    assert apply_delivery(3, 10, -1, 0, 3600) == {"-3600": 4, "0": 4, "3600": 4}
    apply_delivery(4, 5, -1, 0, 3600)

    assert_rows_equal(
        speeds.read().groupBy("n_reports").count(), [(1, 40), (2, 15), (3, 15)]
    )


def test_bucketed_table_accepts_relative_path_and_leaves_catalog_unchanged(
    spark, tmp_path
):
    folder = tmp_path / "the road's speeds 100%"
    tables_before = spark.catalog.listTables()
    speeds = HourlySpeedTable(spark, os.path.relpath(folder))
    reports = [Report(1, 0, spd=10), Report(2, 30, spd=21, delivery=1)]

    speeds.apply_deliveries(table(spark, "position_reports", reports))

    assert_rows_equal(
        HourlySpeedTable(spark, str(folder)).read(), [(0, 5, 1, 0, 2, 15, 1)]
    )
    assert len(speeds.storage.unused_folders()) == 1
    assert spark.catalog.listTables() == tables_before


def test_keyed_table_compaction_bounds_file_count(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def open_table():
        return KeyedTable(spark, str(tmp_path), "key bigint, n bigint", sum_by_key)

    def make_update(step):
        return spark.range(1, numPartitions=1).selectExpr(
            f"{step % 2}L AS key", "1L AS n"
        )

    open_table().upsert(1, make_update(1))
    keyed_table = open_table()
    for step in [*range(1, 51), 50]:
        keyed_table.upsert(step, make_update(step))
        assert len(keyed_table.read(step).inputFiles()) <= 17

    assert_rows_equal(open_table().read(), [(0, 25), (1, 25)])
    assert files.list_partitions(spark, str(tmp_path), "step") == [
        1,
        16,
        32,
        48,
        49,
        50,
    ]
    assert keyed_table.unused_folders() == [f"{tmp_path}/step=1"]


def test_journal_finds_last_entry_without_full_scan(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for index in range(70):
        assert (journal.length(), journal.last(default=-1)) == (index, index - 1)
        journal.append(index)

    with patch.object(files, "exists", wraps=files.exists) as exists_spy:
        journal.last()
    assert exists_spy.call_count <= 14
    with pytest.raises(FileExistsError):
        journal.append("taken", 70)


def test_large_partition_exports_to_multiple_sorted_files_and_round_trips(
    spark, tmp_path
):
    reports = [Report(n, n * 7919 % 900, vid=-n, pos=n or None) for n in range(2000)]
    df = table(spark, "position_reports", reports)
    path = f"{tmp_path}/replay"

    write_replay_files(df, path)

    folder = Path(path, "xway=0", "hour_start=0")
    assert len(list(folder.glob("part-*"))) > 1
    sorted_reports = sorted(
        reports, key=lambda report: (report.time_s, report.report_id)
    )
    assert [int(line.split(",")[1]) for line in read_output_lines(folder)] == [
        r.vid for r in sorted_reports
    ]
    numbered_lines = [
        (0, 0, number, line) for number, line in enumerate(read_output_lines(folder), 1)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        small_splits_df = read_replay_files(spark, path)
    assert_rows_equal(small_splits_df, numbered_lines)
    assert_rows_equal(
        typed_reports(read_lines(spark, path)).select(*FIELDS),
        [r[1:9] for r in reports],
    )
    with pytest.raises(FileExistsError):
        write_replay_files(df, path)


def test_zone_reports_are_partitioned_by_zone_and_invalid_zones_are_listed(
    spark, odd_dir, tmp_path
):
    result = zone_speeding_reports(spark, odd_dir, str(tmp_path))

    expected_lines = [
        ",".join(map(str, row[1:])) for row in collect_rows(result) if row[0] == 3
    ]
    assert sorted(read_output_lines(tmp_path / "zones" / "zone_id=3")) == sorted(
        expected_lines
    )
    assert files.list_partitions(spark, f"{tmp_path}/zones", "zone_id") == [
        -5,
        1,
        2,
        3,
        4,
        10,
    ]
    assert_rows_equal(
        spark.read.csv(f"{tmp_path}/unusable_zones", header=True).select(
            "zone_id", "problem"
        ),
        [
            ("6", "start beyond end"),
            ("7", "window below 1 second"),
            ("8", "missing parameter"),
            ("9", "missing parameter"),
        ],
    )


def test_scratch_folder_is_under_configured_shared_folder(spark):
    assert make_scratch_folder(spark).startswith(spark.conf.get(SHARED_FOLDER_SETTING))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
