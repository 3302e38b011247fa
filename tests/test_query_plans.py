"""Regression tests for the query plan properties that determine performance at scale."""

import re

import pytest

from milepost import catalog
from milepost.plans.core.exit_lane import count_exits
from milepost.sources.tables import load_reports
from tests.support import assert_rows_equal, get_query_plan, write_tables

MAX_SHUFFLES = {
    "segment_vehicle_speeds": 1,
    "fastest_vehicle": 2,
    "printed_speeder_lists": 2,
    "validate_report_files": 1,
    "first_in_window": 1,
    "trajectory_resample": 1,
    "cloned_transponders": 1,
    "close_following": 2,
    "wrong_way_runs": 2,
    "section_speed_control": 2,
    "incident_upstream_alerts": 1,
    "approx_frequent_vehicles": 1,
    "vehicle_panel_sample": 0,
}


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_plan_limits_shuffles_and_avoids_python_udfs_and_single_partition(
    spark, sample_dir, name
):
    plan = get_query_plan(catalog.jobs()[name](spark, sample_dir))

    assert len(re.findall(r"\bExchange ", plan)) <= MAX_SHUFFLES[name]
    assert not re.search("Python|InArrow|InPandas|SinglePartition", plan)


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(count_exits(load_reports(spark, sample_dir)))

    assert "EqualTo(lane,4)" in plan
    assert "ReadSchema: struct<time_s:int,xway:bigint,lane:int>" in plan


def test_track_window_operations_share_one_sort(spark, sample_dir):
    plan = get_query_plan(catalog.jobs()["wrong_way_runs"](spark, sample_dir))

    assert plan.count("Sort [") == 2


def test_ranking_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(
        catalog.jobs()["fastest_vehicles_by_segment"](spark, sample_dir)
    )

    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.fixture(scope="module")
def no_traffic_dir(odd, tmp_path_factory):
    road_tables = {
        name: odd[name] for name in ("speed_zones", "limit_changes", "incident_log")
    }
    return write_tables(tmp_path_factory.mktemp("no_traffic"), road_tables)


@pytest.mark.parametrize("name", catalog.jobs())
def test_jobs_handle_empty_reports_and_avoid_cartesian_joins(
    spark, odd, no_traffic_dir, name
):
    result = catalog.jobs()[name](spark, no_traffic_dir)

    assert not re.search("CartesianProduct|NestedLoopJoin", get_query_plan(result))
    expected_audit = [
        (
            entry_id,
            0,
            0,
            None,
            "unobserved" if end_s is None or end_s > start_s else "never_open",
        )
        for entry_id, _, _, _, start_s, end_s, *_ in odd["incident_log"]
    ]
    assert_rows_equal(result, expected_audit if name == "incident_log_audit" else [])
