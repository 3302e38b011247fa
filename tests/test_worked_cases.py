"""Boundary-value tests for each job, using small inputs and hand-computed expected results.

By default, a report is from vehicle 1 at 60 mph, in lane 1 of eastbound segment 5 of expressway 0,
at 26,400 feet. Reports arrive in the order listed. License plates are fictitious.
"""

import pytest

from milepost import catalog
from tests.support import Report, assert_rows_equal, write_tables

JOBS = catalog.jobs()


def at(time_s, **fields):
    return Report(0, time_s, **fields)


def make_eastbound_segment(seg, limit=55, toll=0):
    """Return a row for an eastbound segment of expressway 0, with ID 100 + ``seg``."""
    return 100 + seg, 0, 0, seg, limit, toll, False


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, reports, expected, **tables):
        reports_with_ids = [
            report._replace(report_id=n) for n, report in enumerate(reports, 1)
        ]
        data_dir = write_tables(
            tmp_path, {"position_reports": reports_with_ids, **tables}
        )
        assert_rows_equal(JOBS[job_name](spark, data_dir), expected)

    return assert_job_output


def test_first_in_window(check):
    reports = [at(30, spd=-2), at(10, spd=-5), at(0, spd=None), at(3600), at(3600)]
    reports += [at(-1, vid=2, xway=7), at(-1, vid=2, xway=6, spd=61)]
    expected = [
        (0, 1, 30, 0, -3, True),
        (3600, 1, 3600, 0, 60, False),
        (-3600, 2, -1, 7, 60, True),
    ]
    check("first_in_window", reports, expected)


def test_dedup_reports(check):
    reports = [
        at(0, spd=None),
        at(0, spd=None),
        at(1, spd=None),
        at(1, spd=0),
        at(None),
        at(2),
    ]
    location = (0, 1, 0, 5, 26400)
    expected = [
        (1, 0, 1, None, *location, 2, False),
        (3, 1, 1, None, *location, 2, True),
        (6, 2, 1, 60, *location, 1, False),
    ]
    check("dedup_reports", reports, expected)


def test_cloned_transponders(check):
    reports = [
        at(0, pos=0),
        at(1, pos=220),
        at(2, pos=441),
        at(2, pos=441),
        at(2, pos=442),
    ]
    reports += [at(62, xway=1), at(123, xway=2)]
    reports += [at(time_s, vid=2, xway=time_s) for time_s in range(3)]
    check("cloned_transponders", reports, [(1, 7, 3, 2)])


def test_lateness_profile(check):
    reports = [at(3629), at(3599), at(3630), at(3630), at(10), at(None), at(3600)]
    dropped_by_delay = {0: 2, 30: 1, 300: 0, 1800: 0}
    check(
        "lateness_profile",
        reports,
        [(0, delay_s, 6, 3, 3620, n) for delay_s, n in dropped_by_delay.items()],
    )


def test_feed_outages(check):
    reports = [at(0, received_s=0), at(300, received_s=300)]
    reports += [at(time_s, received_s=601) for time_s in (301, 301, 600, 601, None)]
    reports += [at(1000, received_s=1000), at(800, received_s=800, xway=None)]
    check("feed_outages", reports, [(0, 300, 601, 301, 3), (0, 601, 1000, 399, 0)])


def test_report_quality_profile(check):
    reports = [
        at(0, spd=100, lane=4, pos=31679),
        at(0, spd=101, lane=5, pos=31680),
        at(0, spd=-1),
    ]
    reports += [at(0, vid=2, seg=-1, pos=-1), at(0, vid=None, spd=None, seg=None)]
    failures_by_rule = {
        "incomplete": 1,
        "speed_range": 2,
        "lane_range": 1,
        "position_mismatch": 1,
    }
    failures_by_rule |= {"unknown_segment": 1, "unregistered": 1}
    expected = [(0, rule, 5, n) for rule, n in failures_by_rule.items()]
    check(
        "report_quality_profile",
        reports,
        expected,
        road_segments=[make_eastbound_segment(5)],
        vehicles=[(1,)],
    )


def test_speeder_notices(check):
    reports = [
        at(1799, spd=62, seg=2),
        at(5, spd=61, seg=7),
        at(1800),
        at(1801, spd=61),
    ]
    reports += [
        at(0, vid=2, spd=61),
        at(0, vid=3, spd=99, seg=8),
        at(0, vid=3, spd=99, dir=1),
    ]
    expected = [
        (0, 0, 1, 5, 2, 61, True, "TEST 1", 9),
        (0, 0, 2, 0, 1, 61, False, None, None),
    ]
    check("speeder_notices", reports, expected, vehicles=[(1, "TEST 1", "car", 9)])


def test_speed_limit_sweep(check):
    reports = [
        at(0, spd=45),
        at(1, spd=46),
        at(1800, spd=51),
        at(0, vid=2, spd=41),
        at(0, seg=1),
    ]
    counts_by_limit = {40: (3, 2), 45: (1, 1), 50: (1, 1)}
    expected = [
        (0, limit, 3, *counts_by_limit.get(limit, (0, 0)))
        for limit in range(40, 101, 5)
    ]
    check("speed_limit_sweep", reports, expected)


def test_restate_speeders(check):
    def make_correction(correction_id, vid, revision, spd, op="put"):
        return correction_id, vid, revision, op, *at(0, vid=vid, spd=spd)[1:9]

    reports = [
        at(0, vid=vid, spd=spd) for vid, spd in enumerate((60, 61, 70, 70, 50), 1)
    ]
    corrections = [
        make_correction(1, 1, 2, 61),
        make_correction(2, 1, 1, 99),
        (3, 2, 1, "void"),
        make_correction(4, 3, 1, 10),
    ]
    corrections += [
        make_correction(5, 3, 1, 71),
        make_correction(6, 4, 1, 0, "review"),
        make_correction(7, 5, 1, 60),
        make_correction(8, 9, 1, 80),
    ]
    expected = [
        (1, 60, 61, "added"),
        (2, 61, None, "withdrawn"),
        (3, 70, 71, "changed"),
    ]
    expected = [(0, 0, *row) for row in [*expected, (9, None, 80, "added")]]
    check("restate_speeders", reports, expected, report_corrections=corrections)


def test_repeat_speeders(check):
    reports = [*(at(time_s, spd=61) for time_s in (-1, 299, 600, 900)), at(1200)]
    reports += [at(time_s, vid=2, spd=99) for time_s in (0, 299, 300)]
    check("repeat_speeders", reports, [(1, 5, 4, 2, -300)])


def test_fastest_vehicles_by_segment(check):
    reports = [
        at(0, vid=vid, spd=spd) for vid, spd in ((4, 70), (3, 70), (2, 70), (9, 71))
    ]
    reports += [at(5, spd=100), at(4, xway=8, spd=99), at(0, seg=None)]
    expected = [(0, 1, 9, 71), (0, 2, 2, 70), (0, 3, 3, 70), (8, 1, 1, 99)]
    check("fastest_vehicles_by_segment", reports, [(0, 5, *row) for row in expected])


def test_fleet_speeding_scorecard(check):
    reports = [at(0, vid=2, spd=56), at(0, spd=100), at(0, spd=55), at(0, spd=0)]
    reports += [
        at(0, vid=2, spd=101),
        at(0, vid=2, spd=99, seg=6),
        at(0, vid=4, spd=99),
    ]
    check(
        "fleet_speeding_scorecard",
        reports,
        [(7, 2, 4, 2, 0.5, 1), (8, 1, 0, 0, None, None)],
        road_segments=[
            make_eastbound_segment(5),
            make_eastbound_segment(6, limit=None),
        ],
        vehicles=[
            (vid, None, None, fleet)
            for vid, fleet in ((1, 7), (2, 7), (3, 8), (4, None))
        ],
    )


def test_section_speed_control(check):
    # 10,736 feet in 120 seconds is exactly 61 mph.
    endpoints = {
        1: (120, 7, 10736),
        2: (120, 7, 10735),
        3: (121, 7, 30000),
        4: (120, 6, 30000),
    }
    reports = [at(0, vid=vid, seg=2, pos=0) for vid in endpoints]
    reports += [
        at(time_s, vid=vid, seg=seg, pos=pos)
        for vid, (time_s, seg, pos) in endpoints.items()
    ]
    check("section_speed_control", reports, [(1, 0, 120, 0, 10736, 61)])


def test_variable_limit_violations(check):
    reports = [
        at(99, spd=56),
        at(100, spd=41),
        at(100, spd=40),
        at(200, spd=55),
        at(200, spd=56),
    ]
    check(
        "variable_limit_violations",
        [*reports, at(150, spd=101), at(150, spd=99, seg=6)],
        [
            (1, 99, 1, 105, 56, 55, "posted"),
            (2, 100, 1, 105, 41, 40, "sign"),
            (5, 200, 1, 105, 56, 55, "posted"),
        ],
        road_segments=[make_eastbound_segment(5)],
        limit_changes=[
            (2, 0, 0, 5, 100, 40),
            (1, 0, 0, 5, 100, 30),
            (0, 0, 0, 5, 200, None),
        ],
    )


def test_congestion_episodes(check):
    reports = [at(0, spd=39), at(299, vid=2, spd=40), at(300, spd=10), at(600, spd=40)]
    reports += [at(900, spd=5), at(1200, spd=5, lane=4), at(1500, spd=5)]
    check("congestion_episodes", reports, [(0, 0, 5, 0, 600, 3, 2, 10.0)])


def test_jam_clusters(check):
    reports = [
        at(0, spd=10),
        at(300, seg=4, spd=20),
        at(600, seg=3, spd=39),
        at(0, seg=6, spd=40),
    ]
    reports += [at(0, seg=7, spd=1), at(1200, seg=3, spd=2), at(0, dir=1, spd=3)]
    expected = [
        (0, 0, 0, 5, 900, 3, 5, 3, 23.0),
        (0, 0, 0, 7, 300, 7, 7, 1, 1.0),
        (0, 0, 1200, 3, 1500, 3, 3, 1, 2.0),
        (0, 1, 0, 5, 300, 5, 5, 1, 3.0),
    ]
    check("jam_clusters", reports, expected)


def test_lane_change_matrix(check):
    reports = [
        at(0),
        at(0, lane=3),
        at(30),
        at(150, lane=2),
        at(271, lane=3),
        at(272, dir=1),
    ]
    check("lane_change_matrix", reports, [(0, 0, 1, 1, 1, 0.5), (0, 0, 1, 2, 1, 0.5)])


def test_segment_speed_percentiles(check):
    speeds = [10] * 3 + [50] * 7 + [59] * 6 + [60] + [100] * 3
    reports = [*(at(0, spd=spd) for spd in [*speeds, 101]), at(0, lane=0)]
    check("segment_speed_percentiles", reports, [(0, 0, 5, 20, 10, 50, 60, 50, 13)])


def test_segment_rolling_speed(check):
    reports = [
        at(0, spd=10),
        at(59, spd=20),
        at(1, vid=2, spd=46),
        at(300, spd=50),
        at(360),
    ]
    expected = [(0, 2, 30.5, None), (300, 1, 50.0, 30.5), (360, 1, 60.0, 50.0)]
    check("segment_rolling_speed", reports, [(0, 0, 5, *row) for row in expected])


def test_segment_speed_grid(check):
    reports = [
        at(0, spd=31),
        at(899, spd=30),
        at(3600, seg=6),
        at(4500, seg=6),
        at(9000, seg=9),
    ]
    expected = [
        (105, 0, 30.5, "observed"),
        (105, 3600, 30.5, "carried"),
        (105, 4500, 55, "posted"),
    ]
    expected += [
        (106, 0, None, "posted"),
        (106, 3600, 60, "observed"),
        (106, 4500, 60, "observed"),
    ]
    check(
        "segment_speed_grid",
        reports,
        expected,
        road_segments=[
            make_eastbound_segment(5),
            make_eastbound_segment(6, limit=None),
        ],
    )


def test_ramp_flows(check):
    reports = [
        at(0, lane=0),
        at(1, lane=4),
        at(3599, lane=4),
        at(3600, lane=0),
        at(0, vid=9),
    ]
    reports += [at(0, vid=vid, lane=4, dir=1) for vid in (2, 3, 4)]
    expected = [
        (0, 0, 0, 5, 1, 1, 0.25),
        (0, 0, 1, 5, 0, 3, 0.75),
        (3600, 0, 0, 5, 1, 0, None),
    ]
    check("ramp_flows", reports, expected)


def test_peak_exit_hour(check):
    reports = [at(time_s, lane=4) for time_s in (1800, 1800, 5399, 5400)]
    reports += [at(0, xway=1, lane=4), at(0)]
    check("peak_exit_hour", reports, [(0, 1800, 3, 4, 0.75), (1, -3300, 1, 1, 1.0)])


def test_traffic_rollup(check):
    reports = [
        at(0, spd=0),
        at(3599, seg=6, lane=4, spd=61),
        at(0, spd=101),
        at(0, pos=None),
    ]
    totals = (2, 1, 1, 30.5)
    expected = [
        ("segment", 0, 0, 0, 5, 1, 1, 0, 0.0),
        ("segment", 0, 0, 0, 6, 1, 1, 1, 61.0),
        ("direction", 0, 0, 0, None, *totals),
        ("expressway", 0, 0, None, None, *totals),
        ("hour", 0, None, None, None, *totals),
        ("total", None, None, None, None, *totals),
    ]
    check("traffic_rollup", reports, expected)


def test_convoy_groups(check):
    # Vehicle 4 is four seconds behind vehicle 3, and vehicle 5 follows 4 for only five segments.
    followers = [(1, 0, 6), (2, 3, 6), (3, 3, 6), (4, 7, 6), (5, 8, 5)]
    reports = [
        at(60 * seg + offset_s, vid=vid, seg=seg)
        for vid, offset_s, n_segments in followers
        for seg in range(n_segments)
    ]
    check("convoy_groups", reports, [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1)])


def test_toll_ledger(check):
    reports = [at(0), at(0), at(120), at(241), at(250, seg=6), at(260, seg=9), at(270)]
    expected = [(1, 0, 105, 25, 25), (1, 241, 105, 25, 50), (1, 270, 105, 25, 75)]
    check(
        "toll_ledger",
        reports,
        expected,
        road_segments=[
            make_eastbound_segment(5, toll=25),
            make_eastbound_segment(6, toll=None),
        ],
    )


def test_trajectory_resample(check):
    reports = [at(-30, pos=10), at(90, pos=0, lane=2), at(211), at(240)]
    expected = [
        (1, time_s, 0, 0, 1, pos)
        for time_s, pos in ((-30, 10), (0, 7), (30, 5), (60, 2))
    ]
    check("trajectory_resample", reports, expected)


def test_segment_travel_times(check):
    routes = {
        1: [(0, 4), (30, 5), (60, 5), (180, 6)],
        2: [(0, 4), (120, 5), (171, 6)],
        3: [(0, 4), (30, 5), (151, 6)],
        4: [(0, 3), (30, 5), (60, 6)],
    }
    reports = [
        at(time_s, vid=vid, seg=seg) for vid in routes for time_s, seg in routes[vid]
    ]
    check("segment_travel_times", reports, [(0, 0, 5, 2, 100.5, 150)])


def test_vehicle_trips(check):
    reports = [at(0, lane=0), at(0, spd=0), at(120, lane=4, seg=4, pos=26000, spd=61)]
    reports += [at(200, pos=None), at(241), at(242, dir=1)]
    expected = [
        (1, 1, 0, 0, 0, 120, 5, 4, 2, 400, 60, True),
        (1, 2, 0, 0, 241, 241, 5, 5, 1, 0, 60, False),
        (1, 3, 0, 1, 242, 242, 5, 5, 1, 0, 60, False),
    ]
    check("vehicle_trips", reports, expected)


def test_origin_destination_matrix(check):
    endpoints = {
        1: (120, 6, 4),
        2: (31, 6, 4),
        3: (30, 5, 4),
        4: (121, 6, 4),
        5: (30, 6, 3),
    }
    reports = [at(0, vid=vid, lane=0) for vid in endpoints]
    reports += [
        at(end_s, vid=vid, seg=seg, lane=lane)
        for vid, (end_s, seg, lane) in endpoints.items()
    ]
    expected = [(0, 0, 5, 6, 2, 75.5, 2 / 3), (0, 0, 5, 5, 1, 30.0, 1 / 3)]
    check("origin_destination_matrix", reports, expected)


def test_accident_detection(check):
    # The first three stops overlap transitively. The fourth starts one second too late to overlap,
    # and the fifth is too short.
    stops = {3: (0, 4), 1: (90, 4), 2: (180, 4), 4: (271, 4), 5: (0, 3)}
    reports = [
        at(t + 30 * n, vid=vid)
        for vid, (t, count) in stops.items()
        for n in range(count)
    ]
    reports.append(at(60, vid=5))
    check("accident_detection", reports, [(0, 0, 1, 26400, 0, 270, 3, [1, 2, 3])])


def test_wrong_way_runs(check):
    trajectories = {
        (1, 0): [(0, 9), (30, 8), (60, 7), (180, 5), (210, 5), (240, 4)],
        (2, 0): [(0, 9), (30, 8), (60, 7), (181, 6)],
        (3, 1): [(0, 1), (30, 2), (60, 3), (90, 4)],
    }
    reports = [
        at(t, vid=vid, dir=direction, pos=pos)
        for (vid, direction), points in trajectories.items()
        for t, pos in points
    ]
    check("wrong_way_runs", reports, [(1, 0, 180, 0, 0, 3, 4), (3, 0, 90, 0, 1, 3, 3)])


def test_close_following(check):
    vehicle_states = [
        (1, 0, 40),
        (2, 199, 60),
        (3, 399, 60),
        (4, 399, 39),
        (5, 400, 60),
    ]
    reports = [
        at(t, vid=vid, pos=pos, spd=spd)
        for vid, pos, spd in vehicle_states
        for t in (0, 30)
    ]
    check("close_following", reports, [(0, 1, 0, 0, 1, 2, 199), (0, 3, 0, 0, 1, 4, 0)])


def test_incident_upstream_alerts(check):
    reports = [at(99), at(100, seg=1), at(100, seg=5), at(1899), at(1900)]
    reports += [at(200, vid=2, seg=0), at(200, vid=2, seg=6), at(200, vid=2, lane=4)]
    incidents = [(7, 0, 0, 5, 100, None), (8, 0, None, 5, 100, None)]
    check(
        "incident_upstream_alerts", reports, [(7, 1, 100, 4, 3)], incident_log=incidents
    )


def test_incident_log_audit(check):
    intervals = [(299, 301), (300, None), (600, 900), (200, 100), (100, 100)]
    expected = [(0, 2, 1, 39.0, "confirmed"), (1, 1, 0, 40.0, "doubtful")]
    expected += [
        (2, 0, 0, None, "unobserved"),
        *((n, 0, 0, None, "never_open") for n in (3, 4)),
    ]
    incidents = [
        (incident_id, 0, 0, 5, *interval)
        for incident_id, interval in enumerate(intervals)
    ]
    check(
        "incident_log_audit",
        [at(0, spd=39), at(300, spd=40)],
        expected,
        incident_log=incidents,
    )


def test_radar_alerts(check):
    reports = [
        at(0, spd=70),
        at(0, spd=71),
        at(0, spd=71),
        at(0, vid=2, spd=100),
        at(0, spd=101),
    ]
    expected = [(report_id, 0, 1, 71, 105, 55, "TEST 1") for report_id in (2, 3)]
    check(
        "stream_radar_alerts",
        [*reports, at(0, spd=99, seg=6)],
        [*expected, (4, 0, 2, 100, 105, 55, None)],
        road_segments=[
            make_eastbound_segment(5),
            make_eastbound_segment(6, limit=None),
        ],
        vehicles=[(1, "TEST 1")],
    )


def test_speeding_spells(check):
    speeds = [61, 61, 60, 61, 70, 61, None, 99, 99, 60, 62, 62, 62]
    reports = [
        *(at(100 * n, spd=spd) for n, spd in enumerate(speeds)),
        at(1800, spd=99),
    ]
    expected = [(1, 300, 500, 3, 70, 7, None), (2, 1000, 1200, 3, 62, None, None)]
    check("speeding_spells", reports, [(1, 0, 0, 1800, *row) for row in expected])


def test_transponder_coverage(check):
    # Detector 1's first valid count is 4, and the lower median of 4 and 1000 is 4.
    counts = [(1, 0, 0), (1, 0, 4), (1, 0, 9), (2, 0, 1000), (3, 0, 1001)]
    counts += [(1, 300, 4), (1, 3600, 1)]
    reports = [at(0), at(299), at(300), at(600, vid=2), at(9, vid=3, seg=9, lane=4)]
    check(
        "transponder_coverage",
        reports,
        [(0, 0, 2, 8, 2, 0.25, 1, 4.0), (3600, 0, 1, 1, 0, 0.0, 0, None)],
        road_segments=[make_eastbound_segment(5)],
        detector_counts=[
            (n, detector, 105, *rest) for n, (detector, *rest) in enumerate(counts)
        ],
    )
