"""Test that estimates stay within their error bounds, even when inputs exceed sketch capacity."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from milepost.plans.estimates import distinct, distributions, panel
from tests.support import Report, assert_rows_equal, collect_rows, table, write_tables


@pytest.fixture(scope="module")
def crowd():
    """Generate reports with far more vehicles per expressway than a sketch has entries.

    A few vehicle IDs have report counts near the heavy-hitter threshold.
    """
    rng = np.random.default_rng(3)
    vids = np.concatenate(
        [
            rng.integers(100, 200_000, 240_000),
            np.repeat(np.arange(8), np.arange(8) * 150 + 500),
        ]
    )
    field_values = rng.integers(0, (7200, 101, 3), (len(vids), 3)).tolist()
    return [
        Report(report_id, time_s, vid, spd, xway)
        for report_id, (vid, (time_s, spd, xway)) in enumerate(
            zip(vids.tolist(), field_values)
        )
    ]


@pytest.fixture(scope="module", params=["odd", "crowd"])
def reports(request):
    dataset = request.getfixturevalue(request.param)
    return dataset["position_reports"] if request.param == "odd" else dataset


@pytest.fixture(scope="module")
def data_dir(reports, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("estimates"), {"position_reports": reports}
    )


def test_approx_distinct_vehicles_at_every_rollup_level(
    spark, reports, data_dir, tmp_path
):
    groups = defaultdict(list)
    for r in reports:
        if None not in (r.time_s, r.vid, r.xway):
            hour = r.time_s // 3600 * 3600
            for key in zip(
                distinct.ROLLUP_LEVELS, (r.xway, r.xway, None, None), (hour, None) * 2
            ):
                groups[key].append(r.vid)

    result = collect_rows(
        distinct.approx_distinct_vehicles(spark, data_dir, str(tmp_path))
    )

    assert Counter(row[:3] for row in result) == Counter(groups.keys())
    for *key, n_reports, estimate in result:
        vids = groups[tuple(key)]
        assert n_reports == len(vids)
        assert abs(estimate - len(set(vids))) <= 0.05 * len(set(vids)) + 2
    sketches_df = spark.read.parquet(f"{tmp_path}/vehicle_sketches")
    assert max(len(row.vehicles) for row in sketches_df.collect()) < 17_000
    assert distinct.estimate_vehicles(sketches_df).count() == len(result)


def test_approx_overlap_for_every_expressway_pair(spark, reports, data_dir):
    vids_by_xway = defaultdict(set)
    for r in reports:
        if None not in (r.vid, r.xway):
            vids_by_xway[r.xway].add(r.vid)

    result = sorted(collect_rows(distinct.approx_expressway_overlap(spark, data_dir)))

    assert [row[:2] for row in result] == list(combinations(sorted(vids_by_xway), 2))
    for a, b, est_intersection, est_union in result:
        n_intersection = len(vids_by_xway[a] & vids_by_xway[b])
        n_union = len(vids_by_xway[a] | vids_by_xway[b])
        assert 0 <= est_intersection <= est_union
        assert abs(est_union - n_union) <= 0.05 * n_union + 2
        assert (
            abs(est_intersection - n_intersection)
            <= 0.15 * n_intersection + 0.003 * n_union + 1
        )


def test_approx_frequent_vehicles_finds_heavy_hitters(spark, reports, data_dir):
    non_null_keys = [(r.xway, r.vid) for r in reports if None not in (r.vid, r.xway)]
    counts = Counter(non_null_keys)
    totals = Counter(xway for xway, _ in non_null_keys)

    result = collect_rows(distributions.approx_frequent_vehicles(spark, data_dir))

    heavy_hitters = {key for key, n in counts.items() if n >= 0.004 * totals[key[0]]}
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in result}
    for xway, vid, estimate, n_total in result:
        assert n_total == totals[xway]
        assert counts[xway, vid] >= 0.003 * n_total
        assert abs(estimate - counts[xway, vid]) <= 0.001 * n_total


def test_approx_speed_quantiles(spark, reports, data_dir):
    speeds = defaultdict(lambda: defaultdict(list))
    for r in reports:
        if None not in r and 0 <= r.spd <= 100:
            speeds[r.time_s // 3600 * 3600, r.xway, r.dir][r.vid].append(r.spd)

    result = collect_rows(distributions.approx_speed_quantiles(spark, data_dir))

    assert sorted(row[:3] for row in result) == sorted(speeds)
    for hour, xway, direction, n, *estimates in result:
        mean_speeds = sorted(
            sum(readings) / len(readings)
            for readings in speeds[hour, xway, direction].values()
        )
        assert n == len(mean_speeds)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.85, 0.95), estimates):
            assert mean_speeds[0] <= estimate <= mean_speeds[-1]
            assert bisect_left(mean_speeds, estimate) <= (quantile + 0.01) * n + 1
            assert bisect_right(mean_speeds, estimate) >= (quantile - 0.01) * n - 1


def test_panel_keeps_all_reports_for_deterministic_ten_percent_of_vehicles(
    spark, reports, data_dir
):
    vids = {r.vid for r in reports} - {None}

    result = panel.vehicle_panel_sample(spark, data_dir)

    sampled_vids = {vid for (vid,) in collect_rows(result.select("vid"))}
    assert sampled_vids <= vids
    assert abs(len(sampled_vids) - len(vids) / 10) <= 1.5 * math.sqrt(len(vids)) + 1
    assert_rows_equal(result, [r[:9] for r in reports if r.vid in sampled_vids])
    subset = reports[:3000:2]
    resampled_df = panel.sample_vehicle_panel(table(spark, "position_reports", subset))
    assert_rows_equal(resampled_df, [r[:9] for r in subset if r.vid in sampled_vids])
