"""Test model accuracy on held-out data, absence of data leakage, and edge-case handling."""

import math
from collections import defaultdict
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, var_pop

from milepost.plans.models import (
    driving_styles,
    forecast,
    incidents,
    pace,
    traffic_state,
    trip_durations,
    vehicle_classes,
)
from milepost.reports import SEGMENT_KEYS
from milepost.sources.tables import load, load_reports
from tests.support import (
    Report,
    assert_rows_equal,
    collect_rows,
    run_on_views,
    table,
    write_tables,
)

AFTER_CUTOFF_S = 15300


def through_traffic(reports):
    return [
        r for r in reports if None not in r and 1 <= r.lane <= 3 and 0 <= r.spd <= 100
    ]


@pytest.fixture(scope="module")
def other_future_dir(odd, tmp_path_factory):
    """Write the edge-case tables with altered speeds and extra traffic from ``AFTER_CUTOFF_S`` on."""
    past = [r for r in odd["position_reports"] if (r.time_s or 0) < AFTER_CUTOFF_S]
    future = [
        r._replace(spd=7)
        for r in odd["position_reports"]
        if (r.time_s or 0) >= AFTER_CUTOFF_S
    ]
    extra = [r._replace(report_id=r.report_id + 1, vid=777) for r in future]
    tables = odd | {"position_reports": past + future + extra}
    return write_tables(tmp_path_factory.mktemp("other_future"), tables)


def test_forecast_beats_mean_baseline(spark, large_sample_dir, tmp_path):
    cells = run_on_views(
        large_sample_dir,
        "SELECT xway, dir, seg, quarter_start, avg(spd) FROM through_traffic GROUP BY ALL",
    )
    result = forecast.segment_speed_forecast(spark, large_sample_dir, str(tmp_path))

    assert_rows_equal(
        result.drop("predicted_speed"), [cell for cell in cells if cell[3] >= 14400]
    )
    scored = result.toPandas()
    training_mean = fmean(cell[4] for cell in cells if cell[3] < 14400)
    mse = ((scored.predicted_speed - scored.actual_speed) ** 2).mean()
    assert mse < 0.8 * ((training_mean - scored.actual_speed) ** 2).mean()
    assert (tmp_path / "speed_forecast" / "metadata").exists()


def test_forecast_has_no_leakage_from_current_or_future_slots(
    spark, odd_dir, other_future_dir
):
    def collect_forecasts(data_dir):
        result = forecast.segment_speed_forecast(spark, data_dir).collect()
        assert all(0 <= row.predicted_speed <= 100 for row in result)
        return {
            row[:4]: row.predicted_speed
            for row in result
            if row.slot_start <= AFTER_CUTOFF_S
        }

    original = collect_forecasts(odd_dir)
    altered = collect_forecasts(other_future_dir)

    assert any(slot == AFTER_CUTOFF_S for *_, slot in original)
    assert {cell: altered[cell] for cell in original} == pytest.approx(original)


def test_incident_model_auc_exceeds_threshold(spark, large_sample_dir):
    scored = incidents.incident_detection_model(spark, large_sample_dir).toPandas()

    n_positive = scored.is_logged.sum()
    n_negative = (~scored.is_logged).sum()
    u_statistic = (
        scored.score.rank()[scored.is_logged].sum() - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) > 0.85


def test_incident_labels_match_log_and_scores_have_no_future_leakage(
    spark, odd, odd_dir, other_future_dir
):
    def is_logged(cell):
        return any(
            tuple(segment_key) == cell[:3]
            and start_s < cell[3] + 300
            and (start_s + 1800 if end_s is None else end_s) > cell[3]
            for _, *segment_key, start_s, end_s, _, _ in odd["incident_log"]
        )

    valid_reports = through_traffic(odd["position_reports"])
    cells = {
        (r.xway, r.dir, r.seg, r.time_s // 300 * 300)
        for r in valid_reports
        if r.time_s >= 14400
    }

    result = incidents.incident_detection_model(spark, odd_dir)

    assert_rows_equal(
        result.drop("score"), [(*cell, is_logged(cell)) for cell in cells]
    )
    assert result.where(~col("score").between(0, 1)).isEmpty()
    is_past = col("slot_start") < AFTER_CUTOFF_S
    altered = incidents.incident_detection_model(spark, other_future_dir).where(is_past)
    expected = {row[:4]: row[5] for row in collect_rows(result.where(is_past))}
    assert {row[:4]: row[5] for row in collect_rows(altered)} == pytest.approx(
        expected, abs=1e-6
    )


def test_trip_duration_model_beats_mean_baseline(spark, large_sample_dir):
    [(training_mean,)] = run_on_views(
        large_sample_dir,
        "SELECT avg(end_s - start_s) FROM trips WHERE trips.complete AND end_s < 14400",
    )
    scored = trip_durations.trip_duration_model(spark, large_sample_dir).toPandas()

    mae = (scored.predicted_s - scored.actual_s).abs().mean()
    assert mae < 0.5 * (training_mean - scored.actual_s).abs().mean()


def test_trip_duration_model_trains_on_all_trips_and_extrapolates_distance(
    spark, tmp_path
):
    def make_trip(vid, start_s, miles, seconds):
        waypoints = [
            (0, 0, 0),
            *((t, 7, 0) for t in range(99, seconds, 99)),
            (seconds, 4, miles),
        ]
        return [
            Report(
                1000 * vid + offset_s,
                start_s + offset_s,
                vid,
                lane=lane,
                pos=mile * 5280,
            )
            for offset_s, lane, mile in waypoints
        ]

    # All training trips run at 120 mph, except for one outlier with a bad position.
    trips = [
        make_trip(vid, vid, 1 + vid % 20, 30 * (1 + vid % 20)) for vid in range(4000)
    ]
    trips += [
        make_trip(4000, 0, 400_000, 60),
        make_trip(4001, 20_000, 3, 90),
        make_trip(4002, 20_000, 300, 90),
    ]
    data_dir = write_tables(
        tmp_path, {"position_reports": [r for trip in trips for r in trip]}
    )

    predicted = trip_durations.trip_duration_model(spark, data_dir).select(
        "vid", "predicted_s"
    )
    assert dict(predicted.collect()) == pytest.approx({4001: 90, 4002: 9000}, rel=0.05)


def test_trip_duration_model_scores_held_out_trips_without_leakage(
    spark, odd_dir, other_future_dir
):
    expected = run_on_views(
        odd_dir,
        "SELECT vid, start_s, end_s - start_s FROM trips WHERE trips.complete AND start_s >= 14400",
    )
    result = trip_durations.trip_duration_model(spark, odd_dir)

    assert_rows_equal(result.drop("predicted_s"), expected)
    predictions = {row[:2]: row[3] for row in collect_rows(result)}
    assert all(0 < seconds < math.inf for seconds in predictions.values())
    altered = collect_rows(trip_durations.trip_duration_model(spark, other_future_dir))
    past_predictions = {
        trip: seconds
        for trip, seconds in predictions.items()
        if trip[1] < AFTER_CUTOFF_S
    }
    assert past_predictions
    assert {
        row[:2]: row[3] for row in altered if row[1] < AFTER_CUTOFF_S
    } == pytest.approx(past_predictions)


def test_vehicle_class_model_beats_majority_baseline(spark, large_sample_dir):
    scored = vehicle_classes.vehicle_class_model(spark, large_sample_dir).toPandas()

    majority_class = scored.known_class[scored.in_training].mode()[0]
    held_out = scored[scored.known_class.notna() & ~scored.in_training]
    accuracy = (held_out.predicted_class == held_out.known_class).mean()
    assert accuracy > (held_out.known_class == majority_class).mean() + 0.1


def test_held_out_labels_do_not_leak_into_training(spark, odd, odd_dir, tmp_path):
    declared = {
        vid: (name or "").strip().lower() for vid, _, name, _ in odd["vehicles"]
    }
    labels = {
        vid: name for vid, name in declared.items() if name in vehicle_classes.CLASSES
    }
    vids = {
        r.vid for r in odd["position_reports"] if None not in r and 0 <= r.spd <= 100
    }
    relabelled = [
        (v, p, c if v % 5 else "motorcycle", f) for v, p, c, f in odd["vehicles"]
    ]

    result = vehicle_classes.vehicle_class_model(spark, odd_dir)

    expected = [(vid, labels.get(vid), vid in labels and vid % 5 != 0) for vid in vids]
    assert_rows_equal(result.drop("predicted_class"), expected)
    predictions = collect_rows(result.select("vid", "predicted_class"))
    assert {name for _, name in predictions} <= set(vehicle_classes.CLASSES)
    altered_dir = write_tables(tmp_path, odd | {"vehicles": relabelled})
    altered = vehicle_classes.vehicle_class_model(spark, altered_dir)
    assert_rows_equal(altered.select("vid", "predicted_class"), predictions)


def test_driving_style_clusters_are_compact_and_centroids_are_saved(
    spark, sample_dir, tmp_path
):
    features = list(driving_styles.FEATURE_COLUMNS)

    clustered = driving_styles.driving_style_clusters(
        spark, sample_dir, str(tmp_path)
    ).toPandas()

    assert set(clustered.style_id) == set(range(5))
    standardised = (clustered[features] - clustered[features].mean()) / clustered[
        features
    ].std(ddof=0)
    residuals = standardised - standardised.groupby(clustered.style_id).transform(
        "mean"
    )
    assert (residuals**2).to_numpy().sum() < 0.45 * (standardised**2).to_numpy().sum()
    centroids = [
        (style, len(g), *g[features].mean())
        for style, g in clustered.groupby("style_id")
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/style_centres"), centroids)


def test_driving_features_match_sql_on_edge_cases(spark, odd_dir):
    expected = run_on_views(
        odd_dir,
        "SELECT vid, avg(spd), stddev_pop(spd), avg((lane = 1)::INT) FROM through_traffic "
        "GROUP BY vid HAVING count(*) >= 10",
    )
    assert_rows_equal(
        driving_styles.driving_style_clusters(spark, odd_dir).drop("style_id"), expected
    )


def test_identical_vehicles_share_one_cluster(spark):
    reports = table(
        spark, "position_reports", [Report(n, n, vid=n % 3) for n in range(30)]
    )
    clustered = driving_styles.cluster_styles(
        driving_styles.build_driving_features(reports)
    )
    assert_rows_equal(clustered, [(vid, 60.0, 0.0, 1.0, 0) for vid in range(3)])


def test_adjusted_speeds_match_python_reference(spark, odd, odd_dir, any_limits):
    valid_reports = through_traffic(odd["position_reports"])
    by_cell = defaultdict(list)
    by_vehicle = defaultdict(list)
    for r in valid_reports:
        cell = (r.xway, r.dir, r.seg, r.time_s // 900)
        by_cell[cell].append((r.vid, r.spd))
        by_vehicle[r.vid].append((cell, r.spd))
    vehicle_effect = dict.fromkeys(by_vehicle, 0.0)
    for _ in range(10):
        cell_effect = {
            c: fmean(spd - vehicle_effect[vid] for vid, spd in obs)
            for c, obs in by_cell.items()
        }
        vehicle_effect = {
            vid: sum(spd - cell_effect[cell] for cell, spd in obs) / (len(obs) + 5)
            for vid, obs in by_vehicle.items()
        }
    global_mean = fmean(r.spd for r in valid_reports)

    assert_rows_equal(
        pace.traffic_adjusted_speeds(spark, odd_dir),
        [
            (
                vid,
                len(obs),
                fmean(spd for _, spd in obs),
                global_mean + vehicle_effect[vid],
            )
            for vid, obs in by_vehicle.items()
        ],
    )


def test_fit_recovers_known_curves_and_uses_pooled_estimate_for_empty_segment(spark):
    rng, reports = Random(5), []
    for slot in range(300):
        for seg, critical_density in ((1, 8), (2, 12)):
            n = rng.randrange(1, 120)
            speed = round(70 * math.exp(-n / 10 / critical_density))
            ids = range(len(reports), len(reports) + n)
            reports += [
                Report(report_id, 300 * slot, report_id, speed, seg=seg)
                for report_id in ids
            ]
    segments = [
        (seg, 0, 0, seg, limit, 0, False) for seg, limit in ((1, 70), (2, 70), (3, 35))
    ]

    cells = traffic_state.compute_cell_densities(
        table(spark, "position_reports", reports)
    )
    curves = traffic_state.fit_speed_density_curves(
        cells, table(spark, "road_segments", segments)
    )
    low_capacity, high_capacity, empty = (
        traffic_state.derive_traffic_state(curves).orderBy("seg").collect()
    )

    for fitted, critical_density in ((low_capacity, 8), (high_capacity, 12)):
        assert fitted.free_speed == pytest.approx(70, rel=0.03)
        assert fitted.critical_density == pytest.approx(critical_density, rel=0.05)
        assert fitted.capacity_vph == pytest.approx(
            70 * critical_density / math.e, rel=0.05
        )
    assert low_capacity.queue_growth_mph > high_capacity.queue_growth_mph > 0
    assert low_capacity.breaks_down
    assert (empty.n_cells, empty.own_weight) == (0, 0)
    assert empty.free_speed == pytest.approx(35, rel=0.03)
    assert 8 < empty.critical_density < 12


def test_fitted_curves_predict_held_out_speeds(spark, large_sample_dir):
    cells = traffic_state.compute_cell_densities(load_reports(spark, large_sample_dir))
    is_past = col("slot_start") < 14400
    segments = load(spark, large_sample_dir, "road_segments")

    curves = traffic_state.fit_speed_density_curves(cells.where(is_past), segments)

    residual = traffic_state.speed_at_density(col("density")) - col("speed")
    held_out = cells.where(~is_past).join(curves, list(SEGMENT_KEYS))
    mse, variance = held_out.agg(avg(residual * residual), var_pop("speed")).first()
    assert mse < 0.8 * variance


def test_traffic_state_is_robust_to_duplicate_reports_and_outlier_cell(
    spark, large_sample_dir
):
    reports = load_reports(spark, large_sample_dir)
    segments = load(spark, large_sample_dir, "road_segments")
    typical_reports = reports.dropna().where(
        "xway = 3 AND seg = 5 AND lane = 2 AND spd = 50"
    )
    template = Report(*typical_reports.first())

    def estimate_state(extra):
        cells = traffic_state.compute_cell_densities(
            reports.union(table(spark, "position_reports", extra))
        )
        return traffic_state.derive_traffic_state(
            traffic_state.fit_speed_density_curves(cells, segments)
        )

    def get_capacities(curves):
        return curves.where("xway != 3").toPandas().set_index("segment_id").capacity_vph

    baseline = estimate_state([])
    duplicates = [template._replace(report_id=2**60 + n) for n in range(10_000)]
    assert_rows_equal(estimate_state(duplicates), collect_rows(baseline))
    outlier_reports = [report._replace(vid=report.report_id) for report in duplicates]
    assert (
        get_capacities(estimate_state(outlier_reports)) / get_capacities(baseline) - 1
    ).abs().max() < 0.05


def test_traffic_state_invariants_hold_for_all_edge_case_segments(spark, odd, odd_dir):
    state = traffic_state.traffic_state_estimation(spark, odd_dir).toPandas()

    assert sorted(state.segment_id) == [segment[0] for segment in odd["road_segments"]]
    assert np.isfinite(state.select_dtypes(float)).all(axis=None)
    assert (state.flow_vph <= state.capacity_vph).all()
    assert (state.jam_density > state.critical_density).all()
    assert (state.queue_growth_mph >= 0).all()
