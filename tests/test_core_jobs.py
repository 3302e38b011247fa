"""End-to-end tests for the three core jobs, from text input to CSV output."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.plans.core import exit_lane, segment_speeds, speeding
from milepost.plans.core.speeding import SpeedingRule
from tests import worked_example as example
from tests.support import (
    INT_MAX,
    INT_MIN,
    Report,
    assert_rows_equal,
    read_output_lines,
    table,
    write_lines,
)


def exit_lane_job(spark, source, output, **options):
    return exit_lane.run_exit_lane_job(spark, source, output, **options)


def speeding_job(spark, source, output, **options):
    return speeding.run_speeding_job(
        spark, source, example.SPEEDING_RULE, output, **options
    )


def speeds_job(spark, source, output, **options):
    return segment_speeds.run_segment_job(
        spark, source, example.TARGET_SEGMENT, output, **options
    )[0]


def fastest_job(spark, source, output, **options):
    results = segment_speeds.run_segment_job(
        spark, source, example.TARGET_SEGMENT, None, output, **options
    )
    return results[1]


EXPECTED = {
    exit_lane_job: example.EXPECTED_EXIT_COUNTS,
    speeding_job: example.EXPECTED_SPEEDERS,
    speeds_job: example.EXPECTED_SPEEDS,
    fastest_job: example.EXPECTED_MAX_SPEEDS,
}
parametrize_jobs = pytest.mark.parametrize("job", EXPECTED)


@parametrize_jobs
def test_csv_has_no_header_or_quotes(spark, tmp_path, job):
    job(spark, write_lines(tmp_path / "in.csv", example.INPUT_LINES), f"{tmp_path}/out")

    assert sorted(read_output_lines(tmp_path / "out")) == EXPECTED[job]


@parametrize_jobs
def test_output_is_optional(spark, tmp_path, job):
    result = job(
        spark, write_lines(tmp_path / "in.csv", reversed(example.INPUT_LINES)), None
    )

    assert sorted(",".join(map(str, row)) for row in result.collect()) == EXPECTED[job]
    assert [path.name for path in tmp_path.iterdir()] == ["in.csv"]


@parametrize_jobs
def test_malformed_line_fails_job_even_if_filtered_out(spark, tmp_path, job):
    source = write_lines(
        tmp_path / "in.csv", [*example.INPUT_LINES, example.MALFORMED_LINE]
    )

    with pytest.raises(
        Exception, match=f"unreadable .*in.csv: '{example.MALFORMED_LINE}'"
    ):
        job(spark, source, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@parametrize_jobs
def test_quarantines_malformed_lines(spark, tmp_path, job):
    source = write_lines(
        tmp_path / "in.csv", ["", *example.INPUT_LINES, example.MALFORMED_LINE]
    )

    job(spark, source, f"{tmp_path}/out", quarantine_path=f"{tmp_path}/bad")

    assert sorted(read_output_lines(tmp_path / "out")) == EXPECTED[job]
    quarantined = [(f"file:{source}", line) for line in ("", example.MALFORMED_LINE)]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/bad"), quarantined)


@parametrize_jobs
def test_rejects_existing_output_before_writing(spark, tmp_path, job):
    source = write_lines(tmp_path / "in.csv", example.INPUT_LINES)
    write_lines(tmp_path / "out" / "part-0", ["keep me"])

    with pytest.raises(FileExistsError):
        job(spark, source, f"{tmp_path}/out", quarantine_path=f"{tmp_path}/bad")
    assert read_output_lines(tmp_path / "out") == ["keep me"]
    assert not (tmp_path / "bad").exists()


def test_rejects_duplicate_output_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="path of its own"):
        segment_speeds.run_segment_job(
            spark, "unread", 5, f"{tmp_path}/out", f"{tmp_path}/out"
        )


@pytest.mark.parametrize(
    "values",
    [
        (60, 0, 2, 7),
        (None, 60, 2, 7),
        (60.5, 60, 2, 7),
        (60, "60", 2, 7),
        (60, 60, True, 2**31),
    ],
)
def test_rejects_invalid_speeding_rules(values):
    with pytest.raises(ValueError):
        SpeedingRule(*values)


def test_rejects_missing_segment(spark):
    with pytest.raises(ValueError, match="segment"):
        segment_speeds.run_segment_job(spark, "unread", None)


def test_reversed_segment_range_matches_nothing_but_validates_lines(spark, tmp_path):
    rule = SpeedingRule(0, 60, 12, 10)
    valid_path = write_lines(tmp_path / "clean.csv", example.INPUT_LINES)
    malformed_path = write_lines(tmp_path / "broken.csv", [example.MALFORMED_LINE])

    assert speeding.run_speeding_job(spark, valid_path, rule).isEmpty()
    with pytest.raises(Exception, match="unreadable report line"):
        speeding.run_speeding_job(spark, malformed_path, rule).collect()


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def truncated_mean_speed(reports):
    total = sum(report.spd for report in reports)
    return abs(total) // len(reports) * (1 if total >= 0 else -1)


reports_strategy = st.lists(
    st.builds(
        Report,
        report_id=st.just(0),
        time_s=st.sampled_from(
            [INT_MIN, -3601, -1, 0, 1, 3599, 3600, 2_147_484, INT_MAX]
        ),
        vid=st.sampled_from([-(2**63), 1, 9, 10, 2**63 - 1]),
        spd=st.sampled_from([INT_MIN, -7, 0, 60, 61, 62, INT_MAX]),
        xway=st.sampled_from([-(2**63), 0, 2**63 - 1]),
        lane=st.sampled_from([1, 4]),
        dir=st.sampled_from([0, 0, 1]),
        seg=st.sampled_from([4, 5, 5, 5, 6]),
    ),
    min_size=30,
    max_size=80,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(reports_strategy, st.sampled_from([1, 700, INT_MAX]), st.integers(1, 5))
def test_results_match_python_reference_for_any_partitioning(
    spark, reports, window_s, num_partitions
):
    df = table(spark, "position_reports", reports).repartition(num_partitions)

    exit_groups = group_rows(
        (r for r in reports if r.lane == 4), lambda r: (r.time_s // 3600, r.xway)
    )
    assert_rows_equal(
        exit_lane.count_exits(df),
        [
            (min(r.time_s for r in group), xway, 4, len(group))
            for (_, xway), group in exit_groups
        ],
    )

    eastbound = (r for r in reports if r.dir == 0 and r.seg >= 5)
    vehicle_windows = group_rows(
        eastbound, lambda r: (r.time_s // window_s, r.xway, r.vid)
    )
    speeding_reports = (
        r
        for _, group in vehicle_windows
        if truncated_mean_speed(group) > 60
        for r in group
    )
    speeders_by_window = [
        (min(r.time_s for r in group), xway, sorted({r.vid for r in group}))
        for (_, xway), group in group_rows(
            speeding_reports, lambda r: (r.time_s // window_s, r.xway)
        )
    ]
    assert_rows_equal(
        speeding.report_speeding(df, SpeedingRule(60, window_s, 5, 6)),
        [
            (t, xway, len(ids), f"[ {' - '.join(map(str, ids))} ]")
            for t, xway, ids in speeders_by_window
        ],
    )

    hourly_groups = group_rows(
        (r for r in reports if r.seg == 5), lambda r: (r.time_s // 3600, r.vid)
    )
    speeds = [
        (
            hour,
            vid,
            min((r.time_s, r.xway) for r in group)[1],
            truncated_mean_speed(group),
        )
        for (hour, vid), group in hourly_groups
    ]
    fastest = [
        min(group, key=lambda row: (-row[3], row[1]))
        for _, group in group_rows(speeds, lambda row: (row[0], row[2]))
    ]
    averages_df = segment_speeds.average_in_segment(df, 5)
    assert_rows_equal(
        segment_speeds.speeds_output(averages_df), [row[1:] for row in speeds]
    )
    assert_rows_equal(
        segment_speeds.fastest_output(averages_df), [row[1:] for row in fastest]
    )
