"""Test the generic operators against plain Python, on both default and large-data code paths."""

import math
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, lit, sort_array, when

from milepost.operators.blocks import BLOCK_COL, BlockPartitioning
from milepost.operators.components import connected_components
from milepost.operators.hot_keys import MAX_BLOCKS, split_hot_keys
from milepost.operators.joins import broadcast_if_small, join_ranges
from milepost.operators.preceding import (
    with_preceding_max,
    with_previous_row,
    with_running_total,
)
from milepost.operators.runs import collapse_runs
from milepost.operators.thinning import thin_locally
from milepost.operators.window_apply import WindowFunction, apply_per_window
from milepost.plans.safety.patrols import depot_response_times
from milepost.session import BLOCK_ROWS, BROADCAST_BYTES, session_settings
from tests.support import (
    INT_MAX,
    INT_MIN,
    assert_rows_equal,
    get_query_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def events():
    """Return sorted ``(key, at, value)`` rows, skewed towards key 0 and with some null keys."""
    rng = Random(4)
    rows = [
        (rng.choice((0, 0, 0, 0, None, rng.randrange(1, 30))), at, rng.randrange(-2, 1))
        for at in rng.sample(range(-600, 600), 800)
    ]
    return sorted(rows, key=lambda row: (str(row[0]), row[1]))


@pytest.fixture
def frame(spark, events):
    return spark.createDataFrame(events[::-1], "key bigint, at int, value int")


def group_by_key(events):
    return [list(rows) for _, rows in groupby(events, key=lambda row: row[0])]


def test_running_total_preceding_max_and_previous_row(frame, events, any_limits):
    row_histories = [
        (row, rows[:n]) for rows in group_by_key(events) for n, row in enumerate(rows)
    ]
    keys = ["key"]
    order = ["at"]
    value = col("value")

    assert_rows_equal(
        with_running_total(frame, keys, order, value, "total"),
        [(*row, sum(r[2] for r in history) + row[2]) for row, history in row_histories],
    )
    assert_rows_equal(
        with_preceding_max(
            frame, keys, order, when(value == 0, col("at")), "last_zero"
        ),
        [
            (*row, max((r[1] for r in history if not r[2]), default=None))
            for row, history in row_histories
        ],
    )
    assert_rows_equal(
        with_previous_row(frame, keys, order, ["value"], "prev").select(
            "at", "prev.value"
        ),
        [
            (row[1], history[-1][2] if history else None)
            for row, history in row_histories
        ],
    )


def test_hot_key_is_split_into_balanced_ordered_blocks(spark):
    df = spark.range(90_000).select(
        when(col("id") < 30_000, 0).otherwise(col("id")).alias("key"),
        lit(7).alias("second"),
        (col("id") ** 3).cast("long").alias("serial"),
    )

    assert split_hot_keys(df, ["key"], ["second", "serial"]) is None
    with session_settings(spark, {BLOCK_ROWS.setting: 1000}):
        split_df = split_hot_keys(df, ["key"], ["second", "serial"])

    block_stats = [
        count("*").alias("n"),
        F.min("serial").alias("low"),
        F.max("serial").alias("high"),
    ]
    unsplit, *blocks = (
        split_df.groupBy(BLOCK_COL).agg(*block_stats).orderBy(BLOCK_COL).collect()
    )
    assert unsplit.n == 60_000
    assert max(block.n for block in blocks) < 2500
    assert all(earlier.high < later.low for earlier, later in zip(blocks, blocks[1:]))


def test_hot_key_can_be_split_into_max_blocks(spark):
    df = spark.range(4 * MAX_BLOCKS).withColumn("key", col("id") < 0)

    with session_settings(spark, {BLOCK_ROWS.setting: 1}):
        numbered_df = with_running_total(df, ["key"], ["id"], lit(1), "position")
        assert (
            numbered_df.filter(col("position") == col("id") + 1).count()
            == 4 * MAX_BLOCKS
        )


@pytest.mark.parametrize(
    ("width", "max_gap"), [(1, None), (7, None), (7, 3), (10_000, 2)]
)
def test_collapse_runs_is_independent_of_block_width(frame, events, width, max_gap):
    runs = []
    for key, at, value in events:
        prev = runs[-1][-1] if runs else None
        if (
            not prev
            or (prev[0], prev[2]) != (key, value)
            or at - prev[1] > (max_gap or math.inf)
        ):
            runs.append([])
        runs[-1].append((key, at, value))
    expected = [
        (
            run[0][0],
            run[0][2],
            times[0],
            times[-1],
            len(run),
            -times[0],
            -times[-1],
            -sum(times),
        )
        for run in runs
        if len(times := [at for _, at, _ in run]) >= 2
    ]

    blocks = BlockPartitioning(("key",), "at", width)
    df = blocks.assign(frame.withColumn("x", -col("at")))
    measures = {"ends": ["x"], "sums": ["x"]}
    result = collapse_runs(
        df, blocks, same=["value"], max_gap=max_gap, min_rows=2, **measures
    )

    assert_rows_equal(result, expected)


def test_overlap_margins_can_exceed_block_width(frame, events):
    blocks = BlockPartitioning(("key",), "at", width=4)
    nearby_count = count("*").over(blocks.window.rangeBetween(-9, 2))

    result = blocks.without_margins(
        blocks.assign(frame, 9, 2).withColumn("nearby", nearby_count)
    )

    expected = [
        (at, sum(at - 9 <= other_at <= at + 2 for _, other_at, _ in rows))
        for rows in group_by_key(events)
        for _, at, _ in rows
    ]
    assert_rows_equal(result.select("at", "nearby"), expected)


def test_range_join_with_short_long_and_empty_ranges(spark, frame, events, any_limits):
    bounds = [
        (-3, -3),
        (-70, 5),
        (0, 500),
        (9, 8),
        (None, 4),
        (INT_MIN, 17),
        (INT_MIN, INT_MAX),
    ]
    ranges = [(key, low, high) for key in (0, 1, None) for low, high in bounds * 2]

    joined = join_ranges(
        frame,
        spark.createDataFrame(ranges, "key bigint, low int, high int"),
        keys=["key"],
        at="at",
        between=("low", "high"),
        bin_width=2,
    )

    expected = [
        (at, low, high)
        for key, at, _ in events
        for range_key, low, high in ranges
        if None not in (key, low) and key == range_key and low <= at <= high
    ]
    assert_rows_equal(joined.select("at", "low", "high"), expected)


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(10, True), (10_000, False)])
def test_broadcasts_only_when_measured_size_is_below_threshold(
    spark, text_length, is_broadcast
):
    lookup = spark.range(5).withColumn("texts", array(lit("x" * text_length)))
    settings = {
        BROADCAST_BYTES.setting: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }

    with session_settings(spark, settings):
        plan = get_query_plan(spark.range(100).join(broadcast_if_small(lookup), "id"))

    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_connected_components_on_long_chain_star_and_pairs(spark, any_limits):
    groups = [
        list(range(-150, 150)),
        list(range(1000, 1100)),
        [2**62, 2**62 + 1],
        [500, 600],
    ]
    chain, star, *pairs = groups
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star[:-1]),
        *pairs,
        *pairs,
    ]

    labels = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))

    members = labels.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert_rows_equal(members.select("nodes"), [(group,) for group in groups])


def test_depot_response_times_match_bellman_ford(spark, odd, odd_dir, any_limits):
    travel_lane_reports = [
        r for r in odd["position_reports"] if None not in r and 0 < r.lane < 4
    ]
    speeds = {}
    for segment_id, *segment_key, limit, _, _ in odd["road_segments"]:
        observed = [
            r.spd
            for r in travel_lane_reports
            if [r.xway, r.dir, r.seg] == segment_key and 1 <= r.spd <= 100
        ]
        speeds[segment_id] = sum(observed) / len(observed) if observed else limit or 55
    edges = [
        (src, dst, 3600 / speeds[src] + max(ramp_s or 0, 0))
        for _, src, dst, ramp_s in odd["road_links"]
        if src in speeds and dst in speeds
    ]
    expected = []
    for depot in (segment[0] for segment in odd["road_segments"] if segment[-1]):
        min_cost = {depot: 0.0}
        for src, dst, cost in edges * len(speeds):
            if src in min_cost:
                min_cost[dst] = min(min_cost.get(dst, math.inf), min_cost[src] + cost)
        expected += [(depot, *route) for route in min_cost.items()]

    assert_rows_equal(depot_response_times(spark, odd_dir), expected)


def test_window_function_receives_key_window_and_exact_rows(
    spark, frame, events, any_limits
):
    class EchoWindowFunction(WindowFunction):
        columns = ("time_s", "huge")
        result_schema = (
            "seen_key bigint, end_s bigint, number int, time_s int, huge bigint"
        )

        def summarise(self, window, rows):
            return [(*window.key, *row.values()) for row in rows.to_pylist()]

        def combine(self, earlier, later):
            return earlier + later

        def finish(self, window, summary):
            for index, (key, *row) in enumerate(summary[1:]):
                yield key, window.end_s, index, *row

    # This value loses precision as a float, so nulls must not coerce the column to float.
    large_int = 2**53 + 1
    df = frame.withColumns(
        {"time_s": frame.at, "huge": when(frame.value < 0, large_int)}
    )
    expected = [
        (start_s, key, key, start_s + 500, index, at, large_int if value < 0 else None)
        for (start_s, key), rows in groupby(
            events, key=lambda row: (row[1] // 500 * 500, row[0])
        )
        for index, (_, at, value) in enumerate(list(rows)[1:])
    ]

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        assert_rows_equal(
            apply_per_window(df, ["key"], 500, EchoWindowFunction(), order=["time_s"]),
            expected,
        )


def test_thin_locally_twice_preserves_max_row_and_count(frame, events):
    first_pass = thin_locally(frame, ["key"], ["at"], highest=True)
    second_pass = thin_locally(
        first_pass.repartition("key"), ["key"], ["at"], highest=True
    )

    assert len(collect_rows(first_pass)) < len(events) / 3
    assert_rows_equal(
        second_pass, [(*rows[-1], len(rows)) for rows in group_by_key(events)]
    )
