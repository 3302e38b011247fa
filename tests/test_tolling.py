"""Tests that the streaming toll ledger matches a pure-Python batch reference implementation."""

from collections import Counter, defaultdict
from statistics import fmean

import pyarrow.parquet as pq

from milepost.plans.journeys.pricing import Tariff
from milepost.session import SHUFFLE_PARTITIONS, session_settings
from milepost.streaming.feeds import ReportFeed
from milepost.streaming.runs import StreamRun
from milepost.streaming.tolling import collect_tolls, stream_congestion_tolling
from tests.support import Report, arrow_table, assert_rows_equal, table


def expected_statements(reports, segments, tariff):
    complete_reports = sorted(r for r in reports if None not in r)
    deduplicated = {(r.vid, r.time_s): r for r in reversed(complete_reports)}
    by_segment_minute = defaultdict(lambda: defaultdict(list))
    for r in deduplicated.values():
        if 0 <= r.spd <= 100:
            by_segment_minute[r.xway, r.dir, r.seg, r.time_s // 60][r.vid].append(r)

    def has_accident(*segment_minute):
        stopped_counts = Counter(
            (vehicle_reports[0].lane, vehicle_reports[0].pos)
            for vehicle_reports in by_segment_minute[segment_minute].values()
            if len({r.time_s for r in vehicle_reports}) > 1
            and len({(r.lane, r.pos) for r in vehicle_reports}) == 1
        )
        return any(
            n > 1 and lane not in (0, 4) for (lane, _), n in stopped_counts.items()
        )

    def compute_surcharge_and_waiver(r):
        minute, sign = r.time_s // 60, 1 - 2 * r.dir
        recent_minutes = [
            by_segment_minute[r.xway, r.dir, r.seg, minute - lag] for lag in range(1, 6)
        ]
        avg_speeds = [
            fmean(x.spd for x in vehicle_reports)
            for by_vid in recent_minutes
            for vehicle_reports in by_vid.values()
        ]
        excess_vehicles = max(len(recent_minutes[0]) - tariff.free_vehicles, 0)
        congested = (
            avg_speeds and round(fmean(avg_speeds), 6) < tariff.congested_below_mph
        )
        downstream_segs = (
            r.seg + offset * sign for offset in range(tariff.waiver_segments + 1)
        )
        waived = any(
            has_accident(r.xway, r.dir, seg, minute - 1) for seg in downstream_segs
        )
        return tariff.surcharge_cents * excess_vehicles**2 if congested else 0, waived

    visits = []
    for _, r in sorted(deduplicated.items()):
        last = visits[-1][-1] if visits else None
        visit_key = (r.vid, r.xway, r.dir, r.seg)
        if not last or (last.vid, last.xway, last.dir, last.seg) != visit_key:
            visits.append([])
        elif r.time_s - last.time_s > 120:
            visits.append([])
        visits[-1].append(r)

    segment_lookup = {
        tuple(segment_key): (id_, max(toll or 0, 0))
        for id_, *segment_key, _, toll, _ in segments
    }
    ledger, balances = [], Counter()
    for first, last in ((visit[0], visit[-1]) for visit in visits):
        if (first.xway, first.dir, first.seg) in segment_lookup:
            segment_id, base_toll = segment_lookup[first.xway, first.dir, first.seg]
            surcharge, waived = compute_surcharge_and_waiver(first)
            toll = 0 if waived else base_toll + surcharge
            toll_fields = (segment_id, surcharge, waived, toll)
            ledger.append(
                (first.vid, first.time_s, "quote", first.time_s, *toll_fields)
            )
            if toll:
                ledger.append(
                    (first.vid, first.time_s, "charge", last.time_s, *toll_fields)
                )
                balances[first.vid] += toll
    return [(*entry, balances[entry[0]]) for entry in ledger]


def test_statements_match_reference_implementation(spark, odd, odd_dir):
    expected = expected_statements(
        odd["position_reports"], odd["road_segments"], Tariff()
    )

    assert any(surcharge for *_, surcharge, _, _, _ in expected)
    assert any(waived for *_, waived, _, _ in expected)
    assert_rows_equal(stream_congestion_tolling(spark, odd_dir), expected)


def test_toll_is_quoted_on_segment_entry_and_charged_on_exit(spark, tmp_path):
    (tmp_path / "in").mkdir()
    feed = ReportFeed(spark, f"{tmp_path}/in")
    run = StreamRun(f"{tmp_path}/checkpoint")
    segments_df = table(spark, "road_segments", [(1, 0, 0, 5, 65, 100, False)])

    def process_reports(*reports):
        pq.write_table(
            arrow_table("position_reports", reports), f"{feed.folder}/{reports[0][0]}"
        )
        feed.mark(reports[-1].time_s + 1)
        with session_settings(spark, {SHUFFLE_PARTITIONS: 1}):
            toll_tables = collect_tolls(feed, run, segments_df, f"{tmp_path}/books")
        return (
            toll_tables.statements()
            .filter("vid = 9")
            .select("kind", "toll_cents", "balance_cents")
        )

    slow_reports = [Report(vid, 10, vid, spd=20) for vid in range(4)]
    assert_rows_equal(
        process_reports(*slow_reports, Report(4, 60, vid=9)), [("quote", 118, 0)]
    )
    assert_rows_equal(
        process_reports(Report(5, 90, vid=9, seg=6)),
        [("quote", 118, 118), ("charge", 118, 118)],
    )
