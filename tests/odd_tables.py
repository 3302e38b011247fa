"""Small edge-case input tables. All data is synthetic, including plates and malformed text.

Traffic is concentrated on a few roads around hour and day boundaries to produce ties, gaps exactly
at the threshold and runs that span blocks. The data is skewed, with one vehicle ID holding about a
third of the reports, and includes the minimum and maximum values of the column types.
"""

from random import Random

from tests.support import INT_MAX, INT_MIN, Report

HUGE_ID = 2**62 + 1
EXPRESSWAYS = (0, 0, 0, 1, -3, HUGE_ID)
START_TIMES = (
    -3900,
    -400,
    3200,
    3300,
    6900,
    14100,
    15000,
    86100,
    INT_MIN,
    INT_MAX - 1500,
)
GAPS_S = (30,) * 20 + (0, 1, 29, 60, 61, 120, 121, 300, 301, 3600)
EDGE_CASE_VALUES = {
    "time_s": (None, INT_MIN, INT_MAX, -1),
    "vid": (None, -HUGE_ID),
    "spd": (None, -2, 255, INT_MAX, INT_MIN),
    "xway": (None, 99),
    "lane": (None, 7, -1),
    "dir": (None, 2),
    "seg": (None, -1, INT_MAX, INT_MIN),
    "pos": (None, -1, INT_MAX, INT_MIN),
}
EDGE_CASE_FIELDS = (
    *(
        "",
        " ",
        " 4",
        "4 ",
        "4\t",
        '"4"',
        "4.0",
        "1e2",
        "x",
        "+",
        "+-4",
        "４",
        "4\u0085",
    ),
    *(
        "2147483648",
        "-2147483649",
        "9" * 40,
        "2147483647",
        "-2147483648",
        "+4",
        "0" * 30 + "4",
    ),
)
MALFORMED_LINES = (
    "",
    ",,,,,,,",
    "time,vid,spd,xway,lane,dir,seg,pos",
    "1;2;3;4;4;0;5;8",
    "1,2,3,0,4",
)


def generate_edge_case_tables(seed):
    rng = Random(seed)
    reports = _assign_deliveries(rng, _generate_reports(rng))
    segments = _generate_segments(rng)
    return {
        "position_reports": reports,
        "report_lines": _generate_lines(rng, reports),
        "report_corrections": _generate_corrections(rng, reports),
        "vehicles": _generate_vehicles(rng),
        "speed_zones": _generate_zones(),
        "road_segments": segments,
        "road_links": _generate_links(rng, segments),
        "limit_changes": _generate_limit_changes(rng),
        "incident_log": _generate_incidents(rng),
        "detector_counts": _generate_detector_counts(rng, segments),
    }


def _generate_trip(rng, vid):
    xway = rng.choice(EXPRESSWAYS)
    direction = rng.choice((0, 0, 1))
    time_s = rng.choice(START_TIMES) + rng.randrange(0, 300, rng.choice((1, 30)))
    pos = (9 if direction else 1) * 5280 + rng.randrange(0, 5280, 880)
    sign = (-1 if direction else 1) * rng.choice((1,) * 9 + (-1,))
    base_speed = rng.choice((20, 38, 60, 61, 80, 95))
    num_steps = rng.randrange(1, 24)
    stop_steps_left = 0
    trip = []
    for step in range(num_steps):
        lane = (
            0 if step == 0 else 4 if step == num_steps - 1 else rng.choice((1, 1, 2, 3))
        )
        spd = base_speed + rng.randrange(-3, 4)
        if stop_steps_left or rng.random() < 0.04:
            stop_steps_left = (
                stop_steps_left - 1 if stop_steps_left else rng.randrange(2, 7)
            )
            lane, spd, pos = 1, 0, pos - pos % 5280
        if time_s <= INT_MAX:
            trip.append(
                Report(0, time_s, vid, spd, xway, lane, direction, pos // 5280, pos)
            )
        time_s += rng.choice(GAPS_S)
        pos += sign * spd * 44
    return trip


def _generate_overlapping_stops(rng):
    """Generate stops at two positions with overlapping, adjacent, nested or barely disjoint intervals."""
    reports = []
    for _ in range(70):
        vid, pos = rng.randrange(400, 440), rng.choice((26400, 26400, 26401))
        start_s = rng.randrange(0, 12000, 90)
        interval_s = rng.choice((30, 30, 30, 90))
        times = range(start_s, start_s + rng.randrange(3, 7) * interval_s, interval_s)
        reports += [Report(0, time_s, vid, spd=0, pos=pos) for time_s in times]
    return reports


def _generate_reports(rng):
    vids = [0] * 60 + [rng.choice((*range(1, 50), -7, HUGE_ID)) for _ in range(110)]
    reports = [
        report for vid in vids for report in _generate_trip(rng, vid)
    ] + _generate_overlapping_stops(rng)
    for lead_vid, convoy_size in ((100, 14), (200, 3), (300, 2)):
        routes = (_generate_trip(rng, lead_vid) for _ in range(12))
        route = max(routes, key=lambda trip: len({report.seg for report in trip}))
        reports += [
            report._replace(
                vid=lead_vid + offset, time_s=min(report.time_s + 2 * offset, INT_MAX)
            )
            for report in route
            for offset in range(convoy_size)
        ]
    hot_key_reports = [
        reports[1]._replace(pos=rng.choice((5280, 6000))) for _ in range(150)
    ]
    resent_reports = [
        r._replace(spd=r.spd + rng.choice((0, 0, 5))) for r in rng.sample(reports, 150)
    ]
    corrupted_reports = [
        report._replace(**{field: rng.choice(values)})
        for field, values in EDGE_CASE_VALUES.items()
        for report in rng.sample(reports, 15)
    ]
    return reports + hot_key_reports + resent_reports + corrupted_reports


def _assign_deliveries(rng, reports):
    """Assign reports, roughly in event-time order, to four deliveries with non-consecutive IDs."""

    def random_arrival_s(report):
        delay_s = rng.choice((0,) * 12 + (1, 40, 5000))
        return max(INT_MIN, min((report.time_s or 0) + delay_s, INT_MAX))

    arrivals = sorted((random_arrival_s(r), rng.random(), r) for r in reports)
    delivered = [
        report._replace(
            report_id=i * 2**40 - 2**45,
            received_s=received_s,
            delivery=(-1, 0, 2, 11)[4 * i // len(arrivals)],
        )
        for i, (received_s, _, report) in enumerate(arrivals)
    ]
    return rng.sample(delivered, len(delivered))


def _generate_lines(rng, reports):
    lines = list(MALFORMED_LINES)
    for report in reports:
        fields = [str(value) for value in report[1:9]]
        if rng.random() < 0.15:
            fields[rng.randrange(8)] = rng.choice(EDGE_CASE_FIELDS)
        lines.append(
            ",".join([*fields, "extra"][: rng.choice((8,) * 20 + (4, 5, 6, 7, 9))])
        )
    file_names = ("a.csv", "A.csv", "b c.csv")
    return [
        (3 * i, rng.choice(file_names), i % 3, line) for i, line in enumerate(lines)
    ]


def _generate_corrections(rng, reports):
    target_ids = [report.report_id for report in rng.sample(reports, 250)] + [
        5,
        6,
        7,
        HUGE_ID,
    ]
    corrections = []
    for i in range(500):
        op = rng.choice(("put", "put", "put", "void", "PUT", "hold", None))
        fields = (None,) * 8 if op == "void" else rng.choice(reports)[1:9]
        corrections.append(
            (i, rng.choice(target_ids), rng.randrange(1, 4), op, *fields)
        )
    return corrections + rng.sample(corrections, 30)


def _generate_vehicles(rng):
    classes = ("car", " Car ", "TRUCK", "van", "bus", "unknown", "", None)
    return [
        (vid, rng.choice((f"TEST-{vid}", None)), rng.choice(classes), fleet)
        for vid, fleet in [
            *(
                (vid, rng.choice((1, 1, 2, 3, None)))
                for vid in (*range(5, 60), -7, HUGE_ID)
            ),
            (999, 4),
        ]
    ]


def _generate_zones():
    return [
        (1, 60, 1800, 2, 7),
        (2, 60, 1800, 2, 7),
        (3, 40, 7, 5, 5),
        (4, -5, INT_MAX, INT_MIN, INT_MAX),
        (-5, 70, 1, -100, 3),
        (6, 60, 600, 9, 4),
        (7, 60, 0, 2, 7),
        (8, None, 900, 0, 10),
        (9, 70, 900, 2, None),
        (10, 60, 60, 500, 600),
    ]


def _generate_segments(rng):
    locations = [
        (x, d, seg) for x in (0, 1, HUGE_ID) for d in (0, 1) for seg in range(-1, 10)
    ]
    limits = (55, 55, 65, 0, None, INT_MAX)
    tolls = (0, 25, 25, -5, None, INT_MAX)
    return [
        (1000 + i, *location, rng.choice(limits), rng.choice(tolls), i % 13 == 0)
        for i, location in enumerate(locations)
    ]


def _generate_links(rng, segments):
    segment_ids = [segment[0] for segment in segments]
    edges = [(a, a + 1) for a in segment_ids if a % 17] + [
        rng.choices(segment_ids, k=2) for _ in range(12)
    ]
    ramps = (0, 0, 40, -9, None)
    return [(i, *edge, rng.choice(ramps)) for i, edge in enumerate(edges + edges[:9])]


def _random_time_s(rng):
    return rng.choice(START_TIMES) + rng.randrange(0, 900, 30)


def _generate_limit_changes(rng):
    changes = [
        (i, 0, rng.randrange(2), rng.randrange(2, 7), _random_time_s(rng), speed_limit)
        for i, speed_limit in enumerate(rng.choices((35, 50, 90, None), k=400))
    ]
    return changes + rng.sample(changes, 20)


def _generate_incidents(rng):
    incidents = []
    for i in range(60):
        start_s = _random_time_s(rng)
        end_s = rng.choice((start_s + 600, start_s + 30, start_s, start_s - 60, None))
        location = (rng.choice(EXPRESSWAYS), rng.choice((0, 0, 1, 2, None)))
        seg = rng.choice((3, 5, 8, None, INT_MAX, INT_MIN))
        incidents.append((i, *location, seg, start_s, end_s, "crash", None))
    max_duration_incident = (60, 1, 0, 6, INT_MIN, INT_MAX, None, None)
    duplicates = [(i, 0, 0, 5, 2000, 7000, "crash", None) for i in (61, 62)]
    return [
        *incidents,
        max_duration_incident,
        *duplicates,
        (63, 0, 0, 5, 5000, None, "debris", None),
    ]


def _generate_detector_counts(rng, segments):
    segment_ids = (*(segment[0] for segment in segments[::2]), None, -1)
    counts = (*range(1, 12), 1000, 1001, 0, -1, None, INT_MAX)
    start_times = (
        *(_random_time_s(rng) // 300 * 300 + 300 for _ in range(20)),
        INT_MIN,
        3301,
        None,
    )
    return [
        (
            row_id,
            rng.randrange(90),
            *map(rng.choice, (segment_ids, start_times, counts)),
            55,
        )
        for row_id in rng.sample(range(9000), 3000)
    ]
