"""Tests for parsing and validating report lines. The malformed lines are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql.functions import substring_index

from milepost.plans.core.exit_lane import NEEDED_FIELDS
from milepost.plans.ingest.parsing import typed_reports
from milepost.plans.ingest.validation import validate_text_files, diagnose_lines
from milepost.reports import FIELDS
from milepost.session import session_settings
from milepost.sources.lines import parse_lines, read_lines
from tests.odd_tables import EDGE_CASE_FIELDS
from tests.support import INT_MAX, INT_MIN, assert_rows_equal, table, write_lines

UNREADABLE = (None, None, None)
EXIT_LANE_PARSE_CASES = {
    "1,2,3,0,4,0,10,5": (1, 0, 4),
    "1,2,3,0,4": (1, 0, 4),
    "1,2,3,0,4,0,10,5,9": (1, 0, 4),
    "1,x,,0,4,0,10,5": (1, 0, 4),
    "+1,2,3,-0,04,0,10,5": (1, 0, 4),
    "-2147483648,2,3,2147483647,0000000000004": (INT_MIN, INT_MAX, 4),
    "1,2,3, 0,4,0,10,5": UNREADABLE,
    "1.5,2,3,0,4,0,10,5": UNREADABLE,
    "2147483648,2,3,0,4,0,10,5": UNREADABLE,
    "1,2,3,0": UNREADABLE,
    "1,2,3,,4,0,10,5": UNREADABLE,
    '"1",2,3,0,4,0,10,5': UNREADABLE,
    "1,2,3,0,４": UNREADABLE,
    "1,2,3,0,4 ": UNREADABLE,
    "": UNREADABLE,
}


def make_lines_df(spark, lines):
    return table(
        spark, "report_lines", [(n, "f", 0, line) for n, line in enumerate(lines)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_required_fields_must_be_integers(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = parse_lines(
            make_lines_df(spark, EXIT_LANE_PARSE_CASES), NEEDED_FIELDS, strict=False
        )
        expected = [(line, *values) for line, values in EXIT_LANE_PARSE_CASES.items()]
        assert_rows_equal(parsed_df.select("raw_line", *NEEDED_FIELDS), expected)


def test_every_line_is_parsed_or_reported_as_invalid(spark):
    def parse_field(text):
        if not text:
            return "missing"
        if not re.fullmatch("[+-]?[0-9]+", text):
            return "not_integer"
        return int(text) if INT_MIN <= int(text) <= INT_MAX else "overflow"

    rng = Random(2)
    choices = EDGE_CASE_FIELDS + tuple(map(str, range(-20, 120)))
    lines = [
        ",".join(rng.choices(choices, k=rng.randrange(5, 11))) for _ in range(3000)
    ]
    expected_reports, expected_errors = [], []
    for line_id, line in enumerate(lines):
        *required, pos = map(parse_field, (line.split(",") + [""] * 8)[:8])
        if field_errors := [
            (n, value) for n, value in enumerate(required) if isinstance(value, str)
        ]:
            expected_errors.append((line_id, *field_errors[0]))
        else:
            expected_reports.append(
                (line_id, *required, None if isinstance(pos, str) else pos)
            )

    df = make_lines_df(spark, lines)
    assert_rows_equal(
        typed_reports(df, "line_id", strict=False).select("line_id", *FIELDS),
        expected_reports,
    )
    assert_rows_equal(
        diagnose_lines(df).select("line_id", "bad_field", "reason"), expected_errors
    )


def test_strips_crlf_from_last_field(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b"1,2,3,0,4\r\n2,2,3,0,4")

    parsed_df = parse_lines(read_lines(spark, f"{tmp_path}/in.csv"), NEEDED_FIELDS)

    assert_rows_equal(parsed_df.select(*NEEDED_FIELDS), [(1, 0, 4), (2, 0, 4)])


def test_validation_reports_line_numbers_across_file_splits(spark, tmp_path):
    valid_line = "1,2,3,0,4,0,10,5"
    write_lines(
        tmp_path / "a.csv",
        [valid_line] * 700 + ["1,2,3,0,x,0,10"] + [valid_line] * 98 + [""],
    )
    write_lines(tmp_path / "b.csv", [valid_line, "1,2,3,0,4,x,10"])

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        validation_df = validate_text_files(spark, str(tmp_path))
        assert_rows_equal(
            validation_df.withColumn(
                "file_name", substring_index("file_name", "/", -1)
            ),
            [
                ("a.csv", "exit_lane", 800, 2, 701, False),
                ("a.csv", "speeding", 800, 1, 800, False),
                ("a.csv", "segment", 800, 1, 800, False),
                ("b.csv", "exit_lane", 2, 0, None, True),
                ("b.csv", "speeding", 2, 1, 2, False),
                ("b.csv", "segment", 2, 0, None, True),
            ],
        )
