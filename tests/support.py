"""Helpers for building small test inputs and comparing results."""

import math
from collections import namedtuple
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from milepost.catalog import SHARED_VIEWS
from milepost.sources.tables import SCHEMAS

ARROW_TYPES = {"bigint": "int64", "int": "int32", "string": "string", "boolean": "bool"}
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

Report = namedtuple(
    "Report",
    "report_id time_s vid spd xway lane dir seg pos received_s delivery",
    defaults=(1, 60, 0, 1, 0, 5, 26400, 0, 0),
)


def arrow_table(name, rows):
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in columns)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(data_dir, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_on_views(data_dir, sql):
    """Run a query with the library's shared SQL views available and return its rows."""
    return run_sql(data_dir, SHARED_VIEWS.read_text() + sql)[1]


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns)
    ]


def assert_rows_equal(df, expected):
    """Assert that rows match in any order, counting duplicates. Floats are compared with a tolerance."""
    actual, expected = sorted(collect_rows(df), key=_row_sort_key), sorted(
        map(tuple, expected), key=_row_sort_key
    )
    mismatches = [pair for pair in zip(actual, expected) if not _rows_equal(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_query_plan(df):
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def read_output_lines(output_dir):
    """Read lines from the part files in a directory and its ``step=*`` partitions, in path order."""
    paths = sorted(
        [*Path(output_dir).glob("part-*"), *Path(output_dir).glob("step=*/part-*")]
    )
    return [line for path in paths for line in path.read_text().splitlines()]


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def _row_sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _rows_equal(actual, expected):
    return actual == expected or (
        len(actual) == len(expected) and all(map(_values_equal, actual, expected))
    )


def _values_equal(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
