"""Load raw text lines into a typed report table, quarantining malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from milepost.functions.event_time import to_timestamp
from milepost.functions.fields import INTEGER_PATTERN, fields_match, parse_int_unchecked
from milepost.plans.cells import hour_start
from milepost.reports import FIELDS, REQUIRED_FIELDS
from milepost.sources import files
from milepost.sources.lines import (
    LINE_COLUMN,
    READABLE_COLUMN,
    parse_lines,
    filter_unreadable_lines,
)
from milepost.sources.scratch import resolve_output_folder
from milepost.sources.tables import load


def typed_lines(
    lines: DataFrame, *passthrough_cols: str, strict: bool = True
) -> DataFrame:
    """Parse each line into ``passthrough_cols``, ``readable``, the eight fields and ``event_time``.

    Malformed lines yield nulls. ``pos`` is optional: it is null if missing or not an integer.
    """
    line = col(LINE_COLUMN)
    has_pos = col(READABLE_COLUMN) & fields_match(line, ["pos"], INTEGER_PATTERN)
    return (
        parse_lines(lines, REQUIRED_FIELDS, strict)
        .withColumn("pos", when(has_pos, parse_int_unchecked(line, "pos")))
        .select(
            *passthrough_cols,
            READABLE_COLUMN,
            *FIELDS,
            to_timestamp("time_s").alias("event_time"),
        )
    )


def typed_reports(
    lines: DataFrame, *passthrough_cols: str, strict: bool = True
) -> DataFrame:
    """Parse the valid lines into reports.

    The result has ``passthrough_cols``, the eight fields, ``event_time`` and ``hour_start``.
    """
    valid_rows = typed_lines(lines, *passthrough_cols, strict=strict).filter(
        READABLE_COLUMN
    )
    return valid_rows.drop(READABLE_COLUMN).select("*", hour_start())


def ingest_lines(
    lines: DataFrame, table_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Append numbered lines to the report table, partitioned by event hour, and return the table.

    The load is strict by default: a malformed line fails it before anything is committed. With a
    ``quarantine_path``, malformed lines are written there unchanged. Lines that are already stored
    are skipped, so the load is idempotent and can be resumed.
    """
    reports = typed_reports(lines, "line_id", strict=quarantine_path is None)
    stored = _append_new_rows(reports, lines, table_path, "hour_start")
    if quarantine_path is not None:
        _append_new_rows(
            filter_unreadable_lines(lines, REQUIRED_FIELDS), lines, quarantine_path
        )
    return stored.drop("hour_start")


def parse_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw lines into a typed report table, quarantining malformed lines."""
    output_folder = resolve_output_folder(spark, output_dir)
    lines = load(spark, data_dir, "report_lines")
    return ingest_lines(
        lines, f"{output_folder}/reports", f"{output_folder}/quarantine"
    )


def _append_new_rows(
    df: DataFrame, lines: DataFrame, path: str, *partition_by: str
) -> DataFrame:
    spark = df.sparkSession

    def read_table() -> DataFrame:
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)

    new_rows = df
    if files.exists(spark, path):
        # Ids increase in arrival order, so Parquet statistics let this filter skip other loads' files.
        min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
        existing_ids = (
            read_table()
            .filter(col("line_id").between(min_id, max_id))
            .select("line_id")
        )
        new_rows = df.join(existing_ids, "line_id", "left_anti")
    new_rows.write.mode("append").partitionBy(*partition_by).parquet(path)
    return read_table()
