"""Detect malformed lines before they fail a job, and report their parse errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from milepost.functions.fields import int_parse_error, extract_field, is_parseable
from milepost.plans.core import exit_lane, segment_speeds, speeding
from milepost.reports import REQUIRED_FIELDS
from milepost.sources.lines import (
    LINE_COLUMN,
    line_number_offset,
    read_lines,
    filter_unreadable_lines,
    with_read_positions,
)
from milepost.sources.scratch import resolve_output_folder
from milepost.sources.tables import load, store

FIELDS_BY_JOB = {
    "exit_lane": exit_lane.NEEDED_FIELDS,
    "speeding": speeding.NEEDED_FIELDS,
    "segment": segment_speeds.NEEDED_FIELDS,
}


def validate_files(lines: DataFrame) -> DataFrame:
    """Count total and malformed lines per file and core job, and find the first malformed line."""
    file_stats = _tally(lines, "file_name").drop("first_line_id")
    return file_stats.withColumn("runnable", col("n_bad") == 0)


def validate_text_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Run the ``validate_files`` checks on text files, numbering lines from 1 in each file."""
    split_stats = _tally(
        with_read_positions(read_lines(spark, input_path)), "file_name", "split"
    )
    first_bad_line_no = col("first_bad_line_id") + line_number_offset(
        "file_name", "job"
    )
    return (
        split_stats.withColumn("first_bad", first_bad_line_no)
        .groupBy("file_name", "job")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_bad").alias("n_bad"),
            F.min("first_bad").alias("first_bad_line_id"),
            (F.sum("n_bad") == 0).alias("runnable"),
        )
    )


def diagnose_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, with the index of the first ``bad_field`` and the ``reason``."""
    parse_errors = [
        int_parse_error(extract_field(col(LINE_COLUMN), field))
        for field in REQUIRED_FIELDS
    ]
    bad_field_indexes = [
        when(error.isNotNull(), index) for index, error in enumerate(parse_errors)
    ]
    return filter_unreadable_lines(lines, REQUIRED_FIELDS).withColumns(
        {"bad_field": coalesce(*bad_field_indexes), "reason": coalesce(*parse_errors)}
    )


def validate_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which input files would fail which core job, and at which line."""
    return validate_files(load(spark, data_dir, "report_lines"))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every malformed line unchanged, with its first invalid field and the reason."""
    lines = load(spark, data_dir, "report_lines").select(
        "line_id", "file_name", LINE_COLUMN
    )
    return store(
        diagnose_lines(lines), f"{resolve_output_folder(spark, output_dir)}/quarantine"
    )


def _tally(lines: DataFrame, *keys: str) -> DataFrame:
    line = col(LINE_COLUMN)
    # Fast path: most lines pass a single check of all required fields and skip the per-job checks.
    flagged_lines = lines.withColumn(
        "suspect", ~is_parseable(line, REQUIRED_FIELDS)
    ).withColumns(
        {
            job: when(col("suspect") & ~is_parseable(line, fields), col("line_id"))
            for job, fields in FIELDS_BY_JOB.items()
        }
    )
    job_aggregates = [
        struct(
            lit(job).alias("job"),
            F.min("line_id").alias("first_line_id"),
            count("*").alias("n_lines"),
            count(job).alias("n_bad"),
            F.min(job).alias("first_bad_line_id"),
        )
        for job in FIELDS_BY_JOB
    ]
    stats_by_key = flagged_lines.groupBy(*keys).agg(
        array(*job_aggregates).alias("tallies")
    )
    return stats_by_key.select(*keys, inline("tallies"))
