"""Run each parsing stage in isolation, to debug how a suspect line is parsed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from milepost.functions.event_time import to_timestamp
from milepost.functions.fields import (
    extract_field,
    is_parseable,
    parse_int,
    parse_int_unchecked,
)
from milepost.plans.ingest.validation import FIELDS_BY_JOB
from milepost.reports import FIELDS, REQUIRED_FIELDS
from milepost.sources.lines import (
    LINE_COLUMN,
    parse_lines,
    read_lines,
    restore_text_files,
)
from milepost.sources.tables import load


def text_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines a job reads from its text files, including blanks and duplicates."""
    return read_lines(spark, restore_text_files(spark, data_dir)).select(LINE_COLUMN)


def field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line on commas, without trimming or unquoting; missing fields are null."""
    raw_fields = (
        extract_field(col(LINE_COLUMN), field).alias(field) for field in FIELDS
    )
    return load(spark, data_dir, "report_lines").select("line_id", *raw_fields)


def field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's fields as 32-bit integers; unparseable fields are null."""
    values = (parse_int(col(field)).alias(field) for field in FIELDS)
    return field_texts(spark, data_dir).select("line_id", *values)


def line_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line's time field to an event timestamp, or null if it cannot be parsed."""
    parsed_lines = parse_lines(
        load(spark, data_dir, "report_lines"), ["time_s"], strict=False
    )
    return parsed_lines.select(
        "line_id", "time_s", to_timestamp("time_s").alias("event_time")
    )


def job_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields each core job reads from each line it can parse; unused fields are null."""
    line = col(LINE_COLUMN)

    def parse_job_input(job: str, job_fields: tuple[str, ...]) -> Column:
        values = (
            when(lit(field in job_fields), parse_int_unchecked(line, field)).alias(
                field
            )
            for field in REQUIRED_FIELDS
        )
        return when(
            is_parseable(line, job_fields), struct(lit(job).alias("job"), *values)
        )

    inputs = array(
        *(parse_job_input(job, job_fields) for job, job_fields in FIELDS_BY_JOB.items())
    )
    lines = load(spark, data_dir, "report_lines")
    return lines.select("line_id", inline(inputs)).filter(col("job").isNotNull())
