"""Read report text files and parse their lines into typed reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from milepost.functions.evaluation import evaluate_once
from milepost.functions.fields import is_parseable, parse_int_unchecked
from milepost.sources.scratch import checkpoint_to_shared_folder, make_scratch_folder
from milepost.sources.tables import load

LINE_COLUMN = "raw_line"
READABLE_COLUMN = "readable"
UNREADABLE_LINE_ERROR = "unreadable report line"
# Shared so that batch jobs, streams and checks all list the same files: every file at any depth,
# except for names that begin with a dot or an underscore.
FILE_LISTING_OPTIONS = {"recursiveFileLookup": "true"}


def line_columns() -> list[Column]:
    """Return the ``file_name`` and ``raw_line`` columns for a batch or streaming text scan."""
    return [
        col("_metadata.file_path").alias("file_name"),
        col("value").alias(LINE_COLUMN),
    ]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the file, folder or glob at ``path``, including blank lines."""
    return spark.read.options(**FILE_LISTING_OPTIONS).text(path).select(*line_columns())


def with_read_positions(text_df: DataFrame) -> DataFrame:
    """Add each line's file ``split`` and a ``line_id`` that is consecutive within that split.

    Splits sort in read order. Spark sizes them based on the executors available at scan time, so
    positions from different scans must never be combined.
    """
    split = struct("_metadata.file_name", "_metadata.file_block_start")
    return text_df.withColumns(
        {"split": split, "line_id": monotonically_increasing_id()}
    )


def line_number_offset(*keys: str) -> Column:
    """Return the offset from ``line_id`` to a 1-based line number across all splits of a key.

    Expects one row per split, with that split's ``n_lines`` and ``first_line_id``.
    """
    cumulative_lines = F.sum("n_lines").over(Window.partitionBy(*keys).orderBy("split"))
    return cumulative_lines - col("n_lines") - col("first_line_id") + 1


def restore_text_files(spark: SparkSession, data_dir: str) -> str:
    """Export the ``report_lines`` table as text files in scratch storage and return the folder."""
    folder = f"{make_scratch_folder(spark)}/lines"
    load(spark, data_dir, "report_lines").select(LINE_COLUMN).write.text(folder)
    return folder


def parse_lines(
    lines_df: DataFrame,
    fields: Sequence[str],
    strict: bool = True,
    is_readable: Column | None = None,
) -> DataFrame:
    """Add a ``readable`` flag and an integer column per field, which is null for malformed lines.

    If ``strict``, a malformed line fails the job, even if a later filter would drop it.
    By default a line is readable if all ``fields`` parse; ``is_readable`` overrides that check.
    """
    line = col(LINE_COLUMN)
    if is_readable is None:
        is_readable = is_parseable(line, fields)
    if strict:
        error_message = format_string(
            f"{UNREADABLE_LINE_ERROR} in %s: '%s'", "file_name", line
        )
        is_readable = when(is_readable, True).otherwise(raise_error(error_message))
    flagged_df = lines_df.withColumn(READABLE_COLUMN, evaluate_once(is_readable))
    return flagged_df.withColumns(
        {
            field: when(col(READABLE_COLUMN), parse_int_unchecked(line, field))
            for field in fields
        }
    )


def filter_unreadable_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return lines_df.filter(~is_parseable(col(LINE_COLUMN), fields))


def read_reports(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    wanted: Column,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read ``fields`` from the text files at ``path``, keeping reports that match ``wanted``.

    A malformed line fails the job unless ``quarantine_path`` is given, in which case such lines
    are written there as a Parquet table of ``file_name`` and ``raw_line``. The input is scanned
    once either way.
    """
    parsed_df = parse_lines(
        read_lines(spark, path), fields, strict=quarantine_path is None
    )
    if quarantine_path is not None:
        is_malformed = ~col(READABLE_COLUMN)
        source = when(is_malformed, struct("file_name", LINE_COLUMN)).alias("source")
        parsed_df = checkpoint_to_shared_folder(
            parsed_df.filter(is_malformed | wanted).select(
                READABLE_COLUMN, source, *fields
            )
        )
        parsed_df.filter(is_malformed).select("source.*").write.parquet(quarantine_path)
    return parsed_df.filter(col(READABLE_COLUMN) & wanted).select(*fields)
