"""Export stored reports as time-ordered text files that can be replayed through the core jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from milepost.functions.fields import format_line
from milepost.operators.joins import broadcast_if_small
from milepost.plans.cells import hour_start
from milepost.reports import FIELDS, REQUIRED_FIELDS, all_not_null
from milepost.session import shuffle_partitions
from milepost.sources.files import list_partitions, validate_output_paths
from milepost.sources.lines import LINE_COLUMN, line_number_offset, with_read_positions
from milepost.sources.scratch import checkpoint_to_shared_folder, resolve_output_folder
from milepost.sources.tables import load_reports

PARTITION_COLUMNS = ("xway", "hour_start")
PARTITION_SCHEMA = "xway bigint, hour_start bigint"
LINE_SORT_COLUMNS = (*PARTITION_COLUMNS, "time_s", "report_id")
# Spark zero-pads the task number in file names to five digits; more would break their sort order.
MAX_WRITE_TASKS = 99_999


def write_replay_files(reports: DataFrame, path: str) -> None:
    """Write text files partitioned by expressway and hour, with file names sorting in time order.

    Range partitioning spreads a high-volume expressway hour over as many tasks and files as needed.
    """
    spark = reports.sparkSession
    validate_output_paths(spark, path)
    n_partitions = min(MAX_WRITE_TASKS, shuffle_partitions(spark))
    (
        reports.filter(all_not_null(*REQUIRED_FIELDS))
        .select("report_id", *FIELDS, hour_start())
        .repartitionByRange(n_partitions, *LINE_SORT_COLUMNS)
        .sortWithinPartitions(*LINE_SORT_COLUMNS)
        .select(format_line().alias(LINE_COLUMN), *PARTITION_COLUMNS)
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*PARTITION_COLUMNS)
        .text(path)
    )


def read_replay_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported lines, with a 1-based ``line_no`` in read order per partition folder."""
    if not list_partitions(spark, path, PARTITION_COLUMNS[0]):
        return spark.createDataFrame(
            [], f"{PARTITION_SCHEMA}, line_no bigint, {LINE_COLUMN} string"
        )
    raw_lines = spark.read.schema(f"{LINE_COLUMN} string, {PARTITION_SCHEMA}").text(
        path
    )
    lines = checkpoint_to_shared_folder(with_read_positions(raw_lines))
    split_offsets = checkpoint_to_shared_folder(
        lines.groupBy(*PARTITION_COLUMNS, "split")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
        .select(
            *PARTITION_COLUMNS,
            "split",
            line_number_offset(*PARTITION_COLUMNS).alias("shift"),
        )
    )
    return lines.join(
        broadcast_if_small(split_offsets), [*PARTITION_COLUMNS, "split"]
    ).select(
        *PARTITION_COLUMNS,
        (col("line_id") + col("shift")).alias("line_no"),
        LINE_COLUMN,
    )


def export_replay_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the reports as time-ordered text files, and return their lines with line numbers."""
    path = f"{resolve_output_folder(spark, output_dir)}/replay"
    write_replay_files(load_reports(spark, data_dir), path)
    return read_replay_files(spark, path)
