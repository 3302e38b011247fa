"""Input table schemas and I/O. Each table is a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

REPORT_COLUMNS = (
    "time_s int, vid bigint, spd int, xway bigint, lane int, dir int, seg int, pos int"
)

SCHEMAS = {
    "position_reports": f"report_id bigint, {REPORT_COLUMNS}, received_s int, delivery int",
    "report_lines": "line_id bigint, file_name string, delivery int, raw_line string",
    "report_corrections": (
        f"correction_id bigint, report_id bigint, revision int, op string, {REPORT_COLUMNS}"
    ),
    "vehicles": "vid bigint, plate string, vehicle_class string, fleet_id bigint",
    "speed_zones": "zone_id bigint, speed_limit int, window_s int, start_seg int, end_seg int",
    "road_segments": (
        "segment_id bigint, xway bigint, dir int, seg int, posted_limit int, toll_cents int, "
        "has_depot boolean"
    ),
    "road_links": "link_id bigint, from_segment_id bigint, to_segment_id bigint, ramp_s int",
    "limit_changes": "change_id bigint, xway bigint, dir int, seg int, from_s int, shown_limit int",
    "incident_log": (
        "incident_id bigint, xway bigint, dir int, seg int, start_s int, end_s int, kind string, "
        "note string"
    ),
    "detector_counts": (
        "reading_id bigint, detector_id bigint, segment_id bigint, start_s int, n_vehicles int, "
        "mean_spd int"
    ),
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "position_reports")


def store(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
