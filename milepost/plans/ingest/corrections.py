"""Merge amended, recovered and withdrawn reports into a stored report table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, pmod, when

from milepost.functions.aggregates import composite_sort_key
from milepost.functions.arithmetic import truncated_div
from milepost.reports import FIELDS
from milepost.sources.scratch import resolve_output_folder
from milepost.sources.tables import REPORT_COLUMNS, load, load_reports
from milepost.sources.upserts import UpsertTable

# A put upserts a full report; a void deletes it. Any other operation is ignored.
PUT = "put"
VOID_OP = "void"

CORRECTION_COLUMNS = ("op", "revision", "correction_id")
STORED_SCHEMA = (
    f"report_id bigint, {REPORT_COLUMNS}, op string, revision int, correction_id bigint, "
    "id_range bigint"
)
ROWS_PER_RANGE = 50_000_000
MIN_RANGES = 8


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest put or void per report, by ``revision`` and then ``correction_id``."""
    sort_key = composite_sort_key("revision", "correction_id")
    is_put = max_by(col("op") == PUT, sort_key)
    return (
        corrections.filter(col("op").isin(PUT, VOID_OP))
        .groupBy("report_id")
        .agg(
            *(
                max_by(name, sort_key).alias(name)
                for name in (*FIELDS, "revision", "correction_id")
            ),
            when(is_put, PUT).otherwise(VOID_OP).alias("op"),
        )
    )


class ReportTable:
    """A report table that merges corrections idempotently, in any order.

    Each corrected row records the correction that produced it, and a withdrawn report is kept as
    a tombstone, so a late-arriving stale correction never overwrites a newer one. The table is
    partitioned by ranges of ``report_id``. Ids increase in arrival order, so corrections to recent
    reports rewrite only recent partitions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.storage = UpsertTable(spark, path, STORED_SCHEMA, "id_range")

    def exists(self) -> bool:
        return self.storage.last_commit().version > 0

    def create(self, reports: DataFrame) -> None:
        if self.exists():
            raise FileExistsError(f"refusing to overwrite {self.storage.path}")
        n_rows, min_id, max_id = reports.agg(
            count("*"), F.min("report_id"), F.max("report_id")
        ).first()
        n_ranges = max(MIN_RANGES, n_rows // ROWS_PER_RANGE)
        layout = {
            "ranges": n_ranges,
            "ids_per_range": (max_id - min_id) // n_ranges + 1 if n_rows else 1,
        }
        originals = reports.select("report_id", *FIELDS, _id_range(layout))

        def insert_initial_rows(
            empty_table: DataFrame, incoming: DataFrame
        ) -> DataFrame:
            return _rebalance_by_range(
                empty_table.unionByName(incoming, allowMissingColumns=True)
            )

        self.storage.upsert(originals, insert_initial_rows, properties=layout)

    def merge(self, corrections: DataFrame) -> None:
        if not self.exists():
            raise FileNotFoundError(f"no report table at {self.storage.path}")
        id_range = _id_range(self.storage.last_commit().properties)
        changes = corrections.filter(col("op").isin(PUT, VOID_OP)).select(
            "report_id", *FIELDS, *CORRECTION_COLUMNS, id_range
        )

        def apply_corrections(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            is_original = col("op").isNull()
            unchanged = stored.filter(is_original).join(
                incoming.select("report_id").distinct(), "report_id", "left_anti"
            )
            latest_corrections = get_latest_corrections(
                stored.filter(~is_original).unionByName(incoming)
            )
            return _rebalance_by_range(
                unchanged.unionByName(latest_corrections.select("*", id_range))
            )

        self.storage.upsert(changes, apply_corrections)

    def read(self) -> DataFrame:
        """Return the current reports, excluding tombstones. ``corrected`` flags rows from a put."""
        active_reports = self.storage.read().filter(~col("op").eqNullSafe(VOID_OP))
        return active_reports.select(
            "report_id", *FIELDS, col("op").isNotNull().alias("corrected")
        )


def merge_report_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the report table if it does not exist, then merge all corrections into it."""
    table = ReportTable(spark, f"{resolve_output_folder(spark, output_dir)}/reports")
    if not table.exists():
        table.create(load_reports(spark, data_dir))
    table.merge(load(spark, data_dir, "report_corrections"))
    return table.read()


def _id_range(layout: dict[str, int]) -> Column:
    range_index = truncated_div("report_id", layout["ids_per_range"])
    return pmod(range_index, lit(layout["ranges"])).alias("id_range")


def _rebalance_by_range(df: DataFrame) -> DataFrame:
    """Rebalance to write few, evenly sized files per range; Spark splits oversized ranges."""
    return df.hint("rebalance", "id_range")
