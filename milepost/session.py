"""Spark session helpers and the size thresholds at which operators switch strategy."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MIN_PARTITION_ROWS = 50_000
# Config keys for input split size, shuffle partition size and Parquet row group size.
TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "parquet.block.size",
)
OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_WRITERS = 16
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that session config can override. It affects execution, never results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast table.
BROADCAST_BYTES = ConfigurableLimit("spark.milepost.broadcastBytes", 32 * 2**20)
# Minimum rows per block when splitting a hot key.
BLOCK_ROWS = ConfigurableLimit("spark.milepost.blockRows", 50_000)
# Maximum number of graph edges that one task searches in memory.
TASK_EDGES = ConfigurableLimit("spark.milepost.taskEdges", 250_000)
# Rows per task for high-cardinality aggregations, with nearly as many groups as rows.
TASK_ROWS = ConfigurableLimit("spark.milepost.taskRows", 200_000)
# Compressed input bytes per task that buffers its rows; they are ten times larger in memory.
TASK_BYTES = ConfigurableLimit("spark.milepost.taskBytes", 8 * 2**20)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("milepost")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """True if Spark runs in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for ``row_count`` rows, capped at the session's shuffle partitions.

    Intended for the few shuffles that adaptive query execution cannot coalesce.
    """
    return min(shuffle_partitions(spark), row_count // MIN_PARTITION_ROWS + 1)


def small_task_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings that cap task size, so that larger inputs produce more tasks.

    By default, Spark gives each core one input split of up to 128 MB of compressed data.
    Session values below ``TASK_BYTES`` are preserved. Partitioned writes use concurrent writers,
    each buffering one row group, instead of first sorting all of a task's rows.
    """
    max_bytes = TASK_BYTES.of(spark)
    sizes = {
        key: min(max_bytes, _parse_bytes(spark.conf.get(key, str(max_bytes))))
        for key in TASK_SIZE_SETTINGS
    }
    return {
        **sizes,
        OPEN_WRITERS_SETTING: spark.conf.get(
            OPEN_WRITERS_SETTING, str(MAX_OPEN_WRITERS)
        ),
    }


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        for future in [pool.submit(action) for action in thread_targets]:
            future.result()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply runtime settings inside the ``with`` block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``4096``, ``64k`` or ``16MB``, into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
