"""Tables that a streaming job writes incrementally, one folder per step.

Each folder is published by an atomic rename once complete. Writes are idempotent: a retried step
finds its folder and writes nothing. Any reader, Spark or not, therefore sees each row exactly once.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.sources import files

COMPACTION_INTERVAL = 16


class StepTable:
    """An append-only table partitioned as ``<path>/step=<n>``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.schema = StructType.fromDDL(schema)

    def put(self, step: int, df: DataFrame) -> None:
        if not files.exists(self.spark, self.folder(step)):
            writer = df.select(*self.schema.names).write.format(self.file_format)
            files.publish_folder(self.spark, self.folder(step), writer.save)

    def read(self, steps: Iterable[int] | None = None) -> DataFrame:
        """Read the given steps, or all steps by default."""
        paths = [self.path] if steps is None else map(self.folder, steps)
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).format(self.file_format)
        return reader.load(existing_paths).select(*self.schema.names)

    def folder(self, step: int) -> str:
        return f"{self.path}/step={step}"


class KeyedTable:
    """A merge-on-read table with one row per key, where each step writes only the changed keys.

    ``merge_fn`` reduces its input to one row per key and is applied on read. Steps are numbered
    consecutively from 1. Every 16th step compacts the previous 15, every 256th the previous 255,
    and so on, so reads scan few folders and a row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._changes = StepTable(spark, path, schema)
        self._merge = merge_fn
        self._made_here: set[int] = set()

    def upsert(self, step: int, changes_df: DataFrame) -> None:
        """Write ``changes_df`` and delete superseded folders that this instance created."""
        spark = self._changes.spark
        step_folder = self._changes.folder
        if files.exists(spark, step_folder(step)):
            return
        if steps_to_compact := _live_steps(step - 1) - _live_steps(step):
            changes_df = changes_df.unionByName(self._changes.read(steps_to_compact))
        self._changes.put(step, self._merge(changes_df))
        # Retain the previous version for one more step so that in-flight reads can finish.
        for superseded_step in self._made_here - _live_steps(step - 1):
            files.remove_folder(spark, step_folder(superseded_step))
        self._made_here = self._made_here & _live_steps(step - 1) | {step}

    def read(self, as_of_step: int | None = None) -> DataFrame:
        step = max(self._stored(), default=0) if as_of_step is None else as_of_step
        return self._merge(self._changes.read(_live_steps(step)))

    def unused_folders(self) -> list[str]:
        """List superseded folders left by earlier runs, for a retention job to delete."""
        stored_steps = self._stored()
        live_steps = _live_steps(max(stored_steps, default=0))
        return [
            self._changes.folder(step)
            for step in stored_steps
            if step not in live_steps
        ]

    def _stored(self) -> list[int]:
        return files.list_partitions(self._changes.spark, self._changes.path, "step")


def _live_steps(step: int) -> set[int]:
    """Return the steps whose folders make up the table's snapshot as of ``step``."""
    steps, stride = set(), 1
    while step:
        steps.add(step)
        while step % (stride * COMPACTION_INTERVAL) == 0:
            stride *= COMPACTION_INTERVAL
        step -= stride
    return steps
