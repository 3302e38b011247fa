"""A partitioned Parquet table with atomic, copy-on-write upserts.

An upsert writes the affected partitions to a new folder, then publishes a small commit file that
maps each partition to its current location. Nothing is overwritten, so an interrupted run leaves
the table unchanged and readers never see a partial upsert. A table supports only one writer at a
time.
"""

from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from milepost.session import shuffle_partitions
from milepost.sources import files
from milepost.sources.buckets import BucketSpec
from milepost.sources.journal import Journal

FOLDER_COLUMN = "part"


@dataclass(frozen=True)
class Commit:
    """A table version: each partition's folder and bucket count, and the batches applied so far."""

    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    batches: list[int] = field(default_factory=list)
    properties: dict[str, int] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class UpsertTable:
    """A table at ``path``, partitioned by the non-null integer column ``partition_by``.

    With ``bucket_by``, each partition is written with one bucket per shuffle partition. As long as
    that count is unchanged, a merge that joins on the bucket columns shuffles no existing rows.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    bucket_by: tuple[str, ...] = ()

    def last_commit(self) -> Commit:
        return Commit(**self._commits().last(default={}))

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruned to the given partitions."""
        folders = self.last_commit().folders
        selected = (
            folders.keys()
            if partitions is None
            else folders.keys() & map(str, partitions)
        )
        return self._scan(folders[value] for value in selected)

    def upsert(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batches: Iterable[int] = (),
        properties: dict[str, int] | None = None,
        touches: Iterable[int] | None = None,
    ) -> None:
        """Replace the affected partitions with ``merge_fn(existing_df, changes_df)``.

        ``batches`` and ``properties`` are recorded in the same commit, so a caller can tell after
        a restart what has been applied. If the affected partitions are already known, pass them
        as ``touches`` to avoid an extra scan of ``changes_df``.
        """
        previous = self.last_commit()
        if touches is None:
            touches = self._partitions_of(changes_df) if previous.folders else ()
        affected = previous.folders.keys() & map(str, touches)
        bucket_spec = BucketSpec(
            self.spark, self.bucket_by, shuffle_partitions(self.spark)
        )
        with self._open(previous, affected, bucket_spec) as existing_df:
            new_folders = self._write(merge_fn(existing_df, changes_df), bucket_spec)
        unchanged_folders = {
            value: previous.folders[value]
            for value in previous.folders.keys() - affected
        }
        bucket_counts = {
            value: previous.buckets[value]
            for value in previous.buckets.keys() - affected
        }
        commit = Commit(
            version=previous.version + 1,
            folders=unchanged_folders | new_folders,
            batches=sorted({*previous.batches, *batches}),
            properties=previous.properties | (properties or {}),
            buckets=bucket_counts
            | dict.fromkeys(new_folders if self.bucket_by else (), bucket_spec.count),
        )
        self._commits().append(asdict(commit), commit.version)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and interrupted runs, for a retention job to delete."""
        all_folders = (
            folder
            for name in files.list_names(self.spark, f"{self.path}/data")
            for folder in self._partition_folders(f"data/{name}").values()
        )
        live_folders = set(self.last_commit().folders.values())
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in live_folders
        ]

    def _commits(self) -> Journal:
        return Journal(self.spark, f"{self.path}/commits")

    def _partitions_of(self, changes_df: DataFrame) -> list[int]:
        return changes_df.agg(collect_set(self.partition_by)).first()[0]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = sorted(f"{self.path}/{folder}" for folder in folders)
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _open(
        self, commit: Commit, partitions: set[str], bucket_spec: BucketSpec
    ) -> AbstractContextManager[DataFrame]:
        """Read ``partitions``, using a bucketed scan if all of them match ``bucket_spec``."""
        folders = sorted(commit.folders[value] for value in partitions)
        if {commit.buckets.get(value) for value in partitions} == {
            bucket_spec.count
        } and bucket_spec.keys:
            return bucket_spec.scan(self.path, folders, self.schema)
        return nullcontext(self._scan(folders))

    def _write(self, df: DataFrame, bucket_spec: BucketSpec) -> dict[str, str]:
        folder = f"data/{uuid4().hex}"
        output_df = df.withColumn(FOLDER_COLUMN, col(self.partition_by))
        writer = output_df.write.partitionBy(FOLDER_COLUMN)
        if bucket_spec.keys:
            bucket_spec.save(writer, f"{self.path}/{folder}")
        else:
            writer.parquet(f"{self.path}/{folder}")
        return self._partition_folders(folder)

    def _partition_folders(self, folder: str) -> dict[str, str]:
        values = files.list_partitions(
            self.spark, f"{self.path}/{folder}", FOLDER_COLUMN
        )
        return {str(value): f"{folder}/{FOLDER_COLUMN}={value}" for value in values}
