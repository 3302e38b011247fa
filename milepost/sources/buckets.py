"""Parquet folders bucketed by key, so that joins on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so the folders are temporarily registered
as an external table while in use. Dropping the table does not delete its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from milepost.sources import files


@dataclass(frozen=True)
class BucketSpec:
    """A bucket layout equivalent to hash partitioning by ``keys`` into ``count`` partitions."""

    spark: SparkSession
    keys: tuple[str, ...]
    count: int

    def save(self, writer: DataFrameWriter, path: str) -> None:
        with self._catalog_entry() as table_name:
            bucketed_writer = writer.bucketBy(self.count, *self.keys)
            bucketed_writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(self.spark, path)
            )

    @contextmanager
    def scan(
        self, root: str, folders: Sequence[str], schema: str
    ) -> Iterator[DataFrame]:
        """Read ``folders`` under ``root``; all must have been written with this bucket spec."""
        root = files.qualify_path(self.spark, root)
        paths = {
            f"path_{index}": f"{root}/{folder}" for index, folder in enumerate(folders)
        }
        partition_clauses = " ".join(
            f"PARTITION (_folder = '{key}') LOCATION {{{key}}}" for key in paths
        )
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema}, _folder string) USING parquet "
                f"PARTITIONED BY (_folder) CLUSTERED BY ({', '.join(self.keys)}) "
                f"INTO {self.count} BUCKETS LOCATION {{root}}",
                root=root,
            )
            self.spark.sql(f"ALTER TABLE {table_name} ADD {partition_clauses}", **paths)
            yield self.spark.table(table_name).drop("_folder")

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        table_name = f"milepost_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
