"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_local_path(spark: SparkSession, path: str) -> bool:
    """True for a ``file:`` path, as opposed to HDFS or an object store."""
    fs, _ = _resolve_path(spark, path)
    return fs.getUri().getScheme() == "file"


def validate_output_paths(spark: SparkSession, *paths: str | None) -> None:
    """Fail fast if an output path already exists or is specified more than once."""
    output_paths = [path for path in paths if path is not None]
    if len(set(output_paths)) < len(output_paths):
        raise ValueError(f"each output needs a path of its own: {output_paths}")
    for path in output_paths:
        if exists(spark, path):
            raise FileExistsError(f"refusing to overwrite {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partitions(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the values of the integer partition ``column`` in ``folder``, in ascending order."""
    prefix = f"{column}="
    names = list_names(spark, folder)
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"refusing to overwrite {target}")
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Create a small file atomically by writing to a staging path and renaming it."""
    staging_path = f"{folder}/_draft-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, staging_path, f"{folder}/{name}")


def publish_folder(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Create ``folder`` atomically: call ``write`` on a hidden staging path, then rename it."""
    staging_path = f"{folder.rpartition('/')[0]}/_draft-{uuid4().hex}"
    write(staging_path)
    move(spark, staging_path, folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller created in this run."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def make_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
