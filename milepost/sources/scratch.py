"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from milepost.session import is_local
from milepost.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only a local session falls back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = files.make_temp_folder(
            spark, f"file://{tempfile.gettempdir()}", "milepost"
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder in shared storage that lasts until the application ends."""
    return files.make_temp_folder(spark, get_shared_folder(spark), "milepost")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder."""
    return output_dir or make_scratch_folder(spark)


def checkpoint_to_shared_folder(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to avoid recomputation and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
