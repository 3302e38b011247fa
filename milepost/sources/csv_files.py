"""Write job results as CSV in column order, without a header or quotes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from milepost.sources.scratch import checkpoint_to_shared_folder


def write_csv(df: DataFrame, path: str | None, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back; return it unchanged if ``path`` is None."""
    if path is None:
        return df
    df.write.partitionBy(*partition_by).csv(path)
    return df.sparkSession.read.schema(df.schema).csv(path).select(*df.columns)


def write_csv_branches(
    df: DataFrame,
    branches: Sequence[tuple[Callable[[DataFrame], DataFrame], str | None]],
) -> list[DataFrame]:
    """Apply each ``(transform, optional path)`` branch, computing ``df`` once for all writes."""
    if sum(path is not None for _, path in branches) > 1:
        df = checkpoint_to_shared_folder(df)
    return [write_csv(transform(df), path) for transform, path in branches]
