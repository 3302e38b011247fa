"""Exact percentiles from value counts, so that no task has to hold all rows of a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count rows per key and value: ``n``, cumulative ``n_up_to`` and key total ``n_all``."""
    window = Window.partitionBy(*keys)
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("n"))
    return counts.withColumns(
        {
            "n_up_to": F.sum("n").over(window.orderBy(value_col)),
            "n_all": F.sum("n").over(window),
        }
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a histogram to its nearest-rank percentile, with ``percent`` from 0 to 100."""
    return F.min(when(col("n_up_to") * 100 >= col("n_all") * percent, col(value_col)))
