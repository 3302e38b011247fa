"""Corpus table loaders and common pre- and post-processing steps for operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    struct,
    to_json,
)

from milepost.llm.batches import configure_small_batches
from milepost.operators.joins import broadcast_if_small
from milepost.sources.scratch import make_scratch_folder

# Keep row groups small, because the Parquet writer buffers a whole row group in memory.
STAGING_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 * 2**20}


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    path = f"{make_scratch_folder(df.sparkSession)}/rows"
    df.write.options(**STAGING_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop null ids and keep the row with the greatest ``order_col`` for each id.

    The duplicate check reads only the id column, so a table with unique ids is not shuffled.
    """
    df = df.filter(col(id_col).isNotNull())
    n_rows, n_ids = df.agg(count(id_col), count_distinct(id_col)).first()
    if n_rows == n_ids:
        return df
    rank_col = f"rank_{uuid4().hex}"
    window = Window.partitionBy(id_col).orderBy(desc(order_col), to_json(struct("*")))
    return (
        df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag in ``decisions`` is false, preserving the schema."""
    dropped = materialize(decisions.filter(~col("kept")).select("doc_id"))
    return docs.join(
        broadcast_if_small(dropped), docs["doc_id"] == dropped["doc_id"], "left_anti"
    )
