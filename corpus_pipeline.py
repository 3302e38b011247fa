"""Preprocessing pipeline from raw documents to packed training sequences.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in
shared storage, so losing an executor recomputes at most part of one stage. Every stage except the
last preserves its input columns, including extra ones, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from milepost.llm.corpus import load_documents, materialize
from milepost.llm.exact_dedup import drop_exact_duplicates
from milepost.llm.language import filter_by_language, train_language_model
from milepost.llm.mixing import mix_sources
from milepost.llm.near_dedup import drop_near_duplicates
from milepost.llm.packing import tokenize_and_split, pack_pieces


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and drop texts in no known language.

    Null texts and texts with no letters are dropped. A null ``lang`` alone does not drop a row.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Also drop duplicate and null ids."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so each source, including null, reaches its target weight.

    A document appears up to three times with its original id. Documents with no words are dropped.
    """
    return mix_sources(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the pieces of every row, including repeated rows, into sequences of 2048 tokens.

    Each piece includes its token ``ids`` and their checksum. Use ``assemble_sequences`` to
    concatenate the pieces.
    """
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(tokenize_and_split(docs)).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
