"""Queries that run each corpus operator on its full table, as functions of ``(spark, data_dir)``.

Large outputs such as token ids are replaced with a checksum.
"""

from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from milepost.llm.corpus import (
    load_documents,
    load_embeddings,
    deduplicate_by_id,
    texts,
)
from milepost.llm.exact_dedup import ascii_lower, group_exact_duplicates
from milepost.llm.language import train_language_model
from milepost.llm.line_dedup import remove_repeated_lines
from milepost.llm.mixing import mix_sources
from milepost.llm.near_dedup import group_near_duplicates
from milepost.llm.neighbours import build_index, find_nearest_neighbours
from milepost.llm.packing import ID_TYPE, tokenize_and_split, pack_pieces
from milepost.llm.secret_scan import BASE_RULES, scan_for_secrets
from milepost.llm.token_files import write_token_files
from milepost.sources.scratch import resolve_output_folder

QUERY_ID_STRIDE = 50
FOLDS, HELD_OUT_FOLD = 4, 2


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each whose id is divisible by 50."""
    vectors = load_embeddings(spark, data_dir)
    queries = vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return find_nearest_neighbours(build_index(vectors), queries)


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and return a per-document summary of their contents."""

    @arrow_udf("bigint")
    def checksum(token_lists: pa.Array) -> pa.Array:
        return pa.array(
            [crc32(ids.values.to_numpy().astype(ID_TYPE)) for ids in token_lists],
            pa.int64(),
        )

    token_dir = f"{resolve_output_folder(spark, output_dir)}/token_files"
    stored_docs = write_token_files(
        load_documents(spark, data_dir), token_dir
    ).documents()
    return stored_docs.withColumn("ids_crc32", checksum("ids")).drop("ids")


def document_secrets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and locate the secrets in each document. Set ``output_dir`` to persist the ledger."""
    ledger_dir = f"{resolve_output_folder(spark, output_dir)}/secret_ledger"
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_for_secrets(load_documents(spark, data_dir), ledger_dir).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return group_near_duplicates(load_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    pieces = tokenize_and_split(load_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its normalized text."""
    docs = load_documents(spark, data_dir)
    digest = sha2(ascii_lower(col("text")), 256).alias("text_sha256")
    digests = deduplicate_by_id(texts(docs)).select("doc_id", digest)
    return group_exact_duplicates(docs).join(digests, "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load_documents(spark, data_dir)
    is_held_out = F.crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    model = train_language_model(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.predict(col("text")).alias("prediction"),
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document with source weights 1, 2, 3, 1, ..."""
    return mix_sources(load_documents(spark, data_dir)).usage()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of three or more lines from each document."""
    return remove_repeated_lines(load_documents(spark, data_dir))
