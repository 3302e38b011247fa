"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

Documents are initially grouped by length. Each pass splits every group on the next chunk of bytes
(the radix digit). A document in a singleton group is unique and needs no further passes; a group
whose text is fully consumed is a set of duplicates. For all other documents, only the unread
suffix goes to the next pass. Bytes are compared directly, so hash collisions cannot merge texts.
"""

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    substr,
    substring,
    translate,
    when,
)

from milepost.llm.corpus import (
    filter_kept_documents,
    deduplicate_by_id,
    materialize,
    texts,
)
from milepost.llm.skew import join_back, join_back_to_wide_rows, with_salt, salt_bitmask


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster, but is only equivalent for pure ASCII text."""
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def group_exact_duplicates(
    docs: DataFrame, fold_case: bool = True, digit_bytes: int = 64, growth: int = 64
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    The largest id in each group of identical texts is kept. With ``fold_case``, ASCII letters are
    compared case-insensitively. Null and empty texts form one group. Rows that share an id are
    deduplicated first, keeping the greatest text.

    The first digit is ``digit_bytes`` long and each later one is ``growth`` times as long, so the
    defaults need at most five passes for any text. Neither parameter affects the result.
    """
    return _group_by_text(
        deduplicate_by_id(texts(docs)), fold_case, digit_bytes, growth
    )


def drop_exact_duplicates(docs: DataFrame, fold_case: bool = True) -> DataFrame:
    """Return one row per document kept by ``group_exact_duplicates``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return filter_kept_documents(docs, group_exact_duplicates(docs, fold_case))


def _group_by_text(
    docs: DataFrame, fold_case: bool, digit_bytes: int, growth: int
) -> DataFrame:
    if digit_bytes < 1 or growth < 1:
        raise ValueError("digit_bytes and growth must be at least 1")
    pending_df = docs.select(
        "doc_id",
        lit(0).cast("bigint").alias("group"),
        octet_length("text").alias("unread"),
        col("text").cast("binary").alias("tail"),
    )
    resolved_dfs = []
    while digit_bytes > 0:
        # Only the first pass covers the whole corpus and has digits short enough to broadcast.
        join_fn = join_back if resolved_dfs else join_back_to_wide_rows
        refined_df = materialize(
            _refine_groups(pending_df, digit_bytes, fold_case, join_fn)
        )
        resolved_dfs.append(
            refined_df.filter(col("unread") == 0).select(
                "doc_id", "group", "group_size"
            )
        )
        pending_df = refined_df.filter(col("unread") > 0).drop("group_size")
        digit_bytes = min(
            digit_bytes * growth, refined_df.agg(F.max("unread")).first()[0] or 0
        )

    keep_id = coalesce("group", "doc_id")
    return (
        docs.select("doc_id")
        .join(reduce(DataFrame.union, resolved_dfs), "doc_id", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (keep_id == col("doc_id")).alias("kept"),
        )
    )


def _refine_groups(
    pending_df: DataFrame, digit_bytes: int, fold_case: bool, join_fn: Callable
) -> DataFrame:
    """Split groups on the next digit, label each with its largest id, and drop singletons."""
    # Latin-1 maps every byte to one character, so a digit can safely end inside a UTF-8 sequence.
    digit = decode(substring("tail", 1, digit_bytes), "ISO-8859-1")
    salted_df = with_salt(pending_df, "doc_id").withColumns(
        {
            "digit": ascii_lower(digit) if fold_case else digit,
            "tail": substr("tail", lit(digit_bytes + 1)),
        }
    )
    join_keys = ["group", "unread", "digit"]
    candidate_groups_df = (
        salted_df.groupBy(*join_keys)
        .agg(
            F.max("doc_id").alias("largest_id"),
            count("*").alias("group_size"),
            salt_bitmask(),
        )
        .filter(col("group_size") > 1)
    )
    return join_fn(salted_df, candidate_groups_df, join_keys).select(
        "doc_id",
        col("largest_id").alias("group"),
        greatest(col("unread") - digit_bytes, lit(0)).alias("unread"),
        "tail",
        "group_size",
    )
