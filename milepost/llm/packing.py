"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Planning needs only the histogram of piece lengths, whose size is bounded by the capacity. The plan
is a table of slots per length, and a join assigns the n-th piece of each length to the n-th slot.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from milepost.llm.batches import map_text_batches
from milepost.llm.configurations import Configuration, plan_sequences
from milepost.llm.corpus import materialize, texts
from milepost.llm.skew import with_shuffled_offsets
from milepost.llm.tokens import END_ID, Encoder, broadcast_tokenizer
from milepost.operators.joins import broadcast_if_small

SEQUENCE_LENGTH = 2048
ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Each piece has ``doc_id``,
    ``piece`` (zero-based), ``start`` (offset in the document), ``length``, and ``ids``
    (little-endian uint32). A null or empty text yields just ``end_id``. Duplicate rows yield
    duplicate pieces, preserving intentional repeats in a data mix.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer, end_id)
        for batch in batches:
            yield _build_pieces_batch(
                batch["doc_id"], encoder.encode(batch["text"]), capacity
            )

    return map_text_batches(texts(docs), tokenize_batches, PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved. Pieces of
    equal length are assigned in a deterministic pseudorandom order, so results are reproducible.
    """
    wrapped = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    indexed = materialize(wrapped.withColumn("row_no", monotonically_increasing_id()))
    lengths = indexed.select("row_no", "row.doc_id", "row.piece", "row.length")
    histogram = dict(lengths.groupBy("length").count().limit(capacity + 1).collect())
    slot_ranges = _build_slot_ranges(
        pieces.sparkSession, plan_sequences(histogram, capacity)
    )
    index_in_range = col("rank") - col("first_rank")
    assignments = materialize(
        with_shuffled_offsets(lengths, "length", ["doc_id", "piece"], lit(1), "rank")
        .join(broadcast_if_small(slot_ranges), "length")
        .filter((index_in_range >= 0) & (index_in_range < col("n_sequences")))
        .select(
            "row_no",
            (col("first_sequence") + index_in_range).alias("sequence_id"),
            "offset",
        )
    )
    packed = indexed.join(broadcast_if_small(assignments), "row_no")
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and their source ``parts``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "piece", "length")))
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        parts.alias("parts"),
    )


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    n_tokens = np.diff(token_ids.offsets.to_numpy()).astype(np.int64)
    n_pieces = -(-n_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(token_ids)), n_pieces)
    piece_idx = np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
    end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    byte_offsets = (
        np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
        * ID_TYPE.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.values.to_numpy().astype(ID_TYPE)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def _build_slot_ranges(
    spark: SparkSession, plan: Mapping[Configuration, int]
) -> DataFrame:
    """Return the range of piece ranks and sequence ids for each slot of each configuration."""
    column_names = ("length", "first_rank", "n_sequences", "first_sequence", "offset")
    ranges = []
    next_rank = Counter()
    next_sequence = 0
    for configuration, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length in configuration:
            ranges.append((length, next_rank[length], count, next_sequence, offset))
            next_rank[length] += count
            offset += length
        next_sequence += count
    columns = np.array(ranges, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
