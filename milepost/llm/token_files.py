"""Store a tokenized corpus as Parquet files laid out for selective reads.

``tokens/`` has one file per shard (a range of document ids) and one row per document: ``doc_id``,
``shard``, ``shard_offset``, ``n_tokens`` and the array ``ids``. ``shards/`` holds each shard's
start offset in the corpus token stream and is written last. Reads that omit ``ids`` never touch
token pages, and statistics and page indexes let reads by id or position skip unrelated pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, spark_partition_id

from milepost.llm.batches import map_text_batches
from milepost.llm.corpus import texts
from milepost.llm.tokens import END_ID, Encoder, broadcast_tokenizer
from milepost.operators.joins import broadcast_if_small
from milepost.sources import files

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids array<int>"
)
SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"


@dataclass(frozen=True)
class FileLayout:
    """Parquet writer settings for token files.

    ``encoding`` is "dictionary", which suits natural text, or "delta" (bit-packed deltas).
    A page is the smallest unit a selective read decodes; a row group is the most a writer buffers.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be dictionary or delta, not {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # One row can be a whole book, so sizes are checked far more often than by default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenFileReader:
    """Reads a folder written by ``write_token_files``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``."""
        return self._positioned(self._tokens())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` of each document slice in ``[start, end)``.

        Matching documents are first located without reading ``ids``, so only their token pages are
        decoded.
        """
        slice_offset = greatest(start - col("start"), lit(0))
        slice_length = least(end - col("start"), col("n_tokens")) - slice_offset
        matching_shards = self._shards().filter(
            (col("shard_start") < end)
            & (col("shard_start") + col("shard_tokens") > start)
        )
        shard_range = matching_shards.agg(F.min("shard"), F.max("shard")).first()
        candidates = self._tokens().filter(col("shard").between(*shard_range))
        overlapping = self._positioned(candidates).filter(slice_length > 0)
        id_range = overlapping.agg(F.min("doc_id"), F.max("doc_id")).first()
        return overlapping.filter(col("doc_id").between(*id_range)).select(
            "doc_id",
            (col("start") + slice_offset).alias("start"),
            F.slice(
                "ids", (slice_offset + 1).cast("int"), slice_length.cast("int")
            ).alias("ids"),
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(TOKENS_SCHEMA).parquet(f"{self.folder}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARDS_SCHEMA).parquet(f"{self.folder}/shards")

    def _positioned(self, tokens: DataFrame) -> DataFrame:
        start = (col("shard_start") + col("shard_offset")).alias("start")
        shards = broadcast_if_small(self._shards())
        return tokens.join(shards, "shard").select("doc_id", start, "n_tokens", "ids")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    layout: FileLayout = FileLayout(),
) -> TokenFileReader:
    """Tokenize each text in full, append ``end_id`` and write in ascending ``doc_id`` order.

    A null or empty text encodes to just ``end_id``. Rows with duplicate ids are all written,
    ordered by text. Fails if ``folder`` already exists.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    files.validate_output_paths(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer, end_id)
        tokens_written = 0
        for batch in batches:
            ids = encoder.encode(batch["text"])
            offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "shard_offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                }
            )
            tokens_written = offsets[-1]

    # Texts are smaller than their token ids, so shuffle and sort before encoding.
    shards = (
        texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
    )
    encoded = map_text_batches(shards, encode_shard, TOKENS_SCHEMA)
    encoded.write.options(**options).parquet(f"{folder}/tokens")
    stored = spark.read.schema(TOKENS_SCHEMA).parquet(f"{folder}/tokens")
    _compute_shard_offsets(stored).write.parquet(f"{folder}/shards")
    return TokenFileReader(spark, folder)


def _compute_shard_offsets(tokens: DataFrame) -> DataFrame:
    """Compute shard start offsets as a running total. The window sees only one row per file."""
    sizes = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col("shard_tokens")
    return sizes.select("shard", start.alias("shard_start"), "shard_tokens")
