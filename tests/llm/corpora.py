"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "_salt _range blob block bucket class_id count first group ids keep_id kept label length lines "
    "lot match offset piece rank row score shard size start tail target dotted.name"
).split()


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows; omitted trailing fields are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def read_table_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def random_text(seed, n_words, vocab_size=50_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    """Return ``text`` after ``n_edits`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        position = rng.randrange(len(words))
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_removed] = [f"edit{seed}x{edit_index}"] * n_added
    return " ".join(words)
