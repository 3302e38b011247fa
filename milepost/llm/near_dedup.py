"""Near-duplicate detection with Order MinHash, verified by banded edit distance.

Two documents match if the edit similarity of their word shingle sequences (1 - distance / longer
length) meets a threshold. Clusters are the connected components of the match graph. A sketch is the
few lowest-hashing shingles under one permutation, kept in text order (Marcais, DeBlasio, Pandey and
Kingsford, "Locality-sensitive hashing for the edit distance", 2019). Documents with an equal sketch
share an LSH bucket.

Buckets are neither capped nor expanded into all pairs, yet any two documents in a bucket are either
clustered together or shown not to match:

1. Deduplicate documents with identical shingles.
2. Compare each bucket member with the bucket's lowest-id document, resolving groups of duplicates.
3. In large buckets that still span several clusters, prune documents that share too few shingles
   with all other clusters combined. This removes documents that only quote the same passage.
4. Compare the documents outside each bucket's largest cluster with the whole bucket, in blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from milepost.functions.arithmetic import truncated_div
from milepost.llm.batches import map_text_batches
from milepost.llm.corpus import (
    filter_kept_documents,
    deduplicate_by_id,
    materialize,
    texts,
)
from milepost.llm.shingles import (
    banded_edit_distance,
    label_occurrences,
    order_minhash,
    permutation_seeds,
    shingle_hashes,
)
from milepost.llm.skew import join_back, with_salt, salt_bitmask
from milepost.operators.components import connected_components
from milepost.operators.joins import broadcast_if_small

SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
)
# A bucket's lowest-id document is replicated once per chunk of this many members.
MEMBERS_PER_CHUNK = 32


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair exactly at the default threshold shares about two thirds of its shingles, so the false
    negative rate is (1 - (2/3) ** minima) ** sketches, or 2 in 10,000. At a similarity of 0.9 it is
    below 1 in 100 million. ``crowded_members`` and ``block_shingles`` only control how the work is
    partitioned and never affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minima: int = 3
    sketches: int = 24
    crowded_members: int = 256
    block_shingles: int = 2**18

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.minima, self.sketches, self.block_shingles) < 1:
            raise ValueError(
                "shingle_words, minima, sketches and block_shingles must be positive"
            )

    def least_shared(self, length):
        """Return the minimum number of aligned shingles for a match, less a rounding tolerance.

        ``length`` is the shingle count of the longer document.
        """
        return length * self.threshold - 1e-9


def group_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each document's cluster: ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

    ``class_id`` is the lowest id in the cluster, and that document is the one kept. Words are
    lowercased and split on ASCII whitespace and punctuation, unless the text contains nothing else.
    A text shorter than one shingle only matches texts with the same words. Null, empty and blank
    texts form one cluster. Rows with the same id are deduplicated, keeping the greatest text.
    """
    docs = deduplicate_by_id(texts(docs))
    sketches = materialize(
        map_text_batches(
            docs, lambda batches: _compute_sketches(batches, rule), SKETCH_SCHEMA
        )
    )
    duplicates = materialize(
        _with_group_min_id(sketches.select("doc_id", "fingerprint"), "fingerprint")
    )
    duplicates = duplicates.filter(col("doc_id") != col("first")).select(
        "doc_id", "first"
    )
    unique_sketches = sketches.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    doc_buckets = unique_sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    members = materialize(_with_group_min_id(doc_buckets, "bucket"))
    candidates = materialize(_filter_by_doc_ids(docs, members))

    edges = materialize(
        _verify_candidates(_build_first_member_cells(members, rule), candidates, rule)
    )
    members = _with_cluster_labels(members.drop("first"), _build_clusters(edges))
    unresolved = _prune_unmatchable_members(
        materialize(_filter_unresolved_buckets(members)), candidates, rule
    )
    block_edges = _verify_candidates(
        _build_block_cells(unresolved, rule), candidates, rule
    )

    # Exact duplicates inherit their canonical document's cluster, so they add no graph edges.
    canonical_ids = sketches.select("doc_id").join(duplicates, "doc_id", "left")
    canonical_ids = with_salt(
        canonical_ids.withColumn("first", coalesce("first", "doc_id")), "doc_id"
    )
    return _build_cluster_assignments(
        canonical_ids, _build_clusters(edges.union(block_edges))
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the lowest-id document of each cluster, with all its columns."""
    docs = deduplicate_by_id(docs)
    return filter_kept_documents(docs, group_near_duplicates(docs, rule))


def _with_group_min_id(df: DataFrame, key: str) -> DataFrame:
    """Keep rows with a repeated ``key``, adding the group's min id ``first`` and ``n_members``."""
    df = with_salt(df, "doc_id")
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), count("*").alias("n_members"), salt_bitmask()
    )
    return join_back(df, groups.filter(col("n_members") > 1), [key])


def _filter_by_doc_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    ids = materialize(wanted.select("doc_id").distinct())
    return docs.join(broadcast_if_small(ids), "doc_id", "left_semi")


def _build_clusters(edges: DataFrame) -> DataFrame:
    return materialize(connected_components(edges).toDF("doc_id", "label"))


def _with_cluster_labels(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(clusters), "doc_id", "left")
    return joined.withColumn("label", coalesce("label", "doc_id"))


def _build_cluster_assignments(
    canonical_ids: DataFrame, clusters: DataFrame
) -> DataFrame:
    canonical_docs = canonical_ids.groupBy(col("first").alias("doc_id")).agg(
        count("*").alias("n_copies"), struct(salt_bitmask()).alias("copy_salts")
    )
    canonical_docs = with_salt(
        materialize(_with_cluster_labels(canonical_docs, clusters)), "doc_id"
    )
    cluster_stats = canonical_docs.groupBy("label").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("n_copies").alias("class_size"),
        salt_bitmask(),
    )
    assignments = join_back(canonical_docs, cluster_stats, ["label"]).select(
        col("doc_id").alias("first"), "class_id", "class_size", "copy_salts.*"
    )
    return join_back(canonical_ids, assignments, ["first"]).select(
        "doc_id",
        "class_id",
        "class_size",
        (col("doc_id") == col("class_id")).alias("kept"),
    )


def _build_first_member_cells(members: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Build cells that pair each bucket's lowest-id document with a chunk of the other members."""
    n_chunks = truncated_div("n_members", MEMBERS_PER_CHUNK) + 1
    pairs = (
        members.filter(col("doc_id") != col("first"))
        .groupBy("first", "doc_id")
        .agg(F.max("n_members").alias("n_members"))
        .withColumn("cell", xxhash64("first", pmod(xxhash64("doc_id"), n_chunks)))
    )
    sides = array(
        struct(col("first").alias("doc_id"), lit(True).alias("is_held")),
        struct("doc_id", lit(False).alias("is_held")),
    )
    return (
        pairs.select("cell", inline(sides))
        .distinct()
        .withColumn("label", col("doc_id"))
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span several clusters. Buckets of two are already resolved."""
    members = with_salt(members.filter(col("n_members") > 2), "doc_id")
    buckets = members.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("is_mixed"), salt_bitmask()
    )
    return join_back(members, buckets.filter("is_mixed").drop("is_mixed"), ["bucket"])


def _prune_unmatchable_members(
    members: DataFrame, candidates: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Drop members of large buckets that share too few shingles to match another cluster."""
    in_large_bucket = col("n_members") > rule.crowded_members
    if members.filter(in_large_bucket).isEmpty():
        return members
    large_bucket_docs = (
        members.filter(in_large_bucket)
        .select("doc_id", "label", "n_shingles")
        .distinct()
    )

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_shingles = [
                _ShingledText(text, rule).labelled for text in batch["text"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(batch)), [len(hashes) for hashes in doc_shingles]
            )
            shingles = pa.array(np.concatenate(doc_shingles).view(np.int64))
            yield batch.drop_columns("text").take(row_indices).append_column(
                "shingle", shingles
            )

    schema = "doc_id bigint, label bigint, n_shingles bigint, shingle bigint"
    shingles = with_salt(
        map_text_batches(
            large_bucket_docs.join(candidates, "doc_id"), explode_shingles, schema
        ),
        "doc_id",
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("is_shared"), salt_bitmask()
    )
    matchable = (
        join_back(shingles, shingle_stats.filter("is_shared"), ["shingle"])
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(col("count") >= rule.least_shared(col("n_shingles")))
    )
    return members.filter(~in_large_bucket).unionByName(
        _filter_by_doc_ids(members.filter(in_large_bucket), matchable)
    )


def _build_block_cells(members: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Build one cell per pair of build-side and probe-side blocks in each bucket.

    The build side is the documents outside the largest cluster; the probe side is the whole bucket.
    """
    members = with_salt(members, "doc_id")
    cluster_sizes = members.groupBy("bucket", "label").agg(
        F.sum("n_shingles").alias("size")
    )
    build_size = F.sum("size") - F.max("size")
    # A small build block is cheap to replicate, so the probe side can use smaller blocks.
    probe_block_size = least(
        greatest(4 * build_size, lit(rule.block_shingles // 16 + 1)),
        lit(rule.block_shingles),
    )
    block_layouts = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("size", "label"))["label"].alias("largest"),
        (truncated_div(build_size, rule.block_shingles) + 1).alias("held_blocks"),
        (truncated_div(F.sum("size"), probe_block_size) + 1).alias("passing_blocks"),
        count("*").alias("n_classes"),
    )
    buckets = members.groupBy("bucket").agg(salt_bitmask())
    joined = join_back(
        members,
        buckets.join(block_layouts.filter("n_classes > 1"), "bucket"),
        ["bucket"],
    )

    def assign_cells(
        is_build_side: bool, own_count_col: str, other_count_col: str
    ) -> Column:
        def make_cell(other_block: Column) -> Column:
            own_block = pmod(xxhash64("doc_id", "bucket"), col(own_count_col))
            cell_id = xxhash64(
                "bucket",
                *(
                    (own_block, other_block)
                    if is_build_side
                    else (other_block, own_block)
                )
            )
            return struct(cell_id.alias("cell"), lit(is_build_side).alias("is_held"))

        return transform(sequence(lit(0), col(other_count_col) - 1), make_cell)

    probe_cells = assign_cells(False, "passing_blocks", "held_blocks")
    all_cells = concat(assign_cells(True, "held_blocks", "passing_blocks"), probe_cells)
    in_largest = col("label") == col("largest")
    return joined.select(
        "doc_id", "label", inline(when(in_largest, probe_cells).otherwise(all_cells))
    )


def _verify_candidates(
    cells: DataFrame, candidates: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Compare the documents in each cell and return edges ``(a, b)`` between matching labels.

    A cell's build side (``is_held``) is kept in memory while its probe side is streamed.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        edges = []
        for _, cell_rows in groupby(rows, itemgetter(0)):
            edges.extend(_CellMatcher(rule).link(row[1:] for row in cell_rows))
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": a, "b": b})

    sorted_cells = (
        cells.join(candidates, "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell", desc("is_held"), "doc_id")
        .select("cell", "is_held", "label", "text")
    )
    return map_text_batches(sorted_cells, find_edges, "a bigint, b bigint")


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], rule: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    seeds = permutation_seeds(rule.sketches)
    for batch in batches:
        shingles = [
            shingle_hashes(text, rule.shingle_words)
            for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(hashes) for hashes in shingles],
                "fingerprint": [xxh3_128_digest(hashes) for hashes in shingles],
                "buckets": [
                    order_minhash(hashes, seeds, rule.minima) for hashes in shingles
                ],
            }
        )


class _ShingledText:
    def __init__(self, text: str, rule: NearDedupConfig):
        self.shingles = shingle_hashes(text, rule.shingle_words)
        self.labelled = np.sort(label_occurrences(self.shingles))


class _CellMatcher:
    """Matches probe-side documents against the build side, skipping already connected pairs."""

    def __init__(self, rule: NearDedupConfig):
        self.rule = rule
        self.merged_into: dict[int, int] = {}
        self.labels = np.empty(0, np.int64)

    def link(self, rows: Iterator[tuple[bool, int, str]]) -> Iterator[tuple[int, int]]:
        for is_build_side, side_rows in groupby(rows, itemgetter(0)):
            if is_build_side:
                self._hold(
                    [
                        (label, _ShingledText(text, self.rule))
                        for _, label, text in side_rows
                    ]
                )
            else:
                for _, label, text in side_rows:
                    yield from self._compare(label, text)

    def _hold(self, build_docs: list[tuple[int, _ShingledText]]) -> None:
        self.labels = np.array([label for label, _ in build_docs])
        self.held = [text.shingles for _, text in build_docs]
        self.lengths = np.array([len(shingles) for shingles in self.held])
        labelled = np.concatenate([text.labelled for _, text in build_docs])
        order = np.argsort(labelled, kind="stable")
        self.index = labelled[order]
        self.owners = np.repeat(np.arange(len(build_docs)), self.lengths)[order]

    def _compare(self, label: int, content: str) -> Iterator[tuple[int, int]]:
        while label in self.merged_into:
            label = self.merged_into[label]
        if (self.labels == label).all():
            return
        text = _ShingledText(content, self.rule)
        shared_counts = self._shared_shingles(text)
        max_lengths = np.maximum(self.lengths, len(text.shingles))
        for build_idx in np.flatnonzero(
            shared_counts >= self.rule.least_shared(max_lengths)
        ):
            build_label = int(self.labels[build_idx])
            if build_label == label:
                continue
            if self._aligns(
                text.shingles, self.held[build_idx], shared_counts[build_idx]
            ):
                label, merged_label = sorted((label, build_label))
                self.merged_into[merged_label] = label
                self.labels[self.labels == merged_label] = label
                yield label, merged_label

    def _shared_shingles(self, text: _ShingledText) -> np.ndarray:
        """Count the shingles each build-side document shares with ``text``.

        This is an upper bound on the number of shingles that can align.
        """
        starts = np.searchsorted(self.index, text.labelled, "left")
        counts = np.searchsorted(self.index, text.labelled, "right") - starts
        positions = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
            counts.sum()
        )
        return np.bincount(self.owners[positions], minlength=len(self.held))

    def _aligns(self, a: np.ndarray, b: np.ndarray, n_shared: int) -> bool:
        """Return whether the edit similarity of ``a`` and ``b`` meets the threshold.

        Tries a narrow band first, as the distance is rarely far above the unshared shingle count.
        """
        max_length = max(len(a), len(b))
        max_distance = int(max_length - self.rule.least_shared(max_length))
        bands = sorted(
            {min(2 * (max_length - int(n_shared)), max_distance), max_distance}
        )
        return any(banded_edit_distance(a, b, band) <= max_distance for band in bands)
