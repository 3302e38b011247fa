import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from milepost.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from milepost.llm.queries import near_copy_classes
from milepost.llm.shingles import (
    banded_edit_distance,
    order_minhash,
    permutation_seeds,
    shingle_hashes,
)
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def edit_distance(a, b):
    offsets = np.arange(len(b) + 1)
    row, b = offsets, np.asarray(b)
    for item in a:
        partial_costs = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b != item))
        )
        row = np.minimum.accumulate(partial_costs - offsets) + offsets
    return int(row[-1])


def brute_force(rows):
    """Cluster texts by pairwise edit distance, skipping pairs that share too few shingles to match."""
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        shingles[doc_id] = [
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        ]
    shingle_sets = {doc_id: set(hashes) for doc_id, hashes in shingles.items()}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        max_edits = max(len(shingles[a]), len(shingles[b])) // 5
        if (
            labels[a] == labels[b]
            or abs(len(shingles[a]) - len(shingles[b])) > max_edits
        ):
            continue
        if (
            len(shingle_sets[a] - shingle_sets[b]) <= max_edits
            and edit_distance(shingles[a], shingles[b]) <= max_edits
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    cluster_sizes = Counter(labels.values())
    return [
        (doc_id, label, cluster_sizes[label], doc_id == label)
        for doc_id, label in labels.items()
    ]


def test_banded_edit_distance_is_exact_within_band():
    rng = random.Random(1)
    for _ in range(300):
        a = rng.choices(range(rng.choice([2, 50])), k=rng.randrange(500))
        b = list(a)
        for _ in range(rng.randrange(12)):
            position = rng.randrange(len(b) + 1)
            b[position : position + rng.randrange(20)] = [1] * rng.randrange(20)
        distance = edit_distance(a, b)
        for band in (0, max(distance - 1, 0), distance, distance + 9, 600):
            actual = banded_edit_distance(np.array(a), np.array(b), band)
            assert actual == distance if distance <= band else actual > band


def test_order_minhash_is_sensitive_to_order_and_repetition():
    def estimate_similarity(a, b):
        seeds = permutation_seeds(400)
        return np.mean(
            np.equal(*(order_minhash(shingle_hashes(t, 5), seeds, 3) for t in (a, b)))
        )

    parts = [random_text(seed, 300) for seed in range(8)]
    text = " ".join(parts)
    assert estimate_similarity(text, text.upper()) == 1
    assert estimate_similarity(text, apply_random_edits(text, 1, 7)) > 0.85
    assert estimate_similarity(text, " ".join(reversed(parts))) < 0.1
    assert estimate_similarity(text, f"{text} {text} {text}") < 0.1


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir)
    )
    assert_rows_equal(near_copy_classes(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "rule", [NearDedupConfig(), NearDedupConfig(crowded_members=4, block_shingles=1500)]
)
def test_sparse_clusters_chains_and_shared_passages_match_brute_force(
    spark, rule, any_limits
):
    original = random_text(0, 200)
    passage = random_text(1, 140)
    chain = [random_text(2, 200)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 1000 + step, 5))
    with_passage = [f"{random_text(100 + seed, 60)} {passage}" for seed in range(80)]
    texts = [apply_random_edits(original, seed, 2 + seed % 9) for seed in range(120)]
    texts += [
        *chain,
        *with_passage,
        *(apply_random_edits(text, 2000, 2) for text in with_passage[:20]),
        *chain[:3] * 30,
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        group_near_duplicates(documents(spark, rows), rule), brute_force(rows)
    )


def test_handles_empty_blocks_when_texts_exceed_block_size(spark):
    passage = random_text(0, 300)
    rows = [(seed, f"{passage} {random_text(seed, 100)}") for seed in range(1, 5)]
    rows.append((5, apply_random_edits(rows[-1][1], 1, 2)))
    result = group_near_duplicates(
        documents(spark, rows), NearDedupConfig(block_shingles=150)
    )
    assert_rows_equal(result, brute_force(rows))


def test_similarity_threshold_is_inclusive(spark):
    # 104 words produce 100 shingles, so dropping the last 20 words gives a similarity of exactly 0.8.
    a = random_text(1, 104).split()
    b = random_text(2, 104).split()
    rows = enumerate(map(" ".join, [a, a[:-20], b, b[:-21]]))
    result = group_near_duplicates(documents(spark, rows)).select("doc_id", "class_id")
    assert_rows_equal(result, [(0, 0), (1, 0), (2, 2), (3, 3)])


def test_edge_case_rows_and_long_texts(spark):
    long_text = random_text(1, 150_000)
    other_ending = long_text[: len(long_text) // 2] + random_text(2, 75_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two,\tWORDS!"),
        (6, "two birds"),
    ]
    rows += [
        (7, long_text),
        (8, apply_random_edits(long_text, 1, 300)),
        (9, other_ending),
        (10, "la " * 9000),
    ]
    rows += [
        (11, "la " * 8500),
        (6, "two birds"),
        (None, "no id"),
        (12, "?!"),
        (13, "..."),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        1,
        4,
        6,
        7,
        9,
        10,
        12,
        13,
    ]


def test_skewed_group_of_near_duplicates_forms_one_cluster(spark):
    original = random_text(0, 300)
    rows = [
        (i, random_text(i, 40) if i % 3 else apply_random_edits(original, i, 1))
        for i in range(6000)
    ]
    clusters = defaultdict(list)
    for row in group_near_duplicates(documents(spark, rows)).collect():
        clusters[row.class_id].append(row.class_size)
    assert len(clusters) == 4001 and clusters[0] == [2000] * 2000


def test_empty_table(spark):
    assert_rows_equal(group_near_duplicates(documents(spark, [])), [])
