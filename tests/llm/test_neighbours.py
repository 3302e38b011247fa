import math

import numpy as np
import pytest

from milepost.llm.neighbours import build_index, find_nearest_neighbours, compute_recall
from milepost.llm.queries import embedding_neighbours
from tests.llm.corpora import read_table_rows, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def brute_force(vectors, query_ids, k=5):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    for query_id in query_ids:
        query = np.array(vectors[query_id])
        scores = (matrix * query).sum(axis=1) / (norms * math.hypot(*query))
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        yield from (
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        )


def share_found(neighbours_df, expected):
    expected = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        expected & {(row[0], row[2]) for row in collect_rows(neighbours_df)}
    ) / len(expected)


def test_recall_on_sample_vectors(spark, large_sample_dir):
    rows = read_table_rows(large_sample_dir, "embeddings")
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    expected = brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0])
    assert share_found(embedding_neighbours(spark, large_sample_dir), expected) >= 0.99


@pytest.mark.parametrize("dims", [3, 8, 16])
def test_recall_under_aggressive_pruning(spark, dims):
    vectors = dict(
        enumerate(np.random.default_rng(dims).normal(size=(20_000, dims)).tolist())
    )
    vectors_df = make_vectors_df(spark, vectors.items())
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id < 200")
    )
    assert share_found(neighbours_df, brute_force(vectors, range(200))) >= 0.9


def test_factor_one_is_exact_across_shards_and_large_factor_prunes(spark):
    points = np.random.default_rng(1).normal(size=(3000, 4))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    index = build_index(vectors_df, shard_values=4000, leaf_size=4)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    exact_df = find_nearest_neighbours(index, queries_df, factor=1, block_values=500)

    assert sum(len(leaf.vec_ids or ()) for leaf in index.collect()) == 3000
    assert_rows_equal(exact_df, brute_force(vectors, range(0, 3000, 10)))
    assert (
        0.5
        < compute_recall(
            find_nearest_neighbours(index, queries_df, factor=50), exact_df
        )
        < 1
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-2.0, 0.0]),
        (3, [-2.0, 0.0]),
        (4, [1.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_clashing_columns(make_vectors_df(spark, rows))

    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (2, 3)")
    )
    assert_rows_equal(neighbours_df, [(1, 1, 2, math.sqrt(0.5)), (1, 2, 3, -1.0)])


def test_empty_tables(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert_rows_equal(find_nearest_neighbours(build_index(empty_df), single_row_df), [])
    assert_rows_equal(find_nearest_neighbours(build_index(single_row_df), empty_df), [])
