import math
import struct
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.configurations import (
    TOLERANCE,
    Knapsack,
    plan_sequences,
    solve_relaxation,
)
from milepost.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from milepost.llm.queries import packed_pieces
from tests.llm.corpora import (
    documents,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_rows


def expected_pieces(rows, encode, capacity):
    for doc_id, text in rows:
        ids = encode(text)
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_index, end in enumerate(ends):
            piece_ids = ids[max(end - capacity, 0) : end]
            yield doc_id, piece_index, end - len(piece_ids), len(
                piece_ids
            ), struct.pack(f"<{len(piece_ids)}I", *piece_ids)


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces have no gaps or overlaps."""
    lengths = defaultdict(int)
    placements = sorted(packed_df.select("sequence_id", "offset", "length").collect())
    for sequence_id, offset, length in placements:
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_plan_covers_histogram_exactly(histogram):
    planned_counts = Counter()
    for configuration, count in plan_sequences(histogram, 40).items():
        assert 0 < sum(configuration) <= 40 and count > 0
        for length in configuration:
            planned_counts[length] += count
    assert planned_counts == histogram


def test_linear_program_beats_best_fit_decreasing_worst_case():
    # Best-fit decreasing needs 11,000 sequences for this histogram; the optimum is 9,000.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert min(map(Counter.total, solve_relaxation(histogram, 100))) < 9000 * 1.1
    assert plan_sequences(histogram, 100).total() < 9000 * 1.02


def test_knapsack_stays_optimal_as_prices_decrease():
    rng = np.random.default_rng(1)
    prices = np.arange(61) * rng.uniform(0.5, 1, 61)
    knapsack = Knapsack(prices)
    for length in rng.integers(1, 61, 100):
        knapsack.discount(length, 0.8)
        best_values = [0.0]
        for capacity in range(1, 61):
            best_values.append(
                max(
                    prices[size] + best_values[capacity - size]
                    for size in range(1, capacity + 1)
                )
            )
        pieces = knapsack.fill(60)
        assert sum(pieces) <= 60 and prices[pieces].sum() >= best_values[60] * (
            1 - TOLERANCE
        )


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(
    spark, sample_dir, encode
):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(sample_dir)]
    packed_df = packed_pieces(spark, sample_dir)
    lengths = sequence_lengths(packed_df)

    expected = [
        (*piece, crc32(ids)) for *piece, ids in expected_pieces(rows, encode, 2048)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert max(lengths) == 2048
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_packs_and_assembles_edge_case_rows(spark, encode):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, " a" * 31),
        (6, random_text(1, 9000)),
    ]
    rows += [(7, "the same row")] * 300
    docs = with_clashing_columns(documents(spark, [*rows, (None, "no id")]))
    packed_df = pack_pieces(tokenize_and_split(docs, capacity=16), capacity=16)

    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), expected_pieces(rows, encode, 16)
    )
    assert max(sequence_lengths(packed_df)) == 16
    sequences = defaultdict(bytes)
    for sequence_id, _, ids in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "ids"))
    ):
        sequences[sequence_id] += ids
    assert_rows_equal(assemble_sequences(packed_df).drop("parts"), sequences.items())
    assert_rows_equal(
        pack_pieces(tokenize_and_split(docs.repartition(2), 16), 16),
        collect_rows(packed_df),
    )


def test_empty_table_and_oversized_piece(spark):
    assert_rows_equal(pack_pieces(tokenize_and_split(documents(spark, []))), [])
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(
            tokenize_and_split(documents(spark, [(1, random_text(1, 9))])), capacity=4
        )
