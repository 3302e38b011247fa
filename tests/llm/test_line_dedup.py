import random
import re

import pytest

from milepost.llm.line_dedup import remove_repeated_lines
from milepost.llm.queries import deduplicated_lines
from tests.llm.corpora import documents, read_table_rows, with_clashing_columns
from tests.support import assert_rows_equal, get_query_plan


def brute_force(rows, window_size=3):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = (text or "").split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            window = tuple(lines[start : start + window_size])
            if window in seen and "".join(window).strip():
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        remaining = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        result.append((doc_id, "\n".join(remaining), len(lines), len(removed_indices)))
    return result


def test_sample_corpus_matches_brute_force_without_python_udfs(spark, large_sample_dir):
    expected = brute_force(
        (row["doc_id"], row["text"]) for row in read_table_rows(large_sample_dir)
    )
    result = deduplicated_lines(spark, large_sample_dir)

    assert any(n_removed for *_, n_removed in expected)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result))
    assert_rows_equal(result, expected)


def test_removes_later_occurrences_and_merges_overlapping_windows(spark):
    rows = [
        (2, "x\na\nb\nc\nd\ny"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "r\nr\nr\nr"),
        (5, "a\nb\nc"),
    ]
    assert_rows_equal(
        remove_repeated_lines(documents(spark, rows)),
        [
            (1, "a\nb\nc\nd", 4, 0),
            (2, "x\ny", 6, 4),
            (3, "a\nb\nz\nc\nd", 5, 0),
            (4, "r", 4, 3),
            (5, "", 3, 3),
        ],
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_random_lines_and_long_text_match_brute_force(spark, width):
    rng = random.Random(width)
    line_counts = [*(rng.randrange(12) for _ in range(200)), 100_000]
    lines = ["a", "b", "é", "", " ", "c\r"]
    rows = [
        (i, "\n".join(rng.choices(lines, k=n_lines)))
        for i, n_lines in enumerate(line_counts)
    ]
    assert_rows_equal(
        remove_repeated_lines(documents(spark, rows), width), brute_force(rows, width)
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a\nb\nc"),
        (3, "a\nb\nc"),
        (None, "x"),
        (4, "\n\n\n\n"),
    ]
    assert_rows_equal(
        remove_repeated_lines(with_clashing_columns(documents(spark, rows))),
        [(1, "", 1, 0), (2, "", 1, 0), (3, "a\nb\nc", 3, 0), (4, "\n\n\n\n", 5, 0)],
    )
    assert_rows_equal(remove_repeated_lines(documents(spark, [])), [])
