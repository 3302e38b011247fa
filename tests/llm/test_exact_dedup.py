import hashlib
from collections import defaultdict

import pytest

from milepost.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from milepost.llm.queries import exact_copy_groups
from tests.llm.corpora import (
    documents,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def normalise_text(text):
    return (text or "").encode().lower()


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise_text(text)].append(doc_id)
    return [
        (i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample_dir)}
    digests = {
        doc_id: hashlib.sha256(normalise_text(text)).hexdigest()
        for doc_id, text in texts.items()
    }
    expected = [(*row, digests[row[0]]) for row in brute_force(texts.items())]
    assert_rows_equal(exact_copy_groups(spark, sample_dir), expected)


@pytest.mark.parametrize(("digit_bytes", "growth"), [(64, 64), (1, 40)])
def test_distinguishes_texts_differing_at_any_byte(
    spark, digit_bytes, growth, any_limits
):
    long_text = random_text(1, 60_000)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "a\0",
        "É",
        "é",
        "È",
        "ÉA",
        "Éa",
        "K",
        "\u212a",
        "k",
    ]
    texts += ["x" * 63 + suffix for suffix in ("", "é", "è", "é", "y", "Y", "yy")]
    texts += [
        long_text + "a",
        long_text + "b",
        long_text.upper() + "A",
        "z" + long_text,
        "y" + long_text,
    ]
    rows = [(doc_id - 5, text) for doc_id, text in enumerate(texts)]

    result = group_exact_duplicates(documents(spark, rows), True, digit_bytes, growth)
    assert_rows_equal(result, brute_force(rows))


def test_case_sensitive_grouping(spark):
    docs = documents(spark, [(1, "Ab"), (2, "ab"), (3, "Ab")])
    expected = [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)]
    assert_rows_equal(group_exact_duplicates(docs, fold_case=False), expected)


def test_counts_all_rows_in_skewed_group(spark, any_limits):
    rows = [(i, random_text(i % 3 and i, 30)) for i in range(3000)]
    assert_rows_equal(group_exact_duplicates(documents(spark, rows)), brute_force(rows))


def test_drop_duplicates_preserves_columns_and_keeps_one_row_per_id(spark):
    rows = [(1, "a"), (2, "A", "en"), (2, "A", "en"), (3, "b"), (3, "c"), (None, "d")]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_exact_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "lang"), [(2, "A", "en"), (3, "c", None)]
    )


def test_empty_table(spark):
    assert_rows_equal(group_exact_duplicates(documents(spark, [])), [])
