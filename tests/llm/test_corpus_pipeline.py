from collections import Counter

import corpus_pipeline
from milepost.llm.corpus import materialize
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def test_each_stage_transforms_rows_and_preserves_schema(spark, encode):
    rows = [
        (i, random_text(i, 100), "en", ["a", "a", "b", None][i % 4]) for i in range(60)
    ]
    rows += [(60, None), (61, "123 !!"), (62, rows[0][1].upper(), None, "a"), rows[2]]
    rows += [
        (63, apply_random_edits(rows[1][1], 1, 1), "en", "a"),
        (64, random_text(64, 3000), "en", "a"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (None, random_text(99, 9), "en")])
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    input_ids, language_filtered_ids, exact_deduped_ids, near_deduped_ids, mixed_ids = (
        Counter(row.doc_id for row in result.collect()) for result in results[:-1]
    )

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert input_ids - language_filtered_ids == {60: 1, 61: 1}
    assert language_filtered_ids - exact_deduped_ids == {0: 1, 2: 1, None: 1}
    assert exact_deduped_ids - near_deduped_ids == {63: 1}
    assert mixed_ids.keys() <= near_deduped_ids.keys() and max(mixed_ids.values()) == 3
    n_tokens = {doc_id: len(encode(text)) for doc_id, text, *_ in rows}
    packed_lengths_df = results[-1].groupBy("doc_id").sum("length")
    assert_rows_equal(
        packed_lengths_df,
        [(doc_id, n * n_tokens[doc_id]) for doc_id, n in mixed_ids.items()],
    )


def test_sample_corpus_is_deduplicated_and_packed_into_full_sequences(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample_dir)}
    pieces = corpus_pipeline.run(spark, sample_dir).collect()
    packed_ids = {piece.doc_id for piece in pieces}

    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > len(texts) / 2
    )
    assert sum(p.length for p in pieces) > 0.99 * 2048 * len(
        {p.sequence_id for p in pieces}
    )


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
