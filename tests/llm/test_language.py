from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from milepost.llm.corpus import load_documents
from milepost.llm.language import filter_by_language, train_language_model
from milepost.llm.queries import document_languages
from tests.llm.corpora import documents, read_table_rows, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows

TRAINING_ROWS = [
    (1, "the thing and the other thing were thinking, sch", "en"),
    (2, "die Schule und die schöne schwere Übung", "de"),
    (3, None, "fr"),
    (4, "sans langue", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(with_clashing_columns(documents(spark, TRAINING_ROWS)))


def predict_languages(spark, model, texts):
    docs = documents(spark, enumerate(texts))
    rows = sorted(docs.select("doc_id", model.predict(docs.text)).collect())
    return [tuple(prediction) for _, prediction in rows]


def test_accuracy_on_held_out_documents(spark, large_sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table_rows(large_sample_dir)}
    rows = document_languages(spark, large_sample_dir).collect()
    held_out = [row for row in rows if row.held_out]

    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.99 * len(
        held_out
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    is_held_out = F.crc32(col("doc_id").cast("string")) % 4 == 2
    corrupted_lang = when(is_held_out, "xx").otherwise(col("lang"))
    docs = load_documents(spark, sample_dir).withColumn("lang", corrupted_lang)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    expected = collect_rows(document_languages(spark, sample_dir))
    assert_rows_equal(document_languages(spark, str(tmp_path)), expected)


def test_prefers_known_words_and_backs_off_to_ngrams(spark, model):
    # "sch" is an English word in the training data, though its n-grams are mostly German.
    lang_by_text = {
        "SCH!": "en",
        "schwach": "de",
        "nothing": "en",
        "xöx": "de",
        "die " * 700_000: "de",
    }
    assert [lang for lang, _ in predict_languages(spark, model, lang_by_text)] == list(
        lang_by_text.values()
    )


def test_texts_without_known_features_score_zero(spark, model):
    texts = [None, "", " 12 -- 😀", "\u0301", "語"]
    assert predict_languages(spark, model, texts) == [*[("und", 0.0)] * 4, ("de", 0.0)]


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "same", "b"), (2, "same", "a")])
    )
    assert predict_languages(spark, tied_model, ["same"]) == [("a", 0.5)]


def test_training_respects_document_and_feature_limits(spark):
    words = [a + b + c for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefgh"]
    rows = [(doc_id, word, "many") for doc_id, word in enumerate(words)]
    docs = documents(spark, [*rows, (-1, "x", "one")])

    (known_words, *_), _ = train_language_model(
        docs, documents_per_language=20
    ).tables.value
    assert len(known_words) == 21 and "x" in known_words
    assert train_language_model(docs, max_features=30).tables.value[1].shape == (2, 30)


def test_filter_drops_rejected_documents(spark, model):
    rows = [
        (1, "the thing"),
        (1, "the thing"),
        (None, "die Übung"),
        (3, None),
        (4, "1"),
        (5, "語"),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    assert filter_by_language(docs, model).columns == docs.columns
    assert_rows_equal(
        filter_by_language(docs, model).select("doc_id"), [(1,), (1,), (None,)]
    )
    assert_rows_equal(
        filter_by_language(docs, model, languages=["de"]).select("doc_id"), [(None,)]
    )


def test_empty_training_set(spark):
    empty_model = train_language_model(documents(spark, []))
    assert predict_languages(spark, empty_model, ["word"]) == [("und", 0.0)]
    assert predict_languages(spark, empty_model, []) == []
    docs = documents(spark, [(1, "word"), (2, "12")])
    assert_rows_equal(filter_by_language(docs, empty_model).select("doc_id"), [(1,)])
