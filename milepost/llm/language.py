"""Word-based language identification with backoff to character n-grams.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its known n-grams, using the longest n-gram length with a match (Jauhiainen,
Linden and Jauhiainen, "HeLI, a word-based backoff method for language identification", 2016).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    exists,
    explode,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from milepost.functions.arithmetic import unit_hash
from milepost.llm.batches import map_text_batches, iter_text_slices
from milepost.llm.corpus import materialize, text_or_empty

UNDETERMINED = "und"
WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
MAX_NGRAM_LENGTH = 4
# A feature's order is its n-gram length. Whole words use this sentinel value.
WHOLE_WORD_ORDER = 0
MAX_LANGUAGES = 256
# Smoothing frequency for a feature that was never observed in a language.
UNSEEN_FREQUENCY = 1e-8
PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``tables`` broadcasts a feature-to-index map for each order, and the log frequency matrix.
    """

    languages: tuple[str, ...]
    tables: Broadcast

    def predict(self, text: Column) -> Column:
        """Predict the language of each text as a struct of ``lang_pred`` and ``score``.

        The score is the top language's posterior probability, multiplied by the fraction of words
        the model could score. Ties are broken by language name. Null texts and texts with no
        letters return ``und`` with score 0, as do all texts if the model has no languages.
        """

        @arrow_udf(PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._predict(texts[rows]) for rows in iter_text_slices(texts)]
            )

        return predict(coalesce(text.cast("string"), lit("")))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        vocabulary, word_ids, text_ids = _words(texts)
        label_ids = np.zeros(len(texts), np.int64)
        score = np.zeros(len(texts))
        if self.languages:
            word_scores, is_scored = self._score_words(vocabulary.to_pylist())

            def sum_per_text(values: np.ndarray) -> np.ndarray:
                return np.bincount(text_ids, values[word_ids], len(texts))

            totals = np.stack([sum_per_text(scores) for scores in word_scores])
            n_words = np.bincount(text_ids, minlength=len(texts))
            posterior = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
            score = posterior * sum_per_text(is_scored) / np.maximum(n_words, 1)
            label_ids = np.where(n_words > 0, totals.argmax(axis=0) + 1, 0)
        labels = pa.array([UNDETERMINED, *self.languages]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )

    def _score_words(self, words: list[str]) -> tuple[Iterator[np.ndarray], np.ndarray]:
        """Return the word scores for each language, and a mask of words with a known feature."""
        index_by_order, log_frequencies = self.tables.value
        word_features = [_lookup_with_backoff(word, index_by_order) for word in words]
        n_features = np.fromiter(map(len, word_features), np.int64, len(words))
        feature_ids = np.fromiter(chain.from_iterable(word_features), np.int64)
        word_ids = np.repeat(np.arange(len(words)), n_features)
        sums = (
            np.bincount(word_ids, row[feature_ids], len(words))
            for row in log_frequencies
        )
        return (total / np.maximum(n_features, 1) for total in sums), n_features > 0


def train_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = 10_000,
    max_features: int = 200_000,
) -> LanguageModel:
    """Train a model on the rows with non-null ``doc_id``, ``text`` and ``lang``.

    A language with more than ``documents_per_language`` rows is downsampled deterministically to
    that many ``doc_id`` values. The model keeps the ``max_features`` words and n-grams with the
    highest frequency in any language, which bounds the broadcast size. Rows are not deduplicated.
    """
    labelled_df = labelled_df.dropna(subset=["doc_id", "text", "lang"]).select(
        col("lang").cast("string"),
        text_or_empty().alias("text"),
        unit_hash("doc_id").alias("lot"),
    )
    sample_df = _sample_per_language(labelled_df, documents_per_language)
    word_counts = map_text_batches(
        sample_df, _count_words, "lang string, word string, n bigint"
    )
    feature_counts = materialize(
        _count_features(word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    )

    # Small enough to broadcast: at most five rows for each of MAX_LANGUAGES languages.
    totals = feature_counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    frequency = col("n") / col("total")
    top_features = (
        feature_counts.join(broadcast(totals), ["lang", "order"])
        .groupBy("order", "feature")
        .agg(
            F.max(frequency).alias("peak"),
            collect_list(struct("lang", frequency.alias("frequency"))).alias("seen"),
        )
        .orderBy(desc("peak"), "order", "feature")
        .limit(max_features)
        .toArrow()
    )
    languages, tables = _tabulate(top_features)
    return LanguageModel(
        languages, labelled_df.sparkSession.sparkContext.broadcast(tables)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any) with at least ``min_score``.

    If the model has no languages, only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    allowed_languages = list(model.languages if languages is None else languages)

    def is_accepted(prediction: Column) -> Column:
        return prediction["lang_pred"].isin(allowed_languages) & (
            prediction["score"] >= min_score
        )

    return docs.filter(exists(array(model.predict(col("text"))), is_accepted))


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample each language by keeping the rows with the lowest hash values (``lot``).

    Rows are prefiltered by an approximate threshold so that only likely candidates are sorted.
    """
    row_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"cannot learn more than {MAX_LANGUAGES} languages")

    def filter_by_hash(thresholds: dict[str, float]) -> DataFrame:
        cases = (
            when(col("lang") == lang, threshold)
            for lang, threshold in thresholds.items()
        )
        return labelled_df.filter(col("lot") <= coalesce(*cases, lit(1.0)))

    candidates = filter_by_hash(
        {lang: (2 * sample_size + 100) / n for lang, n in row_counts.items()}
    )
    cutoff = get(sort_array(collect_set("lot")), sample_size - 1)
    return filter_by_hash(dict(candidates.groupBy("lang").agg(cutoff).collect())).drop(
        "lot"
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercase vocabulary, and the word index and text index of each occurrence."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    lowercase_tokens = pc.utf8_lower(encoded_tokens.dictionary).to_pylist()
    token_words = pa.array(
        [
            [token] if token.isalpha() else WORD_PATTERN.findall(token)
            for token in lowercase_tokens
        ],
        pa.list_(pa.string()),
    )
    vocabulary = token_words.flatten().dictionary_encode()
    word_ids = pa.ListArray.from_arrays(token_words.offsets, vocabulary.indices).take(
        encoded_tokens.indices
    )
    text_ids = tokens.value_parent_indices().take(word_ids.value_parent_indices())
    return vocabulary.dictionary, word_ids.flatten().to_numpy(), text_ids.to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vocabulary, word_ids, text_ids = _words(batch["text"])
        words = pa.table(
            {"lang": batch["lang"].take(text_ids), "word": vocabulary.take(word_ids)}
        )
        counts = words.group_by(["lang", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _count_features(word_counts: DataFrame) -> DataFrame:
    """Count whole words and the character n-grams of each distinct word, padded with spaces."""
    order = col("order")
    padded = concat(lit(" "), "word", lit(" "))
    ngrams = (
        when(order == n, regexp_extract_all(padded, lit(f"(?=(.{{{n}}}))")))
        for n in range(1, MAX_NGRAM_LENGTH + 1)
    )
    return (
        word_counts.withColumn("order", explode(lit(list(range(MAX_NGRAM_LENGTH + 1)))))
        .withColumn("feature", explode(coalesce(*ngrams, array("word"))))
        .filter(col("feature") != " ")
        .groupBy("lang", "order", "feature")
        .agg(F.sum("n").alias("n"))
    )


def _tabulate(
    top_features: pa.Table,
) -> tuple[tuple[str, ...], tuple[list[dict[str, int]], np.ndarray]]:
    index_by_order = [{} for _ in range(MAX_NGRAM_LENGTH + 1)]
    features = zip(
        top_features["order"].to_pylist(), top_features["feature"].to_pylist()
    )
    for feature_id, (order, feature) in enumerate(features):
        index_by_order[order][feature] = feature_id
    observations = top_features["seen"].combine_chunks()
    langs, frequencies = observations.flatten().flatten()
    languages = langs.unique().sort()
    matrix = np.full((len(languages), len(top_features)), UNSEEN_FREQUENCY, np.float32)
    indices = (
        pc.index_in(langs, languages).to_numpy(),
        observations.value_parent_indices().to_numpy(),
    )
    matrix[indices] += frequencies.to_numpy()
    return tuple(languages.to_pylist()), (index_by_order, np.log(matrix))


def _lookup_with_backoff(word: str, index_by_order: list[dict[str, int]]) -> list[int]:
    """Return the word's feature index, falling back to the indices of its longest known n-grams."""
    if (feature_id := index_by_order[WHOLE_WORD_ORDER].get(word)) is not None:
        return [feature_id]
    padded = f" {word} "
    for order in range(MAX_NGRAM_LENGTH, 0, -1):
        ngram_index = index_by_order[order]
        ngrams = [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]
        if feature_ids := [
            ngram_index[ngram] for ngram in ngrams if ngram in ngram_index
        ]:
            return feature_ids
    return []
