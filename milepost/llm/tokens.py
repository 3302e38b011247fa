"""Encode texts as token ids inside Spark tasks, using a pretrained ``tokenizers`` file."""

import os
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

END_ID = 0
ID_LIST_TYPE = pa.list_(pa.int32())
REMEMBERED_WORDS = 200_000
WORDS_PER_CALL = 256
WHITESPACE_CHARS = " \n"
PUNCTUATION = ".,!?;:"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load a tokenizer on the driver and broadcast it, with its fixed vocabulary, to executors.

    ``path`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast((tokenizer, _bytes_per_token(tokenizer)))


class Encoder:
    """Encodes texts without adding special tokens, and appends ``end_id`` to each.

    Most words in a corpus are repeats. When the tokenizer is guaranteed to encode words
    independently, their ids are cached and only cache misses are tokenized. Caching does not
    change the output.
    """

    def __init__(self, tokenizer_broadcast: Broadcast, end_id: int = END_ID):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._token_bytes = tokenizer_broadcast.value
        self._end_id = end_id
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string())
        if self._token_bytes is None:
            encoded = self._tokenize(texts)
            offsets = encoded.offsets.to_numpy()
        else:
            data, text_offsets = _unpack_strings(texts)
            is_boundary = _find_word_boundaries(data)
            is_boundary[text_offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            encoded = self._encode_words(_pack_strings(data, word_offsets))
            offsets = encoded.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ]
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        n_cached = len(self._words)
        indexed = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        new_ids = self._tokenize_words(indexed.dictionary[n_cached:])
        ids = pa.concat_arrays([self._word_ids, new_ids])
        self._words, self._word_ids = (
            indexed.dictionary[:REMEMBERED_WORDS],
            ids[:REMEMBERED_WORDS],
        )
        return ids.take(indexed.indices[n_cached:])

    def _tokenize_words(self, words: pa.StringArray) -> pa.ListArray:
        """Tokenize words in concatenated batches, then split the ids per word by byte offset."""
        data, offsets = _unpack_strings(words)
        can_concat = _find_word_boundaries(data)[offsets]
        can_concat[::WORDS_PER_CALL] = False
        ids = self._tokenize(_pack_strings(data, offsets[~can_concat])).values
        token_offsets = np.concatenate(
            [[0], np.cumsum(self._token_bytes[ids.to_numpy()])]
        )
        return pa.ListArray.from_arrays(np.searchsorted(token_offsets, offsets), ids)

    def _tokenize(self, texts: pa.StringArray) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        ids = (
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(text_ids, np.int32) for text_ids in ids], ID_LIST_TYPE
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark the offsets in UTF-8 ``data``, including its end, that no byte-level token can span.

    Boundaries occur between a non-whitespace character and a space or line feed, between a letter
    and punctuation, and after a single line feed between non-whitespace characters. Recognising
    only the most common such characters is sufficient.
    """
    padded = np.pad(data, (2, 1))
    second_prev_byte = padded[:-2]
    prev_byte = padded[1:-1]
    next_byte = padded[2:]
    is_non_space = (padded > 0x20) & (padded < 0x7F)
    # U+00C0 to U+07FF has no whitespace, and up to U+00FF is all letters except U+00D7 and U+00F7.
    after_non_space = is_non_space[1:-1] | (
        (second_prev_byte >= 0xC3) & (second_prev_byte <= 0xDF)
    )
    after_letter = (prev_byte | 0x20) - ord("a") < 26
    after_letter |= (second_prev_byte == 0xC3) & ~_matches_any_byte(prev_byte, "×÷")
    return (
        (after_non_space & _matches_any_byte(next_byte, WHITESPACE_CHARS))
        | (after_letter & _matches_any_byte(next_byte, PUNCTUATION))
        | (is_non_space[:-2] & _matches_any_byte(prev_byte, "\n") & is_non_space[2:])
    )


def _matches_any_byte(data: np.ndarray, chars: str) -> np.ndarray:
    return reduce(or_, (data == byte for byte in chars.encode()))


def _unpack_strings(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the offsets that delimit them."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None if this is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocab = tokenizer.get_vocab()
    added = tokenizer.get_added_tokens_decoder().values()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(symbol in vocab for symbol in ByteLevel.alphabet())
        and all(token.content.isascii() for token in added)
        and all(
            set(token.content).isdisjoint(WHITESPACE_CHARS + PUNCTUATION)
            for token in added
        )
        and not any(token.lstrip or token.rstrip for token in added)
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(vocab.values()) + 1, np.int32)
    sizes[list(vocab.values())] = [len(token) for token in vocab]
    return sizes
