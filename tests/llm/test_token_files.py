import os
import random
import struct
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from milepost.llm import tokens
from milepost.llm.queries import stored_tokens
from milepost.llm.token_files import FileLayout, write_token_files
from milepost.session import session_settings
from tests.llm.corpora import (
    documents,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_token_records(rows, encode):
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0], row[1] or "")):
        ids = encode(text)
        yield doc_id, start, len(ids), ids
        start += len(ids)


def test_word_cache_does_not_change_token_ids(spark, encode, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 300)
    parts = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u0085",
        "\u2003",
        "\x1c",
        "a",
        "The",
        "é",
        "ß",
    ]
    parts += ["'s", "'", "ll", "12", ".", "😀", "語", "\u0301", "<|endoftext|>", "\0"]
    parts += ["\n", "\r", ",", "!", ":", "-", "×", "÷", "¿", "Z", "`", "{", "@"]
    rng = random.Random(1)
    encoder = tokens.Encoder(tokens.broadcast_tokenizer(spark))
    for _ in range(300):
        sizes = rng.choices([0, 1, 3, 40, 900], k=rng.randrange(1, 6))
        texts = ["".join(rng.choices(parts, k=size)) for size in sizes]
        sliced = pa.array(["skipped", *texts])[1:]
        assert encoder.encode(sliced).to_pylist() == [*map(encode, texts)]


def test_sample_corpus_round_trips_across_shards(spark, sample_dir, encode):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(sample_dir)]
    with session_settings(spark, NO_COALESCE_SETTINGS):
        result = stored_tokens(spark, sample_dir)
    assert_rows_equal(
        result,
        [
            (*row, crc32(struct.pack(f"<{len(ids)}I", *ids)))
            for *row, ids in expected_token_records(rows, encode)
        ],
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_requested_layout(
    spark, tmp_path, encode, encoding, stored_as
):
    rows = [(doc_id, random_text(doc_id, 300)) for doc_id in range(600, 0, -1)]
    layout = FileLayout(encoding, row_group_bytes=2**17, page_bytes=2**16)
    write_token_files(documents(spark, rows), str(tmp_path / "out"), layout=layout)

    [path] = (tmp_path / "out" / "tokens").glob("*.parquet")
    metadata = pq.read_metadata(path)
    ids_column = metadata.row_group(0).column(4)
    assert metadata.num_row_groups > 2
    assert stored_as in ids_column.encodings
    assert (
        ids_column.has_offset_index and metadata.row_group(0).column(0).has_column_index
    )
    assert pq.read_table(path)["ids"].to_pylist() == [
        row[3] for row in expected_token_records(rows, encode)
    ]


def test_token_range_reads_arbitrary_slices(spark, tmp_path, encode):
    rows = [(doc_id, random_text(doc_id, 20)) for doc_id in range(100)]
    all_tokens = [
        token for *_, ids in expected_token_records(rows, encode) for token in ids
    ]
    with session_settings(spark, NO_COALESCE_SETTINGS):
        token_files = write_token_files(documents(spark, rows), str(tmp_path / "out"))

    for start, end in [
        (0, 1),
        (700, 2500),
        (9, 9),
        (len(all_tokens) - 3, 10**9),
        (10**8, 10**9),
    ]:
        chunks = token_files.token_range(start, end).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.ids] == all_tokens[
            start:end
        ]


def test_handles_edge_case_rows_and_rejects_existing_output(spark, tmp_path, encode):
    rows = [
        (5, None),
        (-1, ""),
        (2, "b"),
        (2, "a"),
        (2, "a"),
        (2**62, random_text(1, 500_000)),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (None, "no id")]))
    assert_rows_equal(
        write_token_files(docs, str(tmp_path / "a")).documents(),
        expected_token_records(rows, encode),
    )
    assert_rows_equal(
        write_token_files(documents(spark, []), str(tmp_path / "b")).documents(), []
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path / "a"))


def test_supports_custom_tokenizer(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = Tokenizer.from_file(path).encode("Two  WORDS", add_special_tokens=False).ids
    docs = documents(spark, [(1, "Two  WORDS"), (2, None)])
    token_files = write_token_files(docs, str(tmp_path / "out"), path, end_id=49407)
    assert_rows_equal(
        token_files.documents().select("doc_id", "ids"),
        [(1, [*ids, 49407]), (2, [49407])],
    )
