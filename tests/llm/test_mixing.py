import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from milepost.llm.mixing import MixConfig, mix_sources, permute_index
from milepost.llm.queries import source_mix
from milepost.session import SHUFFLE_PARTITIONS, session_settings
from tests.llm.corpora import documents, read_table_rows, with_clashing_columns
from tests.support import assert_rows_equal, get_query_plan, collect_rows

SMALL_BLOCKS = MixConfig(block_words=8, shard_blocks=16)


def make_numbered_words(doc_id, n_words):
    return " ".join(f"{doc_id}:{index}" for index in range(n_words))


def redistribute_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    capped_targets = {}
    while weights:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name for name, weight in weights.items() if weight * scale > 3 * sizes[name]
        ]
        if not over_cap:
            return capped_targets | {
                name: weight * scale for name, weight in weights.items()
            }
        capped_targets |= {name: 3 * sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }
    return capped_targets


def assert_meets_targets(usage_df, rows):
    doc_sizes = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _, _ in rows
    }
    sources = {doc_id: source for doc_id, _, _, source in rows}
    source_sizes = defaultdict(int)
    sampled_words = defaultdict(int)
    for doc_id, size in doc_sizes.items():
        source_sizes[sources[doc_id]] += size
    targets = redistribute_targets(source_sizes)

    expected = [
        (i, doc_sizes[i], source_sizes[name], targets[name])
        for i, name in sources.items()
    ]
    assert_rows_equal(usage_df.drop("taken"), expected)
    for row in usage_df.collect():
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[sources[row.doc_id]] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_sample_corpus_meets_targets_without_python_udfs(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in read_table_rows(sample_dir)
    ]
    usage_df = source_mix(spark, sample_dir)

    assert not re.search("Python|Arrow|Pandas", get_query_plan(usage_df))
    assert_meets_targets(usage_df, rows)


def test_epoch_caps_null_sources_and_edge_case_rows(spark, any_limits):
    doc_specs = [
        ("Z", 10),
        ("a", 200_000),
        ("a", 3),
        ("b", 0),
        ("é", 9000),
        ("😀", 77),
        ("\uffee", 1),
    ]
    doc_specs += [(None, 40_000), ("", 5)]
    rows = [
        (i, make_numbered_words(i, size), None, source)
        for i, (source, size) in enumerate(doc_specs)
    ]
    rows += [(20, None, None, "a"), (21, " \t\r\n\x0b\x0c", None, "a")]
    rows += [(22, "a\u00a0b c", None, "a")]
    docs = with_clashing_columns(documents(spark, [*rows, rows[0], (None, "no id")]))
    assert_meets_targets(mix_sources(docs, MixConfig(shard_blocks=4)).usage(), rows)


def test_source_count_exceeds_per_task_limit(spark, tight_limits):
    names = [None, *(f"site-{index}" for index in range(150))]
    rows = [
        (i, make_numbered_words(i, 3000 // (i + 1)), None, name)
        for i, name in enumerate(names)
    ]
    assert_meets_targets(mix_sources(documents(spark, rows)).usage(), rows)


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["big"] * 6 + ["mid", "mid", "small"]
    rows = [
        (i, make_numbered_words(i, i % 23), None, sources[i % 9]) for i in range(400)
    ]
    return with_clashing_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, SMALL_BLOCKS)


def test_blocks_match_usage_and_do_not_repeat_within_epoch(mix):
    blocks = sorted(mix.blocks().collect())
    word_counts = Counter(
        int(word.split(":")[0]) for block in blocks for word in block.words
    )

    assert word_counts == {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    }
    assert [(b.shard, b.slot) for b in blocks] == [
        divmod(n, 16) for n in range(len(blocks))
    ]
    assert len({block.source for block in blocks[:32]}) == 3
    for source in ("big", "mid", "small"):
        source_blocks = [block for block in blocks if block.source == source]
        assert [block.epoch for block in source_blocks] == sorted(
            block.epoch for block in source_blocks
        )
        assert (
            max(
                Counter(
                    (b.epoch, word) for b in source_blocks for word in b.words
                ).values()
            )
            == 1
        )
        assert (
            sum(len(block.words) != 8 for block in source_blocks)
            <= source_blocks[-1].epoch + 1
        )


def test_mix_is_deterministic_across_partitionings_and_varies_by_seed(spark, docs, mix):
    with session_settings(spark, {SHUFFLE_PARTITIONS: 3}):
        assert_rows_equal(
            mix_sources(docs.repartition(5), SMALL_BLOCKS).excerpts,
            collect_rows(mix.excerpts),
        )
    reseeded_mix = mix_sources(docs, MixConfig(block_words=8, shard_blocks=16, seed=1))
    assert sorted(collect_rows(reseeded_mix.usage())) != sorted(
        collect_rows(mix.usage())
    )


def test_document_repeat_counts_match_usage(docs, mix):
    mixed_df = mix.documents()
    repeat_counts = Counter(row.doc_id for row in mixed_df.collect())

    assert mixed_df.columns == docs.columns
    assert max(repeat_counts.values()) == 3
    for row in mix.usage().collect():
        assert abs(repeat_counts[row.doc_id] * row.size - row.taken) < max(row.size, 1)


def test_explicit_source_weights(docs):
    mix = mix_sources(docs, MixConfig({"big": 3, "mid": 1}))
    sampled_words = dict(mix.excerpts.groupBy("source").sum("n_words").collect())
    assert sampled_words.keys() == {"big", "mid"}
    assert sampled_words["big"] == pytest.approx(3 * sampled_words["mid"], abs=2)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permute_index_produces_permutation(spark, size):
    permuted_df = spark.range(size).select(
        permute_index(col("id"), lit(size), lit("key"))
    )
    positions = [position for (position,) in permuted_df.collect()]
    assert sorted(positions) == list(range(size))
    assert sum(position == index for index, position in enumerate(positions)) <= 6


def test_empty_table_and_null_text(spark):
    assert_rows_equal(mix_sources(documents(spark, [])).usage(), [])
    assert_rows_equal(
        mix_sources(documents(spark, [(1, None)])).usage(), [(1, 0, 0, 0.0, 0)]
    )
