"""Mix the sources of a corpus to target weights, in fixed-length blocks of words.

1. Compute each source's target: its weighted share of the corpus, capped at a number of epochs.
2. Concatenate each source's documents and split them into blocks.
3. Sample a source for every slot of every output shard. The counts per shard are multinomial,
   conditioned on the source totals, so sampling noise never moves a source off its target.
4. Assign block ``permutation(n)`` to a source's n-th slot, using a new permutation for each epoch.
5. Join slots to blocks on that index.

All randomness comes from hashing the seed and a position, so reruns and task retries are
deterministic.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from milepost.functions.arithmetic import truncated_div, wide
from milepost.functions.evaluation import evaluate_once
from milepost.llm.corpus import deduplicate_by_id, materialize, text_or_empty, texts
from milepost.llm.skew import join_back, with_salt, salt_bitmask, with_shuffled_offsets
from milepost.operators.joins import broadcast_if_small, join_ranges
from milepost.operators.preceding import with_running_total
from milepost.session import choose_partition_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight, where missing sources get weight 0, or a
    tuple of weights assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | tuple[float, ...] = (1, 2, 3)
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0:
            raise ValueError("give at least one weight, and none below zero")
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError(
                "max_epochs, block_words and shard_blocks must be at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mixed corpus.

    ``layout`` has each document's ``size``, ``source_size`` and ``target``. ``excerpts`` has one row
    per document span in each sampled block: ``shard``, ``slot``, ``source``, ``epoch``,
    ``position`` in the block, ``doc_id``, ``first_word`` and ``n_words``.
    """

    docs: DataFrame
    layout: DataFrame
    excerpts: DataFrame

    def usage(self) -> DataFrame:
        """Return ``layout`` with each document's sampled word count (``taken``), including repeats."""
        sampled_counts = self.excerpts.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.layout.join(sampled_counts, "doc_id", "left").fillna({"taken": 0})

    def blocks(self) -> DataFrame:
        """Build the mixed corpus: ``shard``, ``slot``, ``source``, ``epoch`` and ``words``."""
        block_cols = ("shard", "slot", "source", "epoch")
        excerpts_by_doc = self.excerpts.groupBy("doc_id").agg(
            collect_list(
                struct(*block_cols, "position", "first_word", "n_words")
            ).alias("wanted")
        )

        def slice_words(excerpt: Column) -> Column:
            bounds = (excerpt["first_word"] + 1).cast("int"), excerpt["n_words"].cast(
                "int"
            )
            return excerpt.withField("words", F.slice("words", *bounds))

        sorted_excerpts = sort_array(collect_list(struct("position", "words")))
        return (
            texts(self.docs)
            .join(excerpts_by_doc, "doc_id")
            .select(
                "wanted",
                regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
            )
            .select(inline(transform("wanted", slice_words)))
            .groupBy(*block_cols)
            .agg(flatten(sorted_excerpts["words"]).alias("words"))
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents, with one copy each time the middle word was sampled."""
        counts = self.excerpts.filter("holds_middle").groupBy("doc_id").count()
        sampled_counts = broadcast_if_small(materialize(counts))
        joined_df = self.docs.select(struct("*").alias("row"), "doc_id").join(
            sampled_counts, "doc_id"
        )
        exploded_df = joined_df.withColumn("copy", explode(sequence(wide(1), "count")))
        return exploded_df.select("row.*")


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Plan a mix with the same total word count as ``docs`` (``doc_id``, ``text``, ``source``).

    Each source contributes its target, rounded to a whole word, and no word is sampled more than
    ``max_epochs`` times. Null is treated as a separate source. A null or empty text has size 0 and
    is never sampled. Rows are deduplicated by id, keeping the greatest text.
    """
    docs = deduplicate_by_id(docs)
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    # Wrap the source in a struct to make it a null-safe join key.
    source = struct(col("source").cast("string").alias("name")).alias("source")
    doc_sizes = with_salt(
        materialize(docs.select(col("doc_id").cast("bigint"), source, size)), "doc_id"
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), salt_bitmask()
    )
    weighted_sources = materialize(_with_weights(materialize(source_totals), config))
    sources = materialize(_with_targets(weighted_sources, config))
    layout = join_back(doc_sizes, sources, ["source"])

    doc_offsets = with_shuffled_offsets(
        doc_sizes, "source", ["doc_id"], col("size"), "offset"
    )
    sampled_blocks = _choose_blocks(_assign_sources_to_slots(sources, config), config)
    excerpts = sampled_blocks.join(
        _map_documents_to_blocks(doc_offsets, config.block_words), ["source", "block"]
    )
    n_words = least("n_words", col("block_size") - col("position"))
    middle_offset = truncated_div("size", 2) - col("first_word")
    return MixPlan(
        docs,
        layout.select("doc_id", "size", "source_size", "target"),
        excerpts.filter(n_words > 0).select(
            "shard",
            "slot",
            col("source.name").alias("source"),
            "epoch",
            "position",
            "doc_id",
            "first_word",
            n_words.alias("n_words"),
            ((middle_offset >= 0) & (middle_offset < n_words)).alias("holds_middle"),
        ),
    )


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, size)`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up the indexes
    and swaps each pair based on one hash bit, so no lookup table or sort is needed at any size.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(*key, round_number), size) - current, size)
        should_swap = xxhash64(*key, round_number, greatest(current, partner)) < 0
        return when(should_swap, partner).otherwise(current)

    return aggregate(sequence(lit(1), lit(SHUFFLE_ROUNDS)), wide(index), swap_or_not)


def _with_weights(source_totals: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's rank by name, its ``weight``, and its maximum word count (``cap``)."""
    name = col("source.name")
    sort_cols = {"is_unnamed": name.isNull(), "name": coalesce(name, lit(""))}
    cap = when(col("weight") > 0, config.max_epochs * col("source_size")).otherwise(0)
    return (
        _with_global_running_total(
            source_totals.withColumns(sort_cols), list(sort_cols), lit(1), "source_no"
        )
        .withColumn("weight", _source_weight(config, col("source_no") - 1))
        .withColumn("cap", cap)
        .drop(*sort_cols)
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate words to sources by weight, up to each cap, and count the blocks to sample."""
    full_epochs = truncated_div("quota", greatest("source_size", lit(1)))
    remainder = col("quota") - full_epochs * col("source_size")

    def count_blocks(n_words: Column) -> Column:
        return truncated_div(n_words + config.block_words - 1, config.block_words)

    targets_df = (
        sources.withColumn(
            "target", least("cap", col("weight") * _solve_words_per_weight(sources))
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("epoch_draws", count_blocks(col("source_size")))
        .withColumn("draws", full_epochs * col("epoch_draws") + count_blocks(remainder))
    )
    cumulative_df = _with_global_running_total(
        targets_df, ["source_no"], col("draws"), "n_tickets"
    )
    return cumulative_df.withColumn("last_ticket", col("n_tickets") - 1)


def _solve_words_per_weight(sources: DataFrame) -> float:
    """Solve for the words per unit of weight that uncapped sources contribute.

    Each iteration redistributes the excess from capped sources to the rest. This is Newton's
    method, so it converges in a few iterations for any number of sources. Each iteration collects
    one row per distinct weight in the config.
    """
    words_per_weight = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * words_per_weight
        unallocated = col("source_size") - when(is_capped, col("cap")).otherwise(0)
        weight_stats = (
            sources.groupBy("weight")
            .agg(count_if(~is_capped), F.sum(unallocated))
            .collect()
        )
        uncapped_weight = math.fsum(
            weight * n_uncapped for weight, n_uncapped, _ in weight_stats
        )
        remaining_words = sum(n_words for _, _, n_words in weight_stats)
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight


def _with_global_running_total(
    sources: DataFrame, order: list[str], value: Column, output_col: str
) -> DataFrame:
    """Add a running total over all sources, partitioned if there are many (e.g. one per site)."""
    single_key_df = sources.withColumn("corpus", lit(0))
    return with_running_total(single_key_df, ["corpus"], order, value, output_col).drop(
        "corpus"
    )


def _source_weight(config: MixConfig, source_index: Column) -> Column:
    if isinstance(config.weights, Mapping):
        cases = (
            when(col("source.name").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        )
        return coalesce(*cases, lit(0.0))
    weight_array = lit([float(weight) for weight in config.weights])
    return get(weight_array, (source_index % len(config.weights)).cast("int"))


def _assign_sources_to_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per slot, with its source and its sequence number in that source (``draw``).

    Each source has a contiguous range of indexes (``ticket``), one per block it contributes. Slots
    sample these indexes without replacement.
    """
    spark = sources.sparkSession
    n_slots = sources.agg(F.sum("draws")).first()[0] or 0
    n_partitions = choose_partition_count(spark, n_slots)
    slots = spark.range(0, n_slots, 1, n_partitions).select(
        truncated_div("id", config.shard_blocks).alias("shard"),
        (col("id") % config.shard_blocks).alias("slot"),
        permute_index(col("id"), wide(max(n_slots, 1)), lit(config.seed)).alias(
            "ticket"
        ),
    )
    range_start = (col("last_ticket") - col("draws") + 1).alias("first_ticket")
    source_ranges = sources.select(
        "source", "source_size", "quota", "epoch_draws", range_start, "last_ticket"
    )
    range_cols = ("first_ticket", "last_ticket")
    assigned_slots = materialize(
        join_ranges(slots, source_ranges, [], "ticket", range_cols, bin_width=16)
    )

    counts = assigned_slots.groupBy("source", "shard").count()
    running_totals = with_running_total(
        counts, ["source"], ["shard"], col("count"), "so_far"
    )
    shard_offsets = running_totals.select(
        "source", "shard", (col("so_far") - col("count")).alias("earlier")
    )
    index_in_shard = (
        row_number().over(Window.partitionBy("source", "shard").orderBy("slot")) - 1
    )
    # Slot rows are small but expensive to process, so AQE must not coalesce their partitions.
    return (
        assigned_slots.repartition(n_partitions, "source", "shard")
        .join(broadcast_if_small(materialize(shard_offsets)), ["source", "shard"])
        .withColumn("draw", col("earlier") + index_in_shard)
    )


def _choose_blocks(assigned_slots: DataFrame, config: MixConfig) -> DataFrame:
    """Choose a block for each slot.

    A source's partial block comes last in each epoch, and its final draw is truncated to its quota.
    """
    epoch = truncated_div("draw", "epoch_draws")
    index_in_epoch = col("draw") % col("epoch_draws")
    keyed_df = assigned_slots.withColumns(
        {
            "full_blocks": truncated_div("source_size", config.block_words),
            "key": xxhash64(lit(config.seed), "source", epoch),
        }
    )
    full_blocks = col("full_blocks")
    block = when(
        index_in_epoch < full_blocks,
        permute_index(index_in_epoch, full_blocks, col("key")),
    ).otherwise(index_in_epoch)
    epoch_words = least("source_size", col("quota") - epoch * col("source_size"))
    block_size = least(
        wide(config.block_words), epoch_words - index_in_epoch * config.block_words
    )
    return keyed_df.select(
        "shard",
        "slot",
        "source",
        epoch.alias("epoch"),
        evaluate_once(block).alias("block"),
        block_size.alias("block_size"),
    )


def _map_documents_to_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split each document into spans, one for each block of its source that it overlaps."""
    start = col("offset")
    end = col("offset") + col("size")
    blocks = sequence(
        truncated_div(start, block_words), truncated_div(end - 1, block_words)
    )
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return (
        doc_offsets.filter(col("size") > 0)
        .withColumn("block", explode(blocks))
        .select(
            "source",
            "block",
            "doc_id",
            "size",
            (span_start - block_start).alias("position"),
            (span_start - start).alias("first_word"),
            (least(end, block_start + block_words) - span_start).alias("n_words"),
        )
    )
