"""Deduplicate passages across a corpus using sliding windows of lines."""

from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    lit,
    ltrim,
    octet_length,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from milepost.llm.corpus import deduplicate_by_id, materialize, texts
from milepost.llm.skew import join_back, with_salt, salt_bitmask
from milepost.operators.joins import broadcast_if_small


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove duplicate windows of consecutive lines, within and across documents.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared exactly. Among identical windows, the first by
    ``(doc_id, line)`` is the original, and every line covered by a later one is removed.
    Whitespace-only windows are ignored, and texts shorter than one window are unchanged. A null
    text is treated as one empty line. Rows are deduplicated by id, keeping the greatest text.
    """
    if window_size < 1:
        raise ValueError("window_lines must be at least 1")
    docs = deduplicate_by_id(texts(docs))
    duplicates_df = materialize(
        _find_duplicate_windows(materialize(_windows(docs, window_size)))
    )
    # Only split texts that have lines to remove; the rest pass through unchanged.
    lines = when(col("starts").isNotNull(), split("text", "\n"))
    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    return (
        docs.join(broadcast_if_small(duplicates_df), "doc_id", "left")
        .withColumns({"lines": lines, "n_lines": newline_count.cast("bigint") + 1})
        .withColumn(
            "remaining",
            _lines_outside_windows(col("lines"), col("starts"), window_size),
        )
        .select(
            "doc_id",
            coalesce(array_join("remaining", "\n"), "text").alias("text"),
            "n_lines",
            zeroifnull(col("n_lines") - array_size("remaining")).alias("n_removed"),
        )
    )


def _windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the starting ``line`` and a 128-bit hash of each non-blank window.

    The hash is wide enough to make collisions negligible even with a trillion windows.
    """

    def hash_line(line: Column) -> Column:
        is_non_blank = ltrim(line, lit(whitespace)) != ""
        return struct(xxhash64(line).alias("hash"), is_non_blank.alias("inked"))

    hashed_df = docs.select(
        "doc_id", transform(split("text", "\n"), hash_line).alias("lines")
    )
    n_windows = greatest(size("lines") - window_size + 1, lit(0))
    field_names = [f"member_{offset}" for offset in range(window_size)]
    shifted = (
        F.slice("lines", offset + 1, n_windows).alias(name)
        for offset, name in enumerate(field_names)
    )
    hashes = [col(f"window.{name}.hash") for name in field_names]
    return (
        hashed_df.select(
            "doc_id", posexplode(arrays_zip(*shifted)).alias("line", "window")
        )
        .filter(array_max(array(*(f"window.{name}.inked" for name in field_names))))
        .select(
            "doc_id",
            "line",
            xxhash64(*hashes).alias("high"),
            xxhash64(lit(1), *hashes).alias("low"),
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the sorted ``starts`` of each document's windows, excluding first occurrences."""
    windows = with_salt(windows, "doc_id", "line")
    position = struct("doc_id", "line")
    duplicate_hashes = (
        windows.groupBy("high", "low")
        .agg(
            F.min(position).alias("original"),
            count("*").alias("occurrences"),
            salt_bitmask(),
        )
        .filter(col("occurrences") > 1)
    )
    return (
        join_back(windows, duplicate_hashes, ["high", "low"])
        .filter(position != col("original"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("line")).alias("starts"))
    )


def _lines_outside_windows(lines: Column, starts: Column, window_size: int) -> Column:
    """Return the lines not covered by any window. Overlapping or adjacent windows leave no gap."""
    gap_starts = array_prepend(transform(starts, lambda start: start + window_size), 0)
    gap_ends = array_append(starts, size(lines))

    def slice_gap(start: Column, end: Column) -> Column:
        return F.slice(lines, start + 1, greatest(end - start, lit(0)))

    return flatten(zip_with(gap_starts, gap_ends, slice_gap))
